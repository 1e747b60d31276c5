"""Test the CLI end to end, from source files to saved reports, and output folder resolution."""

import csv
from types import SimpleNamespace

import pytest

from beatbook.catalog import JOBS
from beatbook.cli import build_parser, main
from beatbook.sources.schemas import EXTRACTS, REPORT_HEADERS
from beatbook.workspace import (
    LOCAL_FOLDER_VARIABLE,
    resolve_run_folder,
    get_shared_folder,
)
from tests.building import make_report, collect_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("beatbook.cli.build_session", lambda name: spark)


def test_ingest_and_run_all_reports_end_to_end(spark, tmp_path, capsys):
    files = {
        **{
            name: [REPORT_HEADERS.values(), make_report(name).values()]
            for name in EXTRACTS
        },
        "police_stations": [("DIVISION", "X", "Y"), ("NORTH", "-118", "34")],
        "zip_census": [("Zip Code", "Average Household Size"), ("501", "4")],
        "zip_income": [("Zip Code", "Estimated Median Income"), ("00501", "$40,000")],
    }
    for name, rows in files.items():
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows(rows)
    (tmp_path / "codes.txt").write_text("0100 Handgun shown\n")
    sources = [f"{name}={tmp_path}/{name}.csv" for name in files]
    data_dir, output_dir, totals_path = (
        f"{tmp_path}/{name}" for name in ("data", "out", "totals")
    )

    main(
        [
            "ingest",
            "--target",
            data_dir,
            "--codebook",
            f"{tmp_path}/codes.txt",
            "--csv",
            *sources,
        ]
    )
    assert "Date Rptd" in capsys.readouterr().out
    main(
        [
            "run_all_reports",
            "--data-dir",
            data_dir,
            "--output-dir",
            output_dir,
            "--save",
            totals_path,
        ]
    )
    assert sorted(collect_rows(spark.read.parquet(totals_path))) == [
        ("assault_victims_by_age_group", 1, 2.0),
        ("income_per_person", 1, 10000.0),
        ("top_precincts_by_closure", 1, 0.0),
        ("weapon_incidents_by_division", 1, 2.0),
    ]


def test_missing_table_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["closure_cube", "--data-dir", str(tmp_path)])
    assert "table crime_2010_2019 is missing" in capsys.readouterr().err


def test_job_parameters_become_typed_options():
    arguments = ["station_coverage_rings", "--data-dir", "d", "--rings-km", "3", "10"]
    assert build_parser().parse_args(arguments).rings_km == [3, 10]


def test_help_lists_every_job():
    assert set(JOBS) <= set(build_parser().format_help().split())


def test_rejects_path_traversal_in_run_id(spark):
    assert (
        resolve_run_folder(spark, "report", "s3a://bucket/out/", "a-1")
        == "s3a://bucket/out/report_a-1"
    )
    with pytest.raises(ValueError, match="run id"):
        resolve_run_folder(spark, "report", "out", "/../../data")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_id_resolves_to_same_folder_across_applications(monkeypatch):
    def resolve_folder(checkpoint_dir: str | None) -> str:
        context = SimpleNamespace(
            master="local[2]",
            getCheckpointDir=lambda: checkpoint_dir,
            setCheckpointDir=str,
        )
        session = SimpleNamespace(
            conf={"spark.sql.warehouse.dir": "/house"}, sparkContext=context
        )
        return resolve_run_folder(session, "report", None, "march")

    assert (
        resolve_folder("/work/one")
        == resolve_folder("/work/two")
        == "/work/beatbook/report_march"
    )
    monkeypatch.setenv(LOCAL_FOLDER_VARIABLE, "/work")
    assert resolve_folder(None) == "/work/beatbook/report_march"
    monkeypatch.delenv(LOCAL_FOLDER_VARIABLE)
    assert resolve_folder(None) == "/house/beatbook-work/beatbook/report_march"
