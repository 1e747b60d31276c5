"""Test the tables persisted by batch jobs, including after reruns and interruptions."""

import csv

import pytest

from beatbook.plain_sql import sql_for
from beatbook.plans.batch.comparison import compare_report_runs, compare_stored_runs
from beatbook.plans.changes.merging import ReportTable, merge_report_feed
from beatbook.plans.closure.refresh import ClosureStore, refresh_closure_rates
from beatbook.plans.preparation.archive import ReportArchive, archive_reports_by_year
from beatbook.plans.preparation.register import export_reports_in_order
from beatbook.plans.quality.validation import validate_reports
from beatbook.sources.tables import read_reports
from tests.awkward import generate_edge_case_tables
from tests.building import (
    make_change,
    make_data_dir,
    make_report,
    collect_rows,
    stop_before_commit,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, awkward_dir, tmp_path
):
    invalid_count = validate_reports(spark, awkward_dir, str(tmp_path)).count()
    accepted_df = spark.read.parquet(str(tmp_path / "accepted_reports.parquet"))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_reports.parquet"))
    assert accepted_df.count() > 0 and quarantined_df.count() == invalid_count
    combined_df = accepted_df.unionByName(
        quarantined_df.drop("source_table", "reasons")
    )
    assert_same_rows(
        collect_rows(combined_df), collect_rows(read_reports(spark, awkward_dir))
    )


@pytest.mark.usefixtures("as_if_large")
def test_register_entry_numbers_are_sequential_across_files(
    spark, awkward_dir, tmp_path
):
    entry_count = export_reports_in_order(spark, awkward_dir, str(tmp_path)).count()
    files = sorted((tmp_path / "report_register").glob("part-*"))
    entry_numbers = []
    for path in files:
        with open(path, newline="", encoding="utf-8") as file:
            entry_numbers += [int(row["entry_no"]) for row in csv.DictReader(file)]
    assert len(files) > 1
    assert entry_numbers == list(range(1, entry_count + 1))


def test_incremental_feed_merge_recovers_from_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    tables = generate_edge_case_tables()
    output_dir = str(tmp_path / "out")
    feed = tables["report_feed"]
    initial_dir = write_tables(
        tmp_path / "first", **{**tables, "report_feed": feed[:300]}
    )
    incremental_dir = write_tables(tmp_path / "second", report_feed=feed[250:])

    rows_before = collect_rows(merge_report_feed(spark, initial_dir, output_dir))
    with stop_before_commit(monkeypatch, "upsert-0000000002"):
        merge_report_feed(spark, incremental_dir, output_dir)
    report_table = ReportTable(spark, f"{output_dir}/current_reports")
    assert_same_rows(collect_rows(report_table.rows()), rows_before)

    merge_report_feed(spark, incremental_dir, output_dir)
    replayed_df = merge_report_feed(spark, initial_dir, output_dir)
    assert_matches_sql(replayed_df, sql_for(merge_report_feed), awkward_dir)
    assert report_table.versions.upserted(3).isEmpty()


def test_refresh_counts_each_file_once(spark, awkward_dir, tmp_path, monkeypatch):
    tables = generate_edge_case_tables()
    output_dir = str(tmp_path / "out")
    lines = tables["crime_csv_lines"]
    first_file_lines = [line for line in lines if line[0] == "a.csv"]
    initial_dir = write_tables(
        tmp_path / "first", **{**tables, "crime_csv_lines": first_file_lines}
    )
    # The incremental directory has no extracts, so rereading the historical data would fail.
    incremental_dir = write_tables(tmp_path / "later", crime_csv_lines=lines)

    refresh_closure_rates(spark, initial_dir, output_dir)
    with stop_before_commit(monkeypatch, "snapshot-0000000002"):
        refresh_closure_rates(spark, incremental_dir, output_dir)
    store = ClosureStore(spark, f"{output_dir}/closure_rates")
    assert collect_rows(store.loaded_files()) == [("a.csv",)]

    for _ in range(2):
        rates_df = refresh_closure_rates(spark, incremental_dir, output_dir)
        assert_matches_sql(rates_df, sql_for(refresh_closure_rates), awkward_dir)
    assert store.loaded_files().count() == 3


def test_archive_loads_each_file_once_despite_interrupted_compaction(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    output_dir = tmp_path / "out"
    lines = tables["crime_csv_lines"]
    steps_dir = output_dir / "report_archive" / "steps"
    first_file_lines = [line for line in lines if line[0] == "a.csv"]
    initial_dir = write_tables(
        tmp_path / "first", **{**tables, "crime_csv_lines": first_file_lines}
    )
    rows_before = collect_rows(
        archive_reports_by_year(spark, initial_dir, str(output_dir))
    )
    [compaction_path] = (output_dir / "report_archive" / "retired").iterdir()
    (steps_dir / compaction_path.name / "_SUCCESS").unlink()
    archive = ReportArchive(spark, str(output_dir / "report_archive"))
    assert_same_rows(collect_rows(archive.read()), rows_before)

    incremental_dir = write_tables(tmp_path / "later", crime_csv_lines=lines)
    for _ in range(2):
        archived_df = archive_reports_by_year(spark, incremental_dir, str(output_dir))
        assert_matches_sql(archived_df, sql_for(archive_reports_by_year), awkward_dir)
    assert (
        len(archived_df.inputFiles())
        == archived_df.select("report_year").distinct().count()
    )
    assert [file.split("/")[-2] for file in archive.read([None]).inputFiles()] == [
        "year=unknown"
    ]
    assert (
        archive.read([None]).count()
        == archived_df.filter("report_year IS NULL").count()
    )


@pytest.mark.parametrize("merged_per_year", [1, 2])
def test_compaction_writes_one_file_per_task(spark, tmp_path, merged_per_year):
    years = range(2018, 2021)
    reports = [
        make_report(str(year), date_rptd=f"03/09/{year} 12:00:00 AM") for year in years
    ]
    extracts_df = read_reports(spark, make_data_dir(tmp_path, reports)).selectExpr(
        "*", "'a' AS source"
    )
    archive = ReportArchive(spark, str(tmp_path / "archive"))
    for _ in range(4):
        archive.start(extracts_df)
    rows_before = collect_rows(archive.read())
    max_file_bytes = max(
        file.stat().st_size for file in (tmp_path / "archive").rglob("part-*")
    )

    archive.merge_small_files(4 * max_file_bytes // merged_per_year + 1)
    files = archive.read().inputFiles()
    task_ids = {file.rpartition("/part-")[2].partition("-")[0] for file in files}
    assert len(task_ids) == len(files) == len(years) * merged_per_year
    assert_same_rows(collect_rows(archive.read()), rows_before)


def test_run_comparison_detects_corrections(spark, tmp_path):
    correction = make_change(
        1, 0, "update", "2", vict_age="70", area_name="East", status_desc="Arrest Made"
    )
    data_dir = make_data_dir(
        tmp_path,
        [make_report("1"), make_report("2", vict_age="5")],
        report_feed=[correction],
        mo_code_lines=[("0100 Handgun",)],
        police_stations=[("1", "NORTH")],
    )
    comparison_df = compare_report_runs(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        collect_rows(comparison_df.drop("report")),
        [
            ("Παιδιά", "victims", 1.0, None, "removed"),
            ("Ενήλικοι", "victims", 1.0, 1.0, "same"),
            ("Ηλικιωμένοι", "victims", None, 1.0, "added"),
            ("2020 North", "closed_case_rate", 0.0, 0.0, "same"),
            ("2020 North", "rank", 1.0, 2.0, "changed"),
            ("2020 East", "closed_case_rate", None, 100.0, "added"),
            ("2020 East", "rank", None, 1.0, "added"),
            ("NORTH", "incidents", 2.0, 1.0, "changed"),
            ("NORTH", "average_distance_km", None, None, "same"),
        ],
    )
    self_comparison_df = compare_stored_runs(
        spark, str(tmp_path / "out"), "corrected", "corrected"
    )
    assert collect_rows(self_comparison_df.groupBy("outcome").count()) == [("same", 8)]
