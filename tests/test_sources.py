"""Test readers, writers and versioned tables. The malformed input files are synthetic."""

import csv

import pytest
from pyspark.errors import AnalysisException

from beatbook.plans.ingest.loading import Source, ingest_to_parquet
from beatbook.sources.codebook import scan_codebook
from beatbook.sources.csv_files import parse_delivery_lines, scan_csv, scan_csv_inferred
from beatbook.sources.sinks import (
    restore_write_order,
    write_csv,
    write_parquet,
    write_text,
)
from beatbook.sources.tables import MissingInputError, read_reports, read_table
from beatbook.sources.versioned import AppendOnlyTable, VersionedTable
from tests.building import (
    make_data_dir,
    make_report,
    collect_rows,
    settings,
    stop_before_commit,
    read_output_lines,
)

TRICKY_VALUES = [
    "00501",
    "  spaces ",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "Ενήλικοι",
    "#1",
    "null",
]


def test_scan_csv_preserves_externally_written_values(spark, tmp_path):
    with open(tmp_path / "in.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [("Zip Code", "Note"), *((text, "") for text in TRICKY_VALUES)]
        )
    df = scan_csv(spark, str(tmp_path / "in.csv"))
    assert df.dtypes == [("Zip Code", "string"), ("Note", "string")]
    assert collect_rows(df) == [(value, None) for value in TRICKY_VALUES]


def test_write_csv_round_trips_with_spark_and_stdlib_readers(spark, tmp_path):
    rows = [
        (value, "x")
        for value in (*TRICKY_VALUES, "two\nlines", "dos\r\nlines", "mac\rlines")
    ]
    written_df = write_csv(
        spark.createDataFrame(rows, "a string, b string").coalesce(1), str(tmp_path)
    )
    assert collect_rows(written_df) == rows
    assert collect_rows(scan_csv(spark, str(tmp_path), multiline=True)) == rows
    with open(next(tmp_path.glob("part-*")), newline="", encoding="utf-8") as file:
        assert [tuple(row) for row in csv.reader(file)] == [("a", "b"), *rows]


def test_schema_inference_drops_leading_zeros(spark, tmp_path):
    (tmp_path / "in.csv").write_text('zip,size,income\n00501,2.5,"$1,000"\n')
    assert collect_rows(scan_csv_inferred(spark, str(tmp_path))) == [
        (501, 2.5, "$1,000")
    ]


def test_ragged_and_malformed_lines_each_yield_one_record(spark):
    lines = [
        "header",
        "1" + "," * 13,
        "2,x",
        "3" + "," * 14,
        " \t",
        '4,"never closed',
        '5,"a"b,c',
    ]
    rows = [("f.csv", line_no, line) for line_no, line in enumerate(lines, start=1)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line_text string")
    records = collect_rows(parse_delivery_lines(df).select("dr_no", "well_formed"))
    assert records == [
        ("1", True),
        ("2", False),
        ("3", False),
        ("4", False),
        ("5", False),
    ]


def test_codebook_lines_are_split_on_first_space(spark, tmp_path):
    lines = ["\t0200 Other WEAPON ", "0900  Window", "0999 ", "", "1\tTab first"]
    (tmp_path / "codes.txt").write_text("\n".join(lines))
    expected = [("0200", "Other WEAPON"), ("0900", " Window"), ("1\tTab", "first")]
    assert collect_rows(scan_codebook(spark, str(tmp_path))) == expected


def test_write_parquet_overwrites_but_write_text_fails_if_target_exists(
    spark, tmp_path
):
    write_parquet(spark.range(5), str(tmp_path / "table"))
    assert write_parquet(spark.range(2), str(tmp_path / "table")).count() == 2
    write_text(spark.sql("SELECT 'πρώτη' AS line"), str(tmp_path / "text"))
    with pytest.raises(AnalysisException, match="already exists"):
        write_text(spark.sql("SELECT 'second' AS line"), str(tmp_path / "text"))
    assert read_output_lines(tmp_path / "text") == ["πρώτη"]


@pytest.mark.parametrize("write", [write_parquet, write_csv])
def test_writers_do_not_overwrite_unrelated_directory(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_ingest_preserves_headers_and_is_idempotent(spark, tmp_path):
    (tmp_path / "in.csv").write_text("Zip Code,No. of `homes`\n00501,\n00501,\n")
    sources = [Source("zip_census", str(tmp_path / "in.csv"))]
    target = str(tmp_path / "data")
    for _ in range(2):
        assert collect_rows(ingest_to_parquet(spark, sources, target)) == [
            ("zip_census", "Zip Code", 2, 2, 10),
            ("zip_census", "No. of `homes`", 2, 0, 0),
        ]
    assert (
        collect_rows(read_table(spark, target, "zip_census", "zip_code"))
        == [("00501",)] * 2
    )


def test_ingest_writes_nothing_if_a_source_is_missing(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a\n1\n")
    sources = [Source(name, str(tmp_path / f"{name}.csv")) for name in "ab"]
    with pytest.raises(MissingInputError, match="b.csv"):
        ingest_to_parquet(spark, sources, str(tmp_path / "data"))
    assert not (tmp_path / "data").exists()


def test_extracts_are_unioned_by_column_name(spark, tmp_path):
    data_dir = make_data_dir(tmp_path, [make_report("1", area_name="North")])
    recent_df = spark.sql("SELECT 'South' AS `AREA NAME`, '2' AS DR_NO")
    write_parquet(recent_df, f"{data_dir}/crime_2020_2025.parquet")
    reports_df = read_reports(spark, data_dir, "dr_no", "area_name")
    assert collect_rows(reports_df) == [("1", "North"), ("2", "South")]
    with pytest.raises(
        MissingInputError, match="crime_2020_2025 lacks the columns lat"
    ):
        read_reports(spark, data_dir, "dr_no", "lat")


SCHEMA = "key string, n bigint"


def test_upserts_replace_by_key_before_and_after_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], most_upserts=3)
    assert (table.next_version(), collect_rows(table.read())) == (0, [])
    table.replace(
        0, spark.createDataFrame([("a", 0), ("a", 0), ("b", 0), ("b", 0)], SCHEMA)
    )
    for version, key in enumerate("acac", start=1):
        table.upsert(version, spark.createDataFrame([(key, version)], SCHEMA))
    assert sorted(collect_rows(table.read())) == [
        ("a", 3),
        ("b", 0),
        ("b", 0),
        ("c", 4),
    ]
    assert sorted(collect_rows(table.read(before=3))) == [
        ("a", 1),
        ("b", 0),
        ("b", 0),
        ("c", 2),
    ]
    commit_dirs = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert commit_dirs == {
        "snapshot-0000000000",
        "digest-0000000003",
        "upsert-0000000004",
    }
    assert collect_rows(table.read(only=lambda df: df.filter("key = 'a'"))) == [
        ("a", 3)
    ]
    table.replace(5, spark.createDataFrame([("d", 5)], SCHEMA))
    assert collect_rows(table.read()) == [("d", 5)]


def test_restores_write_order_with_uneven_file_sizes(spark, tmp_path):
    sorted_df = spark.range(10, numPartitions=1).union(
        spark.range(10, 5000, numPartitions=2)
    )
    restored_df = restore_write_order(write_parquet(sorted_df, str(tmp_path)))
    assert collect_rows(restored_df) == [(i,) for i in range(5000)]


@pytest.mark.parametrize("too_large_to_list", [False, True])
def test_read_matching_prunes_buckets(spark, request, tmp_path, too_large_to_list):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], bucket_by="key")
    table.replace(
        0, spark.createDataFrame([(str(key), 0) for key in range(200)], SCHEMA)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        table.upsert(
            1, spark.createDataFrame([(str(key), 1) for key in range(100)], SCHEMA)
        )
    assert len(list(tmp_path.glob("*/bucket=*/*.parquet"))) == 8 + 5

    batch_df = spark.createDataFrame([("150", 0)], SCHEMA)
    [(key_hash,)] = batch_df.selectExpr("hash(key)").collect()
    for file in tmp_path.glob("*/bucket=*/*.parquet"):
        if file.parent.name not in (
            f"bucket={key_hash % 8}-of-8",
            f"bucket={key_hash % 5}-of-5",
        ):
            file.write_text("made unreadable for the test")
    if too_large_to_list:
        request.getfixturevalue("as_if_large")
    assert collect_rows(table.read_matching(batch_df, before=2)) == [("150", 0)]


def test_upserts_recover_from_interrupted_compaction(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], bucket_by="key")
    expected = {}
    for version in range(22):
        rows = [(f"new {version}", version), (f"again {version % 3}", version)]
        expected.update(rows)
        if version == 16:
            with stop_before_commit(monkeypatch, "digest-0000000016"):
                table.upsert(version, spark.createDataFrame(rows, SCHEMA))
            assert sorted(collect_rows(table.read())) == sorted(expected.items())
        table.upsert(version, spark.createDataFrame(rows, SCHEMA))

    def verify_and_get_scanned_commits() -> set[str]:
        assert sorted(collect_rows(table.read())) == sorted(expected.items())
        return {
            file.split("/")[-3].replace("00000000", "")
            for file in table.read().inputFiles()
        }

    assert verify_and_get_scanned_commits() == {
        "upsert-00",
        "digest-16",
        "digest-20",
        "upsert-21",
    }
    assert spark.read.parquet(str(tmp_path / "digest-0000000020")).count() == 4 + 3
    table.compact()
    assert verify_and_get_scanned_commits() == {"snapshot-21"}


def test_add_is_idempotent_per_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.add(0, spark.createDataFrame([("a", 2), ("b", 1)], SCHEMA))
    for _ in range(2):
        table.add(1, spark.createDataFrame([("a", 3), ("b", -1)], SCHEMA))
    assert collect_rows(table.read()) == [("a", 5)]


def test_uncommitted_append_is_ignored_and_can_be_retried(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA)
    table.append(0, spark.createDataFrame([("a", 0)], SCHEMA))
    table.append(1, spark.createDataFrame([("cut short", 1)], SCHEMA))
    (tmp_path / "append-0000000001" / "_SUCCESS").unlink()
    assert (table.next_version(), collect_rows(table.read())) == (1, [("a", 0)])
    table.append(1, spark.createDataFrame([("b", 1)], SCHEMA))
    assert sorted(collect_rows(table.read())) == [("a", 0), ("b", 1)]
