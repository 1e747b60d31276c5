"""Test that streaming results are unaffected by micro-batch boundaries and mid-batch failures."""

import pytest

from beatbook.plain_sql import sql_for
from beatbook.plans.ingest.loading import ingest_crime_csv
from beatbook.streaming.closings import stream_time_to_close
from beatbook.streaming.landing import land_csv_deliveries, stream_ingest_feed
from beatbook.streaming.live_reports import stream_assault_victims, stream_top_precincts
from beatbook.streaming.new_filings import stream_area_windows, stream_weapon_alerts
from beatbook.streaming.running import FILES_PER_BATCH_SETTING
from tests.awkward import generate_edge_case_tables
from tests.building import (
    make_change,
    collect_rows,
    settings,
    stop_before_commit,
    write_table,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows


def append_feed_file(data_dir, changes: list) -> None:
    """Append the changes to the feed as a new Parquet file."""
    feed_dir = data_dir / "report_feed.parquet"
    write_table(
        feed_dir / f"{len(list(feed_dir.glob('*')))}.parquet", "report_feed", changes
    )


def delete_last_commit(job_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last batch write."""
    last_commit = max((job_dir / "checkpoint" / "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job, last_write_of_second_batch",
    [
        (stream_assault_victims, "victims/snapshot-0000000002"),
        (stream_top_precincts, "ranking/snapshot-0000000002"),
        (stream_weapon_alerts, "alerts/append-0000000001"),
        (stream_area_windows, "windows/snapshot-0000000001"),
        (stream_time_to_close, "cases/upsert-0000000001"),
    ],
)
def test_out_of_order_batches_match_sql_after_restart(
    spark, awkward_dir, tmp_path, monkeypatch, job, last_write_of_second_batch
):
    tables = generate_edge_case_tables()
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    feed = tables.pop("report_feed")
    write_tables(data_dir, **tables)
    for start in range(3):
        append_feed_file(data_dir, feed[start::3])
    with settings(spark, {FILES_PER_BATCH_SETTING: "1"}):
        with stop_before_commit(monkeypatch, last_write_of_second_batch):
            job(spark, str(data_dir), output_dir)
        assert_matches_sql(
            job(spark, str(data_dir), output_dir), sql_for(job), awkward_dir
        )


def test_feed_changes_are_ingested_exactly_once_across_runs(
    spark, awkward_dir, tmp_path
):
    feed = generate_edge_case_tables()["report_feed"]
    output_dir = tmp_path / "out"
    append_feed_file(tmp_path, feed[:400])
    stream_ingest_feed(spark, str(tmp_path), str(output_dir))
    delete_last_commit(output_dir / "landed_feed")
    append_feed_file(tmp_path, feed[300:])
    ingested_df = stream_ingest_feed(spark, str(tmp_path), str(output_dir))
    assert_matches_sql(ingested_df, sql_for(stream_ingest_feed), awkward_dir)
    assert set(feed[0]) < set(
        spark.read.parquet(str(output_dir / "landed_feed" / "table")).columns
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_update_changes_age_group_and_late_event_cannot_undo_delete(spark, tmp_path):
    def apply_changes(*changes):
        append_feed_file(tmp_path, list(changes))
        return collect_rows(
            stream_assault_victims(spark, str(tmp_path), str(tmp_path / "out"))
        )

    assert apply_changes(make_change(1, 0, "insert", "a", vict_age="10")) == [
        ("Παιδιά", 1)
    ]
    assert apply_changes(
        make_change(2, 1, "update", "a"), make_change(4, 3, "delete", "b")
    ) == [("Ενήλικοι", 1)]
    assert (
        apply_changes(
            make_change(5, 4, "delete", "a"), make_change(3, 2, "insert", "b")
        )
        == []
    )


def test_inserts_past_allowed_lateness_are_quarantined_once(spark, tmp_path):
    late_insert = make_change(2, 0, "insert", "b", hours_late=72.001)
    append_feed_file(
        tmp_path,
        [make_change(1, 0, "insert", "a", hours_late=72), late_insert, late_insert],
    )
    windows_df = stream_area_windows(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_rows(windows_df.select("reports")) == [(1,)] * 7
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out" / "area_windows" / "too_late" / "*")
    )
    assert collect_rows(quarantined_df.select("change_id", "dr_no")) == [(2, "b")]


def test_each_csv_file_is_ingested_exactly_once(spark, awkward_dir, tmp_path):
    lines = generate_edge_case_tables()["crime_csv_lines"]
    landing_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()
    assert land_csv_deliveries(spark, str(landing_dir), str(output_dir)).isEmpty()
    for name in sorted({line[0] for line in lines}):
        text = "".join(
            f"{line}\r\n" for file_name, _, line in lines if file_name == name
        )
        (landing_dir / name).write_bytes(text.encode())
        summary_df = land_csv_deliveries(spark, str(landing_dir), str(output_dir))
        delete_last_commit(output_dir / "landed_deliveries")
    ingested_df = spark.read.parquet(str(output_dir / "landed_deliveries" / "table"))
    assert_matches_sql(ingested_df, sql_for(ingest_crime_csv), awkward_dir)
    totals_df = summary_df.groupBy().sum("records", "malformed")
    assert collect_rows(totals_df) == [
        (ingested_df.count(), ingested_df.filter("NOT well_formed").count())
    ]


def test_streaming_csv_parsing_matches_batch_job(spark, tmp_path):
    # These lines are deliberately corrupted for the test.
    lines = ["header", '1,"a\rb"', "\x1a", " \t", "header", *map(str, range(3000))]
    (tmp_path / "in").mkdir()
    for name in ("a.csv", "b.csv"):
        (tmp_path / "in" / name).write_bytes("\r\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        land_csv_deliveries(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    stream_rows = collect_rows(
        spark.read.parquet(str(tmp_path / "out" / "landed_deliveries" / "table"))
    )
    numbered_lines = [
        (name, *line)
        for name in ("a.csv", "b.csv")
        for line in enumerate(lines, start=1)
    ]
    batch_df = ingest_crime_csv(
        spark, write_tables(tmp_path, crime_csv_lines=numbered_lines)
    )
    assert len(stream_rows) == 2 * 3003 and ("1", "a\rb") in [
        row[1:3] for row in stream_rows
    ]
    assert_same_rows(stream_rows, collect_rows(batch_df))
