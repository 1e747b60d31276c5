"""Streaming time-to-close tracking for newly filed cases."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.plans.changes.durations import (
    DURATION_SCHEMA,
    case_durations,
    extract_milestones,
)
from beatbook.sources.versioned import VersionedTable
from beatbook.streaming.running import run_stream, stream_feed
from beatbook.workspace import join_path, materialize, resolve_table_folder


def stream_time_to_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the time to close for each newly filed case in the change feed.

    A closing event can arrive before its filing, and a late filing can make an earlier closing
    valid. All filing and closing events are therefore stored, and each batch recomputes the
    affected cases. Reopening or deleting a case has no effect.
    """
    folder = resolve_table_folder(spark, "time_to_close", output_dir)
    milestone_stream = extract_milestones(stream_feed(spark, data_dir))
    milestones = VersionedTable(
        spark,
        join_path(folder, "milestones"),
        milestone_stream.schema,
        ["change_id"],
        bucket_by="dr_no",
    )
    cases = VersionedTable(
        spark, join_path(folder, "cases"), DURATION_SCHEMA, ["dr_no"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        milestones.upsert(batch_id, batch_df.distinct())
        case_history = milestones.read_matching(
            milestones.upserted(batch_id), before=batch_id + 1
        )
        cases.upsert(batch_id, case_durations(materialize(case_history)))

    run_stream(
        spark,
        milestone_stream.writeStream.foreachBatch(process_batch),
        folder,
        interval,
    )
    return cases.read()
