"""Duplicate detection for occurrences filed under more than one report number.

The match key ``scene`` is a hash of address, day, offense and victim age. A self-join on it would
find the matches, but the key can be heavily skewed. Instead, reports that match identically are
grouped into blocks, and a report's match count is derived from its rank in each block it probes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    floor,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from beatbook.functions.dates import minute_of_day
from beatbook.functions.text import normalize_address
from beatbook.operators.aggregates import count_by
from beatbook.operators.cohorts import assign_cohorts, fingerprint
from beatbook.operators.joins import lookup_join
from beatbook.operators.ordering import with_running_total
from beatbook.operators.rows import with_columns_no_pushdown, require_not_null
from beatbook.plans.definitions import with_occurrence_day
from beatbook.sources.tables import read_reports
from beatbook.workspace import materialize

# A block is keyed by both halves of a fingerprint (faster to sort than a struct) and its type.
_BLOCKING_KEYS = ["high", "low", "several", "whole"]
# With this bucket size, a probe covers its one-hour window with about 14 blocks instead of 61.
_TIME_BUCKET_MINUTES = 8


def double_filed_reports(
    spark: SparkSession, data_dir: str, minutes: int = 30
) -> DataFrame:
    """Find reports that match a smaller ``dr_no`` on ``scene``, at most ``minutes`` apart.

    ``duplicate_of`` is the smallest such ``dr_no`` and ``matches`` is their count. Matching is not
    transitive.
    """
    filings_df = assign_cohorts(_read_candidate_filings(spark, data_dir), "dr_no")
    members_df = _assign_blocks(filings_df)
    probes_df = _visits(filings_df, members_df, minutes)

    # A probe sorts just before its own member row, so the running total counts only smaller dr_nos.
    entries_df = members_df.select(
        *_BLOCKING_KEYS, "dr_no", lit(1).alias("is_member")
    ).distinct()
    combined_df = entries_df.unionByName(
        probes_df.withColumn("is_member", lit(0)), allowMissingColumns=True
    )
    ranked_df = with_running_total(
        combined_df, ["dr_no", "is_member"], "is_member", "smaller", _BLOCKING_KEYS
    )
    return (
        ranked_df.filter("is_member = 0")
        .groupBy("dr_no")
        .agg(F.min("smallest").alias("duplicate_of"), F.sum("smaller").alias("matches"))
    )


def _read_candidate_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect occurrence ``minutes`` per ``dr_no`` and ``scene``, for scenes with multiple rows."""
    match_columns = ("address", "crm_cd_desc", "vict_age")
    reports_df = read_reports(
        spark, data_dir, "dr_no", "date_occ", "time_occ", *match_columns
    )
    dated_df = with_occurrence_day(require_not_null(reports_df, "dr_no", "crm_cd_desc"))
    normalized_df = with_columns_no_pushdown(
        dated_df, address=normalize_address("address"), minute=minute_of_day("time_occ")
    )
    match_key = fingerprint(["occurred_on", *match_columns]).alias("scene")
    valid_df = require_not_null(normalized_df, "address", "minute").select(
        "dr_no", match_key, "minute"
    )
    # Half of the fingerprint is enough to filter out single-row scenes, the vast majority.
    bucketed_df = materialize(valid_df).withColumn("bucket", col("scene.low"))
    candidate_buckets_df = (
        count_by(bucketed_df, ["bucket"]).filter("rows > 1").select("bucket")
    )
    return (
        lookup_join(bucketed_df, candidate_buckets_df, ["bucket"], "left_semi")
        .groupBy("dr_no", "scene")
        .agg(sort_array(collect_set("minute")).alias("minutes"))
    )


def _assign_blocks(filings_df: DataFrame) -> DataFrame:
    """Assign each filing to blocks for single-time probes and to one block for all other probes.

    For a probe with one scene, all reports with the same minutes at that scene are equivalent. A
    probe flagged ``several`` could match a report more than once, so its blocks only group reports
    that agree across all their scenes. Either way, a probe finds each report in only one block.

    A filing with a single minute is also assigned to the block for its time bucket (``whole``).
    Probes use that block instead of the per-minute blocks when the entire bucket is in range.
    """
    minute = when(size("minutes") == 1, get("minutes", 0))
    bucketed_df = filings_df.withColumn("slot", minute - minute % _TIME_BUCKET_MINUTES)
    bucketed_df = bucketed_df.withColumn("slot_traits", fingerprint(["scene", "slot"]))

    def build_block(
        key_column: str, several: bool = False, whole: bool = False
    ) -> Column:
        return struct(
            f"{key_column}.*",
            lit(several).alias("several"),
            lit(whole).alias("whole"),
            (array("slot") if whole else col("minutes")).alias("minutes"),
        )

    blocks = array(
        build_block("traits"),
        build_block("slot_traits", whole=True),
        build_block("cohort", several=True),
    )
    exploded_df = bucketed_df.select("dr_no", "scene", "slot", inline(blocks))
    return exploded_df.filter("slot IS NOT NULL OR NOT whole")


def _visits(filings_df: DataFrame, members_df: DataFrame, minutes: int) -> DataFrame:
    """Join each report to every matching block whose ``smallest`` member is below its ``dr_no``."""
    blocks_df = (
        members_df.groupBy(*_BLOCKING_KEYS, "scene", "slot", "minutes")
        .agg(F.min("dr_no").alias("smallest"))
        .withColumn("pool_minute", explode("minutes"))
        .drop("minutes")
    )
    hour_bounds = (
        floor((col("pool_minute") + offset) / 60) for offset in (-minutes, minutes)
    )
    blocks_by_hour_df = blocks_df.withColumn("hour", explode(sequence(*hour_bounds)))
    has_multiple_filings = (col("several") | (size("minutes") > 1)).alias("several")
    probes_df = filings_df.select(
        "dr_no", has_multiple_filings, "scene", explode("minutes").alias("minute")
    )
    probes_df = probes_df.withColumn("hour", floor(col("minute") / 60))

    def is_in_range(minute: Column) -> Column:
        return (F.abs(minute - col("minute")) <= minutes).eqNullSafe(True)

    bucket_start = col("slot")
    covers_bucket = (
        ~col("several")
        & is_in_range(bucket_start)
        & is_in_range(bucket_start + _TIME_BUCKET_MINUTES - 1)
    )
    return (
        lookup_join(probes_df, blocks_by_hour_df, ["several", "scene", "hour"])
        .filter(is_in_range(col("pool_minute")) & (col("whole") == covers_bucket))
        .filter(col("smallest") < col("dr_no"))
        .select(*_BLOCKING_KEYS, "dr_no", "smallest")
        .distinct()
    )
