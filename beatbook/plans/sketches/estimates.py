"""Single-pass distinct count, percentile and heavy hitter estimates, without shuffling raw rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from beatbook.functions.text import normalize_address
from beatbook.operators.aggregates import sums
from beatbook.operators.rows import with_columns_no_pushdown, require_not_null
from beatbook.plans.definitions import (
    read_stations,
    filter_located,
    with_area,
    with_division_station,
    with_report_day,
)
from beatbook.sources.sinks import write_parquet
from beatbook.sources.tables import read_reports
from beatbook.workspace import materialize, resolve_table_folder

# 2^14 HyperLogLog registers use 8 kB and give a standard error of 0.8% on distinct counts.
_REGISTER_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# Counters tracked and retained per partition. With these sizes, an address's count is
# overestimated by at most 0.011% of all rows and underestimated by at most 0.022%.
_MAX_COUNTERS = 24_576
_RETAINED_COUNTERS = 10_000
# Given those error bounds, this threshold includes every address with a true share of at least
# 0.1% and excludes every address below 0.05%.
_HEAVY_HITTER_MIN_SHARE = 0.0007


def build_distinct_sketches(reports: DataFrame) -> DataFrame:
    """Compute ``row_count`` and HLL sketches of report numbers and addresses per area and year."""

    def build_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _REGISTER_BITS)

    normalized = with_report_day(with_area(reports)).withColumn(
        "address", normalize_address("address")
    )
    return normalized.groupBy("area", "year").agg(
        count("*").alias("row_count"),
        build_sketch("dr_no").alias("reports"),
        build_sketch("address").alias("addresses"),
    )


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts with all subtotals. To add new reports, append their sketches."""

    def estimate_cardinality(column: str) -> Column:
        # An unmerged sketch's estimate depends on insertion order. Merging it with itself makes
        # the estimate depend only on its registers, which are unaffected by duplicates.
        merged = hll_union_agg(column)
        return hll_sketch_estimate(hll_union(merged, merged)).alias(
            f"distinct_{column}"
        )

    row_count = zeroifnull(F.sum("row_count")).alias("row_count")
    agg_exprs = [
        row_count,
        estimate_cardinality("reports"),
        estimate_cardinality("addresses"),
    ]
    grouped = sketches.groupingSets(
        [["area", "year"], ["area"], ["year"]], "area", "year"
    )
    return grouped.agg(*agg_exprs).unionByName(
        sketches.agg(*agg_exprs), allowMissingColumns=True
    )


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct report numbers and addresses per area and year, with subtotals.

    Distinct counts are not additive, but sketches are mergeable. They are stored per area and
    year, and each subtotal (marked by a null key) is derived without rescanning the reports.
    """
    reports = read_reports(
        spark, data_dir, "date_rptd", "area_name", "dr_no", "address"
    )
    output_path = resolve_table_folder(spark, "distinct_summaries.parquet", output_dir)
    return estimate_distinct(
        write_parquet(build_distinct_sketches(reports), output_path)
    )


def approx_distance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each division's p50, p90 and p99 distance from a report to its nearest station.

    Only stations in the report's own division are considered.
    """
    reports = filter_located(read_reports(spark, data_dir, "area_name", "lat", "lon"))
    distances = with_division_station(reports, read_stations(spark, data_dir))
    quantiles = {"median_km": 0.5, "p90_km": 0.9, "p99_km": 0.99}
    estimates = percentile_approx(
        "distance_km", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        require_not_null(distances, "distance_km")
        .groupBy("division")
        .agg(
            count("*").alias("reports"),
            *(
                get(estimates, index).alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def approx_busiest_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every address with at least 0.1% of all reports, along with its estimated count.

    Each input partition keeps a fixed number of counters, and only those are summed. Addresses
    with a share as low as 0.05% may also be returned. ``total_reports`` is exact.
    """
    reports = with_columns_no_pushdown(
        read_reports(spark, data_dir, "address"), address=normalize_address("address")
    )
    top_k = call_function(
        "approx_top_k", "address", lit(_RETAINED_COUNTERS), lit(_MAX_COUNTERS)
    )
    partition_counts = materialize(
        require_not_null(reports, "address")
        .groupBy(spark_partition_id())
        .agg(top_k.alias("busiest"), count("*").alias("rows"))
    )
    [(total,)] = partition_counts.agg(F.sum("rows")).collect()
    return (
        partition_counts.select(inline("busiest").alias("address", "estimated_reports"))
        .groupBy("address")
        .agg(*sums("estimated_reports"), lit(total).cast("long").alias("total_reports"))
        .filter(
            col("estimated_reports") >= col("total_reports") * _HEAVY_HITTER_MIN_SHARE
        )
    )
