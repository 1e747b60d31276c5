"""Top-down forecasting of monthly report counts.

Monthly counts per area are noisy, while the citywide yearly total and each area's and month's share
of it are stable. Each of these yearly series is smoothed independently, and the forecast is their
product.
"""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    expr,
    first,
    greatest,
    lit,
    make_date,
    map_from_entries,
    min_by,
    month,
    percentile_approx,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from beatbook.operators.aggregates import sums
from beatbook.operators.joins import lookup_join
from beatbook.plans.trends.series import read_monthly_counts
from beatbook.workspace import materialize

# Grid search values for the level (alpha) and trend (beta) smoothing parameters.
_LEVEL_GAINS = (0.1, 0.2, 0.4, 0.7, 1.0)
_TREND_GAINS = (0.0, 0.2, 0.5)
# Yearly decay applied to both the trend and the weight of past errors.
_DAMPING_FACTOR = 0.85


def forecast_monthly_reports(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Forecast monthly report counts per area for ``year`` and return them with the actuals.

    Only earlier years are used for training, and only areas present in those years are forecast.
    """
    counts_df = read_monthly_counts(spark, data_dir)
    history_df = _replace_outliers(counts_df.filter(F.year("month_start") < year))
    next_values_df = _forecast_next_values(_build_yearly_series(history_df))

    city_total = next_values_df.filter("kind = 'city'").agg(F.max("next")).scalar()
    area_shares_df = next_values_df.filter("kind = 'area'").selectExpr(
        "name AS area", "next AS area_share"
    )
    month_shares_df = next_values_df.filter("kind = 'month'").select(
        col("name").try_cast("int").alias("month"), col("next").alias("month_share")
    )
    area_months_df = area_shares_df.withColumn(
        "month", explode(sequence(lit(1), lit(12)))
    )
    forecasts_df = lookup_join(
        area_months_df, month_shares_df, ["month"], "left", stored=True
    ).select(
        "area",
        make_date(lit(year), "month", lit(1)).alias("month_start"),
        (city_total * col("area_share") * zeroifnull("month_share")).alias("forecast"),
    )
    with_actuals_df = forecasts_df.join(counts_df, ["area", "month_start"], "left")
    actual = zeroifnull("reports").alias("actual")
    return with_actuals_df.select("area", "month_start", actual, "forecast")


def _replace_outliers(counts_df: DataFrame) -> DataFrame:
    """Replace spikes with the larger of the area's medians for that year and calendar month.

    One-off spikes, such as a riot or a batch of duplicates, would inflate the level for years.
    """
    dated_df = counts_df.withColumns(
        {"year": F.year("month_start"), "month": month("month_start")}
    )
    lower_median = percentile_approx("reports", 0.5)
    medians = (
        lower_median.over(Window.partitionBy("area", date_part))
        for date_part in ("year", "month")
    )
    baseline = col("usual")
    report_count = col("reports")
    is_outlier = report_count > 1.25 * baseline + 5 * sqrt(baseline)
    with_baseline_df = dated_df.withColumn("usual", greatest(*medians))
    return with_baseline_df.withColumn(
        "reports", when(is_outlier, baseline).otherwise(report_count)
    )


def _build_yearly_series(counts_df: DataFrame) -> DataFrame:
    """Build a ``history`` per ``kind`` and ``name``, with one value for each year with reports."""
    series_keys = expr("map('city', '', 'area', area, 'month', string(month))")
    yearly_df = materialize(
        counts_df.select(explode(series_keys).alias("kind", "name"), "year", "reports")
        .groupBy("kind", "name", "year")
        .agg(*sums("reports"))
        .groupBy("kind", "name")
        .agg(sort_array(collect_list(struct("year", "reports"))).alias("years"))
    )
    city_years = yearly_df.filter("kind = 'city'").agg(first("years")).scalar()

    def build_observation(city_year: Column) -> Column:
        report_count = zeroifnull(
            try_element_at(map_from_entries("years"), city_year["year"])
        )
        value = when(col("kind") == "city", report_count).otherwise(
            report_count / city_year["reports"]
        )
        return struct(value.alias("value"), city_year["reports"].alias("volume"))

    aligned_df = materialize(yearly_df.withColumn("city_years", city_years))
    return aligned_df.select(
        "kind", "name", transform("city_years", build_observation).alias("history")
    )


def _forecast_next_values(series_df: DataFrame) -> DataFrame:
    """Forecast each series' ``next`` value using damped-trend exponential smoothing.

    Series of the same ``kind`` share the smoothing parameters with the lowest one-step-ahead error.
    """
    param_pairs = itertools.product(_LEVEL_GAINS, _TREND_GAINS)
    param_grid = array(
        *(
            struct(lit(alpha).alias("level"), lit(beta).alias("trend"))
            for alpha, beta in param_pairs
        )
    )
    initial_state = struct(
        *(lit(0.0).alias(name) for name in ("level", "trend", "volume", "error"))
    )
    fits_df = materialize(
        series_df.withColumn("gain", explode(param_grid)).select(
            "kind",
            "name",
            "gain",
            aggregate("history", initial_state, _update_smoothing_state).alias("fit"),
        )
    )
    # Cast to single precision so that summation order cannot break ties between candidates.
    errors_df = fits_df.groupBy("kind", "gain").agg(
        F.sum("fit.error").cast("float").alias("error")
    )
    best_params_df = errors_df.groupBy("kind").agg(
        min_by("gain", struct("error", "gain")).alias("gain")
    )
    best_fits_df = lookup_join(fits_df, best_params_df, ["kind", "gain"], "left_semi")
    forecast = greatest(col("fit.level") + col("fit.trend") * _DAMPING_FACTOR, lit(0.0))
    return materialize(best_fits_df.select("kind", "name", forecast.alias("next")))


def _update_smoothing_state(fit: Column, year: Column) -> Column:
    """Update the smoothing state with one year's observation.

    During warm-up, the level is a volume-weighted mean. A year with more volume than all earlier
    years combined does not contribute to the trend or the forecast error.
    """
    trend = fit["trend"] * _DAMPING_FACTOR
    residual = year["value"] - fit["level"] - trend
    volume = fit["volume"] + year["volume"]
    volume_share = year["volume"] / volume
    masked_residual = when(volume_share <= 0.5, residual).otherwise(0.0)
    return struct(
        (fit["level"] + trend + greatest("gain.level", volume_share) * residual).alias(
            "level"
        ),
        (trend + col("gain.level") * col("gain.trend") * masked_residual).alias(
            "trend"
        ),
        volume.alias("volume"),
        (fit["error"] * _DAMPING_FACTOR + F.abs(masked_residual)).alias("error"),
    )
