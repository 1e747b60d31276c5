"""Per-capita crime rates. Each report is assigned to the ZIP code with the nearest centroid."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit

from beatbook.functions.text import zero_pad
from beatbook.operators.aggregates import sum_if, sums
from beatbook.operators.nearest import nearest_site
from beatbook.operators.ordering import with_position
from beatbook.operators.rows import require_not_null
from beatbook.plans.definitions import (
    count_by_point,
    flag_weapons,
    filter_valid_coordinates,
)
from beatbook.plans.income.per_person import read_zip_incomes, read_zip_populations
from beatbook.sources.tables import read_codebook, read_reports, read_table
from beatbook.workspace import materialize

# Reports farther than this from every ZIP centroid are treated as outside the city.
CITY_LIMIT_KM = 10.0


def _aggregate_by_zip(
    spark: SparkSession, data_dir: str, points: DataFrame, **measures: Column
) -> DataFrame:
    """Aggregate ``points`` for every ZIP code with a centroid and add its ``population``."""
    zip_points = read_table(spark, data_dir, "zip_points", "zip_code", "lat", "lon")
    centroids = filter_valid_coordinates(
        require_not_null(zip_points, "zip_code")
    ).select(
        zero_pad("zip_code").alias("zip_code"),
        col("lat").alias("site_lat"),
        col("lon").alias("site_lon"),
    )
    # Deduplicate shared centroids to the lowest ZIP code, matching the distance tie-breaker.
    sites = centroids.groupBy("site_lat", "site_lon").agg(
        F.min("zip_code").alias("zip_code")
    )
    assigned = nearest_site(points, sites.select(*centroids.columns))
    totals = (
        assigned.filter(col("distance_km") <= CITY_LIMIT_KM)
        .groupBy("zip_code")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    areas = (
        centroids.select("zip_code")
        .distinct()
        .join(totals, "zip_code", "left")
        .fillna(0)
    )
    return areas.join(read_zip_populations(spark, data_dir), "zip_code", "left")


def _per_thousand(count: str) -> Column:
    return (col(count) * 1000 / col("population")).alias(f"{count}_per_1000")


def crime_rate_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report count and rate per 1,000 residents for each ZIP code."""
    points = count_by_point(read_reports(spark, data_dir, "lat", "lon"))
    areas = _aggregate_by_zip(spark, data_dir, points, reports=F.sum("reports"))
    return areas.select("*", _per_thousand("reports"))


def crime_by_income_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crime and weapon rates by ZIP code income quintile, where 1 is the lowest income."""
    reports = read_reports(spark, data_dir, "lat", "lon", "mocodes")
    points = count_by_point(
        flag_weapons(reports, read_codebook(spark, data_dir)), "weapon"
    )
    measures = {
        "reports": F.sum("reports"),
        "weapon_reports": sum_if(col("weapon"), "reports"),
    }
    populated = require_not_null(
        _aggregate_by_zip(spark, data_dir, points, **measures), "population"
    )
    areas = materialize(populated.join(read_zip_incomes(spark, data_dir), "zip_code"))

    ranked = with_position(areas, ["income", "zip_code"], "position")
    quintile = call_function("div", (col("position") - 1) * 5, lit(areas.count())) + 1
    totals = ranked.groupBy(quintile.cast("int").alias("quintile")).agg(
        F.count("*").alias("zip_codes"), *sums("population", *measures)
    )
    return totals.select("*", *map(_per_thousand, measures))
