"""Distances from reports to station sites, regardless of division."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, isnull, lit, upper

from beatbook.operators.aggregates import count_by, sum_if, sums, weighted_mean
from beatbook.operators.nearest import nearest_site, nearest_sites
from beatbook.operators.proximity import join_sites_within_radius
from beatbook.plans.definitions import (
    count_by_point,
    read_stations,
    filter_valid_coordinates,
    get_station_sites,
    filter_weapon_reports,
)
from beatbook.sources.tables import read_codebook, read_reports

SITE_COLUMNS = ["site_lat", "site_lon"]


def nearest_station_citywide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weapon incidents by nearest station site, regardless of division.

    ``foreign_incidents`` counts incidents whose division has no station at the site. A high count
    suggests that a division boundary is misplaced.
    """
    stations = read_stations(spark, data_dir)
    sites = get_station_sites(stations)
    reports = read_reports(spark, data_dir, "mocodes", "area_name", "lat", "lon")
    points = count_by_point(
        filter_weapon_reports(reports, read_codebook(spark, data_dir)), "area_name"
    )
    division_totals = (
        nearest_site(points, sites)
        .withColumn("km", col("reports") * col("distance_km"))
        .groupBy(*SITE_COLUMNS, upper("area_name").alias("division"))
        .agg(*sums("reports", "km"))
    )
    division_sites = stations.distinct().withColumn("at_home", lit(True))
    site_totals = (
        division_totals.join(division_sites, [*SITE_COLUMNS, "division"], "left")
        .groupBy(*SITE_COLUMNS)
        .agg(
            F.sum("reports").alias("incidents"),
            sum_if(isnull("at_home"), "reports").alias("foreign_incidents"),
            (F.sum("km") / F.sum("reports")).alias("average_distance_km"),
        )
    )
    return sites.join(site_totals, SITE_COLUMNS, "left").fillna(
        0, ["incidents", "foreign_incidents"]
    )


def station_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how far each site's reports would be from the next-nearest site if it closed."""
    points = count_by_point(read_reports(spark, data_dir, "lat", "lon"))
    neighbors = nearest_sites(
        points, get_station_sites(read_stations(spark, data_dir)), k=2
    )
    nearest = get("nearest", 0)
    second_nearest = get("nearest", 1)
    distances = neighbors.select(
        *(nearest["site"][name].alias(name) for name in SITE_COLUMNS),
        "reports",
        nearest["distance_km"].alias("first_km"),
        second_nearest["distance_km"].alias("second_km"),
    )
    return distances.groupBy(*SITE_COLUMNS).agg(
        F.sum("reports").alias("reports"),
        weighted_mean("first_km", "reports").alias("current_km"),
        weighted_mean("second_km", "reports").alias("fallback_km"),
        F.max("second_km").alias("worst_fallback_km"),
    )


def station_coverage_rings(
    spark: SparkSession, data_dir: str, rings_km: tuple[int, ...] = (1, 2, 5)
) -> DataFrame:
    """Count the reports within each radius in ``rings_km`` of every station site.

    ``only_here`` counts reports within the largest radius of this site and of no other site.
    """
    sites = get_station_sites(read_stations(spark, data_dir))
    reports = filter_valid_coordinates(read_reports(spark, data_dir, "lat", "lon"))
    pairs = join_sites_within_radius(
        count_by(reports, ["lat", "lon"], "reports"), sites, max(rings_km)
    )
    pairs = pairs.withColumn("sites", count("*").over(Window.partitionBy("lat", "lon")))
    conditions = {f"within_{km}_km": col("distance_km") <= km for km in rings_km}
    conditions["only_here"] = col("sites") == 1
    site_totals = pairs.groupBy(*SITE_COLUMNS).agg(
        *(
            sum_if(condition, "reports").alias(name)
            for name, condition in conditions.items()
        )
    )
    return sites.join(site_totals, SITE_COLUMNS, "left").fillna(0, list(conditions))
