"""Propose station locations using geometric medians and k-means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from beatbook.operators.aggregates import weighted_mean
from beatbook.operators.medians import geometric_medians
from beatbook.operators.nearest import nearest_site
from beatbook.plans.definitions import (
    count_by_point,
    read_stations,
    get_station_sites,
    filter_weapon_reports,
    with_area,
)
from beatbook.sources.tables import read_codebook, read_reports
from beatbook.workspace import materialize

_ORIGIN_COLUMNS = ["origin_lat", "origin_lon"]


def best_station_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the location that minimizes the mean distance to each area's weapon incidents.

    This is the geometric median, which is more robust to outliers than the centroid. The returned
    mean distance is exact for that location, and within 0.1% or one metre of the optimum.
    """
    reports = with_area(
        read_reports(spark, data_dir, "mocodes", "area_name", "lat", "lon")
    )
    points = count_by_point(
        filter_weapon_reports(reports, read_codebook(spark, data_dir)), "area"
    )
    return geometric_medians(points, "area", "reports").toDF(
        "area", "incidents", "site_lat", "site_lon", "average_distance_km"
    )


def relocate_stations(
    spark: SparkSession, data_dir: str, moves: int = 10, city_km: float = 50.0
) -> DataFrame:
    """Propose a city-wide station layout using k-means initialized from the current sites.

    Each of the ``moves`` iterations assigns reports to the nearest centroid, then recomputes the
    centroids. Empty clusters keep their centroid. Reports more than ``city_km`` from every site
    are treated as coordinate errors and excluded.
    """
    sites = get_station_sites(read_stations(spark, data_dir))
    # The origin columns come first, so they break ties between equidistant centroids.
    centroids = materialize(
        sites.select("*", "*").toDF(*_ORIGIN_COLUMNS, "site_lat", "site_lon")
    )
    points = count_by_point(read_reports(spark, data_dir, "lat", "lon"))
    city_points = nearest_site(points, centroids).filter(col("distance_km") <= city_km)
    points = materialize(city_points.select(*points.columns))
    for _ in range(moves):
        centroids = materialize(_update_centroids(points, centroids))

    cluster_stats = (
        nearest_site(points, centroids)
        .groupBy(*_ORIGIN_COLUMNS)
        .agg(
            F.sum("reports").alias("reports"),
            weighted_mean("distance_km", "reports").alias("average_distance_km"),
        )
    )
    layout = centroids.join(cluster_stats, _ORIGIN_COLUMNS, "left").fillna(
        0, ["reports"]
    )
    return layout.toDF(
        "site_lat", "site_lon", "new_lat", "new_lon", *layout.columns[4:]
    )


def _update_centroids(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Run one k-means iteration.

    Each centroid is unioned in as a row with no reports, so empty clusters are preserved.
    """
    assignments = nearest_site(points, centroids).unionByName(
        centroids, allowMissingColumns=True
    )
    return assignments.groupBy(*_ORIGIN_COLUMNS).agg(
        coalesce(weighted_mean("lat", "reports"), F.min("site_lat")).alias("site_lat"),
        coalesce(weighted_mean("lon", "reports"), F.min("site_lon")).alias("site_lon"),
    )
