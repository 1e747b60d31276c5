"""Outlier detection for report coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct

from beatbook.operators.joins import lookup_join
from beatbook.operators.nearest import nearest_site
from beatbook.plans.definitions import read_stations, filter_located, get_station_sites
from beatbook.sources.tables import read_reports
from beatbook.workspace import materialize

# Common coordinate entry errors, each with the corrected latitude and longitude.
_COORDINATE_CORRECTIONS_EXPR = """stack(4,
    'swapped', lon, lat,
    'lat_sign', -lat, lon,
    'lon_sign', lat, -lon,
    'both_signs', -lat, -lon
) AS (slip, lat, lon)"""


def misplaced_points(
    spark: SparkSession, data_dir: str, city_km: float = 50.0
) -> DataFrame:
    """List reports more than ``city_km`` from every station and suggest corrected coordinates.

    A single outlier can add kilometres to its division's mean distance. ``slip`` is the error type
    whose correction puts the point closest to a station, or null if none is within ``city_km``.
    """
    sites = materialize(get_station_sites(read_stations(spark, data_dir)))
    reports = read_reports(spark, data_dir, "dr_no", "lat", "lon")
    points = filter_located(reports.select("lat", "lon").distinct())
    in_city = col("distance_km") <= city_km
    outliers = materialize(
        nearest_site(points, sites).filter(~in_city).drop(*sites.columns).distinct()
    )

    candidates = outliers.selectExpr(
        "struct(lat, lon) AS written", _COORDINATE_CORRECTIONS_EXPR
    )
    corrected_coords = col("lat").alias("meant_lat"), col("lon").alias("meant_lon")
    corrections = (
        nearest_site(candidates, sites)
        .filter(in_city)
        .groupBy("written")
        .agg(
            min_by(
                struct("slip", *corrected_coords), struct("distance_km", "slip")
            ).alias("best")
        )
        .select("written.*", "best.*")
    )
    with_corrections = outliers.join(corrections, ["lat", "lon"], "left")
    outlier_reports = lookup_join(
        filter_located(reports), with_corrections, ["lat", "lon"]
    )
    return outlier_reports.select("dr_no", *with_corrections.columns)
