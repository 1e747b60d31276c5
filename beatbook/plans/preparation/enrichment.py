"""Row-level enrichment of reports with codebook and station data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from beatbook.functions.text import split_tokens
from beatbook.operators.joins import lookup_join
from beatbook.plans.definitions import (
    read_stations,
    filter_located,
    with_division_station,
)
from beatbook.sources.tables import read_codebook, read_reports


def get_code_descriptions(codebook: DataFrame) -> DataFrame:
    """Return one ``description`` per ``code``, taking the minimum if there are several."""
    return codebook.groupBy("code").agg(F.min("description").alias("description"))


def report_mo_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each report's MO codes into numbered rows with their descriptions.

    Codes missing from the codebook are kept with a null description.
    """
    reports = read_reports(spark, data_dir, "dr_no", "mocodes")
    exploded = reports.select(
        "dr_no", posexplode(split_tokens("mocodes")).alias("place", "code")
    )
    descriptions = get_code_descriptions(read_codebook(spark, data_dir))
    enriched = lookup_join(exploded, descriptions, ["code"], "left")
    return enriched.select(
        "dr_no", (col("place") + 1).alias("code_no"), "code", "description"
    )


def nearest_division_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the nearest station in the same division, and its distance, to each geolocated report."""
    located = filter_located(
        read_reports(spark, data_dir, "dr_no", "area_name", "lat", "lon")
    )
    enriched = with_division_station(
        located, read_stations(spark, data_dir, "station_id")
    )
    return enriched.select(
        "dr_no", "division", "lat", "lon", "station_id", "distance_km"
    )
