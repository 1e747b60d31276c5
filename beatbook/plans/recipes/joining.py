"""Recipes for joining reports and lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper

from beatbook.functions.text import zero_pad
from beatbook.operators.codes import semi_join_codes
from beatbook.operators.joins import join_ignore_case, many_to_many_join
from beatbook.operators.nearest import nearest_in_group
from beatbook.plans.definitions import (
    OPEN_STATUSES,
    read_stations,
    filter_located,
    filter_weapon_codes,
)
from beatbook.sources.tables import read_codebook, read_reports, read_table

COMMUNITY_POPULATIONS_SQL = """
SELECT repeat('0', 5 - length(c.zip_code)) || c.zip_code AS zip_code, community, total_population
FROM zip_income i JOIN zip_census c
  ON repeat('0', 5 - length(i.zip_code)) || i.zip_code
    = repeat('0', 5 - length(c.zip_code)) || c.zip_code
"""


def community_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join community names to populations on ZIP code. Duplicate join keys fan out."""
    padded_key = {"zip_code": zero_pad("zip_code")}
    communities = read_table(spark, data_dir, "zip_income", "zip_code", "community")
    census = read_table(spark, data_dir, "zip_census", "zip_code", "total_population")
    return many_to_many_join(
        communities.withColumns(padded_key), census.withColumns(padded_key), "zip_code"
    )


GUN_REPORTS_SQL = """
SELECT dr_no, mocodes FROM reports
WHERE list_has_any(codes, (SELECT list(code) FROM codebook WHERE description ILIKE '%gun%'))
"""


def gun_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with a gun-related MO code, using a semi join to avoid duplicates."""
    gun_codes = filter_weapon_codes(read_codebook(spark, data_dir), ["gun"])
    return semi_join_codes(
        read_reports(spark, data_dir, "dr_no", "mocodes"), "mocodes", gun_codes
    )


RESPONSIBLE_STATIONS_SQL = """
SELECT dr_no, area_name, station_id, division
FROM raw_reports JOIN police_stations ON upper(area_name) = upper(division)
"""


def responsible_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each report to every station in its division, matching names case-insensitively."""
    reports = read_reports(spark, data_dir, "dr_no", "area_name")
    stations = read_table(spark, data_dir, "police_stations", "station_id", "division")
    return join_ignore_case(reports, stations, "area_name", "division")


OPEN_CASE_DISTANCES_SQL = """
SELECT dr_no, division, distance_km FROM reports JOIN division_stations USING (lat, lon, area)
WHERE status_desc IN ('UNK', 'Invest Cont')
"""


def open_case_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each open report to the nearest station in its division."""
    reports = read_reports(
        spark, data_dir, "dr_no", "status_desc", "area_name", "lat", "lon"
    )
    open_reports = filter_located(
        reports.filter(col("status_desc").isin(*OPEN_STATUSES))
    )
    open_reports = open_reports.withColumn("division", upper("area_name"))
    distances = nearest_in_group(
        open_reports, read_stations(spark, data_dir), "division"
    )
    return distances.select("dr_no", "division", "distance_km")
