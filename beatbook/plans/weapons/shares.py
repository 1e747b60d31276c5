"""The share of reports that involve a weapon."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from beatbook.operators.codes import flag_any_code
from beatbook.plans.definitions import (
    flag_weapons,
    filter_weapon_codes,
    with_area,
    with_report_day,
)
from beatbook.sources.tables import read_codebook, read_reports


def weapon_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gun and weapon report counts and the weapon share per area and year.

    Unlike the weapon report, this requires no coordinates or station, so it includes all reports.
    """
    codebook = read_codebook(spark, data_dir)
    reports = read_reports(spark, data_dir, "date_rptd", "area_name", "mocodes")
    flagged = flag_weapons(with_report_day(with_area(reports)), codebook)
    flagged = flag_any_code(
        flagged, "mocodes", filter_weapon_codes(codebook, ["gun"]), "gun"
    )
    totals = flagged.groupBy("area", "year").agg(
        count("*").alias("reports"),
        count_if("weapon").alias("weapon_reports"),
        count_if("gun").alias("gun_reports"),
    )
    return totals.withColumn("weapon_share", col("weapon_reports") / col("reports"))
