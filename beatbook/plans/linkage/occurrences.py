"""Conversion of reports to spatiotemporal events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_date

from beatbook.operators.rows import require_not_empty, require_not_null
from beatbook.plans.definitions import filter_valid_coordinates, with_occurrence_day

OCCURRENCE_COLUMNS = ("dr_no", "crm_cd_desc", "date_occ", "lat", "lon")


def to_occurrences(reports_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``dr_no``, ``offense``, ``day``, ``lat`` and ``lon`` from rows where all are valid."""
    valid_df = require_not_empty(require_not_null(reports_df, "dr_no"), "crm_cd_desc")
    return filter_valid_coordinates(with_occurrence_day(valid_df)).select(
        "dr_no",
        col("crm_cd_desc").alias("offense"),
        unix_date("occurred_on").alias("day"),
        "lat",
        "lon",
        *extra_columns,
    )
