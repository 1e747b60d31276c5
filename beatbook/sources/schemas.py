"""Input table names, schemas and source file header mappings."""

from collections.abc import Iterable

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EARLY_EXTRACT = "crime_2010_2019"
LATE_EXTRACT = "crime_2020_2025"
EXTRACTS = (EARLY_EXTRACT, LATE_EXTRACT)

# Maps each column name to its header in the source CSV files, in file order.
REPORT_HEADERS = {
    "dr_no": "DR_NO",
    "date_rptd": "Date Rptd",
    "date_occ": "DATE OCC",
    "time_occ": "TIME OCC",
    "area_name": "AREA NAME",
    "crm_cd_desc": "Crm Cd Desc",
    "mocodes": "Mocodes",
    "vict_age": "Vict Age",
    "vict_sex": "Vict Sex",
    "premis_desc": "Premis Desc",
    "status_desc": "Status Desc",
    "address": "ADDRESS",
    "lat": "LAT",
    "lon": "LON",
}
SOURCE_HEADERS = {
    EARLY_EXTRACT: REPORT_HEADERS,
    LATE_EXTRACT: REPORT_HEADERS,
    "police_stations": {
        "station_id": "STATION ID",
        "division": "DIVISION",
        "address": "ADDRESS",
        "x": "X",
        "y": "Y",
    },
    "zip_census": {
        "zip_code": "Zip Code",
        "total_population": "Total Population",
        "total_households": "Total Households",
        "average_household_size": "Average Household Size",
    },
    "zip_income": {
        "zip_code": "Zip Code",
        "community": "Community",
        "estimated_median_income": "Estimated Median Income",
    },
}

REPORT_COLUMNS = tuple(REPORT_HEADERS)
# All report columns except the report number.
REPORT_DETAILS = REPORT_COLUMNS[1:]


def text_schema(columns: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in columns])


FEED_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("sent_at", TimestampNTZType()),
        *text_schema(["op", *REPORT_COLUMNS]),
    ]
)
