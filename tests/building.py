"""Helpers for building small input tables from rows defined in tests. All rows are synthetic."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from beatbook.operators.sizing import BROADCAST_BYTES_SETTING, COLLECTED_ROWS_SETTING
from beatbook.sources.schemas import REPORT_COLUMNS, SOURCE_HEADERS
from beatbook.sources.sinks import write_parquet

FEED_START = datetime(2025, 7, 1)

# Force small inputs through the large-data code paths: no broadcasts and no partition coalescing.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES_SETTING: "0",
    COLLECTED_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _string_fields(*names: str) -> list[tuple]:
    return [(name, pa.string()) for name in names]


_SCHEMAS = {
    **{table: _string_fields(*columns) for table, columns in SOURCE_HEADERS.items()},
    "police_stations": _string_fields("station_id", "division", "x", "y", "address"),
    "zip_points": _string_fields("zip_code", "lat", "lon"),
    "mo_code_lines": _string_fields("line_text"),
    "crime_csv_lines": [
        *_string_fields("file_name"),
        ("line_no", pa.int64()),
        *_string_fields("line_text"),
    ],
    "report_feed": [
        ("change_id", pa.int64()),
        ("changed_at", pa.timestamp("us")),
        ("sent_at", pa.timestamp("us")),
        *_string_fields("op", *REPORT_COLUMNS),
    ],
}


def format_report_date(day: date) -> str:
    return f"{day:%m/%d/%Y} 12:00:00 AM"


def make_report(dr_no: str | None = "1", **overrides: str | None) -> dict:
    """Build a report row from valid defaults and the given field overrides."""
    return {
        "dr_no": dr_no,
        "date_rptd": "03/09/2020 12:00:00 AM",
        "date_occ": "03/08/2020 12:00:00 AM",
        "time_occ": "1200",
        "area_name": "North",
        "crm_cd_desc": "AGGRAVATED ASSAULT",
        "mocodes": "0100",
        "vict_age": "30",
        "vict_sex": "F",
        "premis_desc": "PARK",
        "status_desc": "Invest Cont",
        "address": "1 MAIN ST",
        "lat": "34.1",
        "lon": "-118",
        **overrides,
    }


def make_change(
    change_id: int,
    hour_offset: float,
    op: str,
    dr_no: str,
    hours_late: float = 0,
    **fields: str | None,
) -> dict:
    """Build a change event that occurs ``hour_offset`` hours after ``FEED_START``."""
    changed_at = FEED_START + timedelta(hours=hour_offset)
    return {
        "change_id": change_id,
        "changed_at": changed_at,
        "sent_at": changed_at + timedelta(hours=hours_late),
        "op": op,
        **(
            {"dr_no": dr_no, **fields}
            if op == "delete"
            else make_report(dr_no, **fields)
        ),
    }


def write_table(path: Path, table_name: str, rows: list) -> None:
    """Write dict or tuple rows to a single Parquet file using the table's schema."""
    schema = pa.schema(_SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: list) -> str:
    """Write only the given tables to a data folder and return its path."""
    for table_name, rows in tables.items():
        write_table(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def make_data_dir(folder: Path, reports: list = (), **tables: list) -> str:
    """Create a data folder with ``reports`` as the 2010-2019 extract. Omitted tables are empty."""
    empty_tables = {table_name: [] for table_name in _SCHEMAS}
    return write_tables(
        folder, **{**empty_tables, "crime_2010_2019": reports, **tables}
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_output_lines(folder: Path) -> list[str]:
    """Read the lines of an output folder's part files, in file name order."""
    part_files = sorted(folder.glob("part-*"))
    return [
        line for file in part_files for line in file.read_text("utf-8").splitlines()
    ]


@contextmanager
def stop_before_commit(monkeypatch, folder_suffix: str) -> Iterator[None]:
    """Simulate a crash between writing a table step and committing it, and expect the job to fail."""

    def write_and_fail(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
        written_df = write_parquet(df, path, *partition_by)
        if path.endswith(folder_suffix):
            Path(path, "_SUCCESS").unlink()
            raise InterruptedError("simulated stop")
        return written_df

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr("beatbook.sources.versioned.write_parquet", write_and_fail)
        yield
