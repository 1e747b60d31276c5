"""Size checks that guard every broadcast or collect of input data.

Lookup tables are usually small, but this is not guaranteed. Operators check their size here and
fall back to a shuffle above the limits, which can be overridden in the session config.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, size, struct
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_BYTES_SETTING = "spark.beatbook.maxBroadcastBytes"
COLLECTED_ROWS_SETTING = "spark.beatbook.maxCollectedRows"

_DEFAULT_LIMITS = {BROADCAST_BYTES_SETTING: 32 * 2**20, COLLECTED_ROWS_SETTING: 2_000}
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_MEASURING_TASKS = 8


def _get_limit(df: DataFrame, config_key: str) -> int:
    return int(df.sparkSession.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the materialized table ``df`` is small enough to broadcast.

    The scan uses only a few tasks, which stop once they have read more rows than could fit.
    """
    limit = _get_limit(df, BROADCAST_BYTES_SETTING)
    row_bytes = _estimate_bytes(struct("*"), df.schema) + _ROW_OVERHEAD_BYTES
    row_sizes = df.select(row_bytes.alias("bytes")).coalesce(_MEASURING_TASKS)
    [(total_bytes,)] = (
        row_sizes.limit(limit // _ROW_OVERHEAD_BYTES + 1).agg(F.sum("bytes")).collect()
    )
    return (total_bytes or 0) <= limit


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the number of bytes that a value occupies in a row."""
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            lit(0),
        )
    elif isinstance(data_type, ArrayType | MapType):
        payload_bytes = octet_length(value.cast("string")) + _FIELD_BYTES * size(value)
    elif isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    else:
        payload_bytes = lit(0)
    return coalesce(payload_bytes.cast("long"), lit(0)) + _FIELD_BYTES


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` if it has few enough rows to embed in a query plan; otherwise return None."""
    limit = _get_limit(df, COLLECTED_ROWS_SETTING)
    table = df.limit(limit + 1).toArrow()
    return table if table.num_rows <= limit else None
