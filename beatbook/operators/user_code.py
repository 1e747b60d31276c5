"""Operators that run user-supplied Python UDFs or SQL."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.types import DataType


def apply_scalar_udf(
    df: DataFrame,
    column: str,
    func: Callable,
    return_type: DataType | str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` by applying ``func`` to each value of ``column``; None becomes null.

    The UDF is called once per row, so aggregate to distinct values first where possible.
    """
    return df.withColumn(output_col, udf(func, return_type, useArrow=True)(column))


def sql_over_views(
    spark: SparkSession, statement: str, **views: DataFrame
) -> DataFrame:
    """Register each DataFrame as a temporary view named after its keyword, then run ``statement``.

    The views replace any with the same names and remain in the session for later statements.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
