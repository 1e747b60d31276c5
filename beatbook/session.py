"""SparkSession setup for jobs run from the command line."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    # Checkpoints hold intermediate results, so clean them up once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid falling back to sort-based aggregation when building a sketch per area and year.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and executor sizing are left to ``spark-submit``."""
    settings = {**SPARK_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
