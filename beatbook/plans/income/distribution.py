"""Income distribution across the population."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, try_divide

from beatbook.operators.ordering import with_running_total
from beatbook.plans.income.per_person import read_zip_incomes, read_zip_populations
from beatbook.workspace import materialize


def income_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population-weighted deciles of income per person and each decile's income share.

    ZIP codes are sorted by ascending income and never split: each is assigned to the decile of
    its first resident.
    """
    zip_stats = read_zip_incomes(spark, data_dir).join(
        read_zip_populations(spark, data_dir), "zip_code"
    )
    zip_stats = materialize(
        zip_stats.withColumn("earned", col("population") * col("income"))
    )
    [(total_population, total_income)] = zip_stats.agg(
        F.sum("population"), F.sum("earned")
    ).collect()
    cumulative_df = with_running_total(
        zip_stats, ["income", "zip_code"], "population", "poorer"
    )
    decile = (
        call_function("div", col("poorer") * 10, lit(total_population).cast("long")) + 1
    )
    return cumulative_df.groupBy(decile.cast("int").alias("decile")).agg(
        count("*").alias("zip_codes"),
        F.sum("population").alias("population"),
        (F.sum("earned") / F.sum("population")).alias("mean_income"),
        try_divide(F.sum("earned"), lit(total_income)).alias("income_share"),
    )
