"""Co-occurrence, frequent itemset and similarity analysis of MO code sets.

A report's code set is the union of the codes in all rows with its ``dr_no``, so duplicates have no
effect. Codes do not have to be in the codebook.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from beatbook.functions.text import split_tokens
from beatbook.operators.aggregates import count_by
from beatbook.operators.itemsets import frequent_itemsets
from beatbook.operators.joins import lookup_join
from beatbook.operators.rows import require_not_null
from beatbook.operators.similarity import MIN_SIMILARITY, find_most_similar
from beatbook.plans.definitions import is_closed
from beatbook.sources.tables import read_reports
from beatbook.workspace import materialize


def collect_code_sets(reports_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the sorted distinct ``codes`` and extra aggregates for each ``dr_no`` that has codes.

    Sets are merged before the shuffle and bounded by the vocabulary size, regardless of a report's
    row count. ``aggregates`` run on rows exploded by code, so they must be duplicate-insensitive.
    """
    valid_df = require_not_null(reports_df, "dr_no")
    exploded_df = valid_df.withColumn("code", explode_outer(split_tokens("mocodes")))
    codes = sort_array(collect_set("code")).alias("codes")
    return (
        exploded_df.groupBy("dr_no").agg(codes, *aggregates).filter(size("codes") > 0)
    )


def explode_code_pairs(code_sets_df: DataFrame) -> DataFrame:
    """Pair each ``code_a``, at index ``place``, with itself and every later code as ``code_b``."""
    exploded_df = code_sets_df.select(
        "codes", posexplode("codes").alias("place", "code_a")
    )
    remaining_codes = F.slice("codes", col("place") + 1, size("codes"))
    return exploded_df.withColumn("code_b", explode(remaining_codes))


def mo_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count code co-occurrences. A ``lift`` above one means more often than expected by chance."""
    # Self-pairs provide the per-code counts and the total report count in the same pass.
    counts_df = materialize(
        explode_code_pairs(
            collect_code_sets(read_reports(spark, data_dir, "dr_no", "mocodes"))
        )
        .groupBy("code_a", "code_b")
        .agg(count("*").alias("together"), count_if(col("place") == 0).alias("leading"))
    )
    self_pairs_df = counts_df.filter("code_a = code_b")
    pairs_df = counts_df.filter("code_a != code_b")
    for side in ("a", "b"):
        totals_df = self_pairs_df.select(
            f"code_{side}", col("together").alias(f"reports_{side}")
        )
        pairs_df = lookup_join(pairs_df, totals_df, [f"code_{side}"], stored=True)
    expected_count = (
        col("reports_a")
        / self_pairs_df.agg(F.sum("leading")).scalar()
        * col("reports_b")
    )
    lift = (col("together") / expected_count).alias("lift")
    return pairs_df.select(
        "code_a", "code_b", "together", "reports_a", "reports_b", lift
    )


def frequent_mo_sets(
    spark: SparkSession, data_dir: str, least_reports: int = 5, one_in: int = 1000
) -> DataFrame:
    """Find all frequent itemsets of two or more codes.

    An itemset must appear in at least ``least_reports`` reports and have a support of at least
    ``1 / one_in`` among reports that have codes.
    """
    code_sets_df = collect_code_sets(read_reports(spark, data_dir, "dr_no", "mocodes"))
    baskets_df = materialize(count_by(code_sets_df, ["codes"], "reports"))
    [(total_reports,)] = baskets_df.agg(coalesce(F.sum("reports"), lit(0))).collect()
    min_count = max(least_reports, (total_reports + one_in - 1) // one_in)
    itemsets_df = frequent_itemsets(baskets_df, "codes", "reports", min_count)
    return itemsets_df.filter(size("codes") >= 2).select(
        array_join("codes", " ").alias("codes"),
        size("codes").alias("set_size"),
        "reports",
        (col("reports") / total_reports).alias("support"),
    )


def similar_mo_reports(
    spark: SparkSession, data_dir: str, least_codes: int = 4
) -> DataFrame:
    """Match each unsolved report to the solved report with the most similar codes, as a lead.

    ``similarity`` is the Jaccard index of the code sets and must be at least 3/4. A report is
    solved if any of its rows is closed. Code sets are deduplicated before matching.
    """
    raw_df = read_reports(spark, data_dir, "dr_no", "mocodes", "status_desc")
    reports_df = collect_code_sets(raw_df, bool_or(is_closed()).alias("solved"))
    min_set_size = when(col("solved"), least_codes * MIN_SIMILARITY).otherwise(
        least_codes
    )
    reports_df = materialize(reports_df.filter(size("codes") >= min_set_size))
    unsolved_df = reports_df.filter(~col("solved")).drop("solved")
    solved_df = (
        reports_df.filter("solved")
        .groupBy("codes")
        .agg(F.min("dr_no").alias("solved_dr_no"))
    )
    best_matches_df = find_most_similar(
        unsolved_df.select("codes").distinct(), solved_df, "solved_dr_no"
    )
    return lookup_join(unsolved_df, best_matches_df, ["codes"]).select(
        "dr_no", "solved_dr_no", col("shared").alias("shared_codes"), "similarity"
    )
