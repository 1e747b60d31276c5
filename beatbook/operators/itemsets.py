"""Level-wise frequent itemset mining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, posexplode, size

from beatbook.operators.aggregates import sums
from beatbook.operators.joins import lookup_join
from beatbook.operators.rows import union_by_name
from beatbook.workspace import materialize


def frequent_itemsets(
    baskets: DataFrame, items_col: str, weight_col: str, least: int
) -> DataFrame:
    """Return every non-empty itemset whose support (total ``weight_col``) is at least ``least``.

    ``items_col`` holds sorted arrays without duplicates. Each intermediate row is a frequent prefix
    and its suffix in one basket; each pass extends the prefixes by one suffix item, counts support,
    and prunes infrequent sets. Unlike in FP-growth, no task holds all baskets that contain an item.
    """
    prefixes = baskets.select(
        F.slice(items_col, 1, 0).alias(items_col),
        col(items_col).alias("rest"),
        weight_col,
    )
    levels = []
    while True:
        candidates = prefixes.select("*", posexplode("rest").alias("place", "item"))
        extended = candidates.withColumn(items_col, concat(items_col, array("item")))
        support = extended.groupBy(items_col).agg(*sums(weight_col))
        frequent = materialize(support.filter(col(weight_col) >= least))
        levels.append(frequent)
        # A frequent (k + 1)-itemset requires at least k + 1 frequent k-itemsets.
        if frequent.count() <= len(levels):
            return union_by_name(*levels)
        extendable = extended.filter(col("place") + 1 < size("rest"))
        frequent_prefixes = lookup_join(
            extendable, frequent, [items_col], "left_semi", stored=True
        )
        suffix = F.slice("rest", col("place") + 2, size("rest")).alias("rest")
        prefixes = materialize(frequent_prefixes.select(items_col, suffix, weight_col))
