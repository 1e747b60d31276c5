"""Map values to labels and flags."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, when

from beatbook.functions import ColumnLike, as_column


def bucketize(
    value: ColumnLike, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the bucket label for ``value``. Edges are inclusive lower bounds; null stays null."""
    if not edges or len(labels) != len(edges) + 1 or list(edges) != sorted(set(edges)):
        raise ValueError("band needs rising edges and one more label than edges")
    value = as_column(value)
    bucket = when(value >= edges[-1], labels[-1])
    for edge, label in zip(edges, labels):
        bucket = bucket.when(value < edge, label)
    return bucket


def flag_not_in(value: ColumnLike, values: Sequence[str]) -> Column:
    """Return true if ``value`` is null or has no exact match in ``values``."""
    return isnull(value) | ~as_column(value).isin(*values)
