"""Operations on small sets represented as sorted arrays."""

from collections.abc import Callable, Iterable
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, getbit

from beatbook.functions import ColumnLike


def subset_masks(
    items: ColumnLike, max_len: int, sizes: Callable[[int], Iterable[int]]
) -> Column:
    """Return bitmasks for the subsets of an n-element array whose size is in ``sizes(n)``.

    Returns null for arrays longer than ``max_len``. Apply a mask with :func:`apply_subset_mask`.
    """

    def build_masks_sql(length: int) -> str:
        bits = [1 << i for i in range(length)]
        masks = (
            sum(combo) for size in sizes(length) for combo in combinations(bits, size)
        )
        return f"array({', '.join(map(str, masks))})"

    masks_by_length = expr(
        f"array({', '.join(map(build_masks_sql, range(max_len + 1)))})"
    )
    return get(masks_by_length, F.size(items))


def apply_subset_mask(items: ColumnLike, mask: ColumnLike) -> Column:
    """Select the items whose bit is set in ``mask``, preserving order."""
    return F.filter(items, lambda _, i: getbit(mask, i) == 1)
