"""Matching space-separated lists of codes against a lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import exists, lit

from beatbook.functions.text import split_tokens
from beatbook.operators.joins import lookup_join
from beatbook.operators.rows import explode_tokens
from beatbook.operators.sizing import collect_if_small


def flag_any_code(
    facts: DataFrame,
    codes_col: str,
    lookup: DataFrame,
    flag_col: str,
    listed: bool = True,
) -> DataFrame:
    """Add ``flag_col``: whether ``codes_col`` contains any ``code`` in ``lookup``.

    With ``listed=False``, check for any code missing from ``lookup`` instead.

    Rows are never duplicated. A small lookup is inlined as an ``IN`` list, which avoids a join; a
    large one is matched against the distinct code lists, and the flags are joined back.
    """
    known_codes = lookup.select("code").dropna().distinct()
    collected = collect_if_small(known_codes)
    if collected is not None:
        values = collected["code"].to_pylist()
        has_match = exists(
            split_tokens(codes_col), lambda code: code.isin(values) == listed
        )
        return facts.withColumn(flag_col, has_match)
    exploded = explode_tokens(facts.select(codes_col).distinct(), codes_col, "code")
    matches = lookup_join(
        exploded, known_codes, ["code"], "left_semi" if listed else "left_anti"
    )
    flags = matches.select(codes_col, lit(True).alias(flag_col)).distinct()
    flagged = lookup_join(facts, flags, [codes_col], "left").fillna(False, [flag_col])
    return flagged.select(*facts.columns, flag_col)


def semi_join_codes(facts: DataFrame, codes_col: str, lookup: DataFrame) -> DataFrame:
    """Keep the rows that contain at least one ``code`` in ``lookup``, without duplicating them."""
    return (
        flag_any_code(facts, codes_col, lookup, "_listed")
        .filter("_listed")
        .drop("_listed")
    )
