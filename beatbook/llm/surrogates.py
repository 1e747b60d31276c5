"""PII pseudonymization using keyed surrogates that preserve type, gender, script and format.

Mentions are normalized to entities, so ``555-010-2000`` and ``(555) 010-2000`` are the same entity.
Each entity has one surrogate across the corpus, which preserves coreference. Surrogates are derived
from a hash of the key and the entity, and regenerated on collision with a real entity or another
surrogate, so the mapping is one-to-one. Known given names are instead permuted within their script
and gender.
"""

import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    initcap,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    pmod,
    regexp_extract,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from beatbook.llm.corpus import doc_join_key, pack_and_join, unpack_with_text
from beatbook.llm.expressions import let, replace_spans
from beatbook.llm.personal_data import GIVEN_NAMES, find_mentions
from beatbook.operators.joins import lookup_join
from beatbook.workspace import materialize

# Maps each character pattern to its replacement alphabet. Unmatched characters are unchanged.
_ALPHABETS = {
    r"\d": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsGreek}": "βγδκλμνπρστφχ",
    r"\p{IsArmenian}": "աբգդեիլկմնոսվտր",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסרשת",
    r"\p{IsArabic}": "ابتجحدرسعفقكلمنهوي",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそ",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソ",
    r"\p{IsHan}": "山川林田石木水火金土日月天文安平",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
_HEXADECIMAL = {"[0-9a-f]": "0123456789abcdef"}
# Surname suffixes that are preserved because they indicate gender.
_GENDERED_ENDING = "(?<=..)(ова|ева|ина|ская|ов|ев|ин|ский|ος|ης|ας|ου|ska|ski|ová)$"
_COUNTRY_CODE = r"^\+\d{1,3}(?=[ .(-])"
# After this many attempts, treat the value space as saturated and add one character per retry.
_SAME_LENGTH_ATTEMPTS = 6
_MAX_ATTEMPTS = 40
_SPANS_TYPE = "array<struct<start:int,end:int,kind:string,replacement:string>>"


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII with surrogates and add ``replacements``, preserving all rows and columns.

    Each entry holds the original's ``start`` and ``end`` in code points, its ``kind`` and the
    ``replacement``; the original value is not stored. ``n_chars`` is updated to match the text, and
    any existing ``replacements`` column is dropped. Rows without PII, including those with null
    text, are unchanged. Rows with null or duplicate IDs are each rewritten based on their own text.

    Anyone with ``key`` can verify guesses, and the key appears in query plans, so keep both private.
    For a given key, an entity gets the same surrogate in every corpus unless a collision forces a
    retry. When two entities generate the same surrogate, the one that sorts first keeps it.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    mentions = materialize(
        find_mentions(docs).withColumn("entity", _normalize_entity())
    )
    surrogates = assign_surrogates(mentions.select("kind", "entity").distinct(), key)
    mapped_mentions = lookup_join(mentions, surrogates, ["kind", "entity"], stored=True)
    span = struct("start", "end", "kind", _match_mention_format().alias("replacement"))
    spans = mapped_mentions.groupBy("doc").agg(
        sort_array(collect_set(span)).alias("spans")
    )

    joined = pack_and_join(docs.drop("replacements"), doc_join_key(), spans)
    with_replacements = joined.withColumn(
        "replacements", coalesce("spans", array().cast(_SPANS_TYPE))
    )
    text = when(col("spans").isNotNull(), replace_spans(col("row.text"), col("spans")))
    return unpack_with_text(with_replacements, text, "replacements")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct (``kind``, ``entity``) pair a ``surrogate`` unique within its kind."""
    entities = materialize(entities)
    name_mapping = _given_name_cycle(key)
    permuted_name = try_element_at(
        map_from_arrays(lit(list(name_mapping)), lit(list(name_mapping.values()))),
        col("entity"),
    )
    assigned_dfs = [
        entities.withColumn("surrogate", permuted_name).dropna(subset="surrogate")
    ]
    originals = entities.withColumnRenamed("entity", "surrogate")
    pending = entities.filter(permuted_name.isNull())
    for attempt in range(_MAX_ATTEMPTS):
        candidates = pending.withColumn("surrogate", _generate_surrogate(key, attempt))
        deduplicated = candidates.groupBy("kind", "surrogate").agg(
            F.min("entity").alias("entity")
        )
        reserved = reduce(
            DataFrame.unionByName, (df.drop("entity") for df in assigned_dfs), originals
        )
        available = deduplicated.join(reserved, ["kind", "surrogate"], "left_anti")
        assigned_dfs.append(
            materialize(available).filter(~col("surrogate").isin(list(name_mapping)))
        )
        pending = materialize(
            pending.join(assigned_dfs[-1], ["kind", "entity"], "left_anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs)
    raise RuntimeError(
        "the corpus holds too large a part of all IP addresses to tell them apart"
    )


def _given_name_cycle(key: str) -> dict[str, str]:
    """Map each given name to the next of the same script and gender, in cyclic HMAC order."""

    def hash_name(name: str) -> bytes:
        return hmac.digest(key.encode(), name.encode(), "sha256")

    name_mapping = {}
    for names in GIVEN_NAMES.values():
        sorted_names = sorted(map(str.lower, names), key=hash_name)
        name_mapping.update(zip(sorted_names, sorted_names[1:] + sorted_names[:1]))
    return name_mapping


def _is_numeric_kind() -> Column:
    return col("kind").isin("account", "card", "insurance", "phone")


def _normalize_entity() -> Column:
    """Strip separators and country calling codes from numeric mentions; lowercase all others."""
    digits = regexp_replace("mention", rf"{_COUNTRY_CODE}|[^A-Z\d]", "")
    return when(_is_numeric_kind(), digits).otherwise(lower("mention"))


def _match_mention_format() -> Column:
    mention = col("mention")
    surrogate = col("surrogate")
    formatted_digits = zip_with(
        split(regexp_replace(mention, _COUNTRY_CODE, ""), r"[A-Z\d]"),
        split(surrogate, ""),
        lambda separator, digit: concat_ws("", separator, digit),
    )
    number = concat(
        regexp_extract(mention, _COUNTRY_CODE, 0), array_join(formatted_digits, "")
    )
    return (
        when(_is_numeric_kind(), number)
        .when(
            (mention == upper(mention)) & (mention != lower(mention)), upper(surrogate)
        )
        .when(col("kind").isin("name", "street"), initcap(surrogate))
        .otherwise(surrogate)
    )


def _generate_surrogate(key: str, attempt: int) -> Column:
    """Generate a candidate surrogate for each ``entity`` according to its ``kind``."""
    kind, entity = col("kind"), col("entity")
    pad_length = max(0, attempt + 1 - _SAME_LENGTH_ATTEMPTS)
    letter_padding = lit(("ba" * pad_length)[:pad_length])
    digit_padding = lit("0" * pad_length)
    # Female and male forms of a surname share a seed so that their surrogates share a stem.
    root = when(kind == "name", regexp_replace(entity, _GENDERED_ENDING, "")).otherwise(
        entity
    )

    def build_candidate(seed: Column) -> Column:
        stem = _substitute_chars(concat(letter_padding, root), seed)
        name = concat(stem, regexp_extract(entity, _GENDERED_ENDING, 0))
        # The .example TLD is reserved, so a surrogate can never be a real email address.
        email_prefix = concat(letter_padding, regexp_replace(entity, r"\.[^.]+$", ""))
        # Preserve the first digit, which identifies the card network or phone trunk prefix.
        suffix = _substitute_chars(concat(substr(entity, lit(2)), digit_padding), seed)
        number = concat(substring(entity, 1, 1), suffix)
        return (
            when(kind == "name", name)
            .when(
                kind == "email",
                concat(_substitute_chars(email_prefix, seed), lit(".example")),
            )
            .when(
                kind == "ip", _ipv4_surrogate(entity, seed, same_widths=not pad_length)
            )
            .when(
                kind == "ipv6",
                _ipv6_surrogate(entity, seed, same_widths=not pad_length),
            )
            .when(
                kind == "street", _street_address_surrogate(entity, seed, digit_padding)
            )
            .when(kind == "account", _iban_surrogate(entity, seed))
            .when(
                kind == "card",
                let(number, lambda digits: _match_luhn_validity(entity, digits)),
            )
            .otherwise(number)
        )

    inner_hash = sha2(concat_ws("\0", lit(key), kind, root, lit(str(attempt))), 256)
    return let(sha2(concat(lit(key), inner_hash), 256), build_candidate)


def _substitute_chars(
    text: Column, seed: Column, alphabets: dict[str, str] = _ALPHABETS
) -> Column:
    def substitute_char(char: Column, index: Column) -> Column:
        matching_alphabets = (
            when(char.rlike(pattern), alphabet)
            for pattern, alphabet in alphabets.items()
        )
        return let(
            coalesce(*matching_alphabets, char),
            lambda alphabet: substring(
                alphabet, _seeded_randint(length(alphabet), seed, index) + 1, 1
            ),
        )

    return array_join(transform(split(text, ""), substitute_char), "")


def _seeded_randint(upper_bound: Column, seed: Column, index: Column) -> Column:
    return pmod(xxhash64(seed, index), upper_bound).cast("int")


def _ipv4_surrogate(entity: Column, seed: Column, same_widths: bool) -> Column:
    def replace_octet(octet: Column, index: Column) -> Column:
        bounds = lit([1, 10, 100, 256])
        width = length(octet)
        low, high = (
            (bounds[width - 1], bounds[width])
            if same_widths
            else (bounds[0], bounds[3])
        )
        return (low + _seeded_randint(high - low, seed, index)).cast("string")

    return array_join(transform(split(entity, r"\."), replace_octet), ".")


def _ipv6_surrogate(entity: Column, seed: Column, same_widths: bool) -> Column:
    """Generate an IPv6 address, preserving the first group because it identifies the scope."""

    def pad_group(group: Column) -> Column:
        return when(group != "", lpad(group, 4, "0")).otherwise(group)

    groups = split(substr(entity, lit(5)), ":")
    suffix = array_join(groups if same_widths else transform(groups, pad_group), ":")
    return concat(
        substring(entity, 1, 4), _substitute_chars(suffix, seed, _HEXADECIMAL)
    )


def _street_address_surrogate(
    entity: Column, seed: Column, digit_padding: Column
) -> Column:
    """Generate an address with the same street type and a house number with no leading zero."""
    body, street_type = (
        regexp_extract(entity, r"^\d(.*)( \S+)$", group) for group in (1, 2)
    )
    first_digit = (_seeded_randint(lit(9), seed, lit(-1)) + 1).cast("string")
    return concat(
        first_digit, _substitute_chars(concat(digit_padding, body), seed), street_type
    )


def _iban_surrogate(entity: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""

    def update_mod97(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    def build_iban(bban: Column) -> Column:
        chars = split(concat(bban, country, lit("00")), "")
        check_digits = 98 - aggregate(chars, lit(0), update_mod97)
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), bban)

    country = substring(entity, 1, 2)
    return let(upper(_substitute_chars(substr(entity, lit(5)), seed)), build_iban)


def _match_luhn_validity(original: Column, digits: Column) -> Column:
    """Choose the last digit so that the Luhn check passes if and only if the original's does."""
    prefix = substring(digits, 1, length(digits) - 1)
    candidates = array(
        digits, *(concat(prefix, lit(str(digit))) for digit in range(10))
    )

    def is_luhn_valid(number: Column) -> Column:
        return call_function("luhn_check", number)

    return F.filter(
        candidates,
        lambda candidate: is_luhn_valid(candidate) == is_luhn_valid(original),
    )[0]
