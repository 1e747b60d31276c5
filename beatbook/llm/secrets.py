"""Incremental secret scanning.

Each document version is content-addressed as a blob, keyed by the SHA-256 of its text. A ledger
records the rule versions applied to each blob and their findings. A scan evaluates only the
(blob, rule version) pairs missing from the ledger, appends the results, and joins the findings back
to the input rows on the blob hash. Changing a rule therefore reruns only that rule.

The ledger is a directory with one Parquet subdirectory per scan; incomplete scans are ignored.
It stores the offsets and kinds of findings, never the secret values.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from beatbook.llm.corpus import (
    pack_and_join,
    merge_spans,
    unpack_with_text,
    text_or_empty,
)
from beatbook.llm.expressions import find_all, match_spans, replace_spans
from beatbook.operators.joins import lookup_join
from beatbook.sources.files import list_completed_folders
from beatbook.sources.sinks import write_parquet_subfolder
from beatbook.workspace import join_path, resolve_table_folder


class Rule(NamedTuple):
    """A detection rule defined by a Java regex.

    Leftmost matches are reported if capture ``group`` has at least ``least_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]}"
        )


GENERIC_RULES = (
    Rule(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)
# Match a private key through its END line, allowing headers and source-code escapes and quotes.
# For a truncated key, match as long as the content looks like Base64.
_KEY_LABEL = "[A-Z0-9 ]{0,16}PRIVATE KEY(?: BLOCK)?-----"
_FULL_KEY_PATTERN = rf"(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
_TRUNCATED_KEY_PATTERN = r"(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{16,}+)*+"
# Credentials identifiable by their documented format.
FORMAT_RULES = (
    Rule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL}(?:{_FULL_KEY_PATTERN}|{_TRUNCATED_KEY_PATTERN})",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer_token", r"Bearer [\w.~+/-]{32,}+=*"),
    Rule(
        "code_host_token",
        r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{36,}|glpat-[\w-]{20,}",
    ),
    Rule("cloud_key", r"AIza[\w-]{35}"),
    Rule("payment_key", "[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)
RULES = GENERIC_RULES + FORMAT_RULES

_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule:string,start:int,end:int>>"
_FINDINGS_TYPE = "array<struct<kind:string,start:int,end:int>>"


def scan_secrets(
    docs: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[Rule] = RULES,
    id_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``id_cols`` and ``findings`` for every row, preserving null and duplicate IDs.

    Each finding has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points.
    Findings are sorted by start, then by rule order. If ``ledger_dir`` is omitted, a new ledger is
    created in the shared directory.
    """
    kinds = lit([rule.kind for rule in rules])
    sorted_findings = transform(
        sort_array(collect_set(struct("start", "rank", "end"))),
        lambda finding: struct(kinds[finding.rank], finding.start, finding.end),
    )
    by_blob = _refresh_findings(docs, ledger_dir, rules).groupBy("blob")
    blob_findings = by_blob.agg(sorted_findings.cast(_FINDINGS_TYPE).alias("findings"))
    doc_hashes = docs.select(struct(*id_cols).alias("path"), _blob_hash())
    findings = coalesce("findings", array().cast(_FINDINGS_TYPE)).alias("findings")
    return lookup_join(doc_hashes, blob_findings, ["blob"], "left").select(
        "path.*", findings
    )


def redact_secrets(
    docs: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[Rule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each group of overlapping or adjacent findings with a single placeholder.

    All rows and columns are preserved, and ``n_chars`` is updated to match the text. Rows without
    findings, including those with null text, are unchanged.
    """
    joined = pack_and_join(
        docs,
        _blob_hash(),
        merge_spans(_refresh_findings(docs, ledger_dir, rules), "blob"),
    )
    spans = transform(
        "spans", lambda span: span.withField("replacement", lit(placeholder))
    )
    redacted = when(col("spans").isNotNull(), replace_spans(col("row.text"), spans))
    return unpack_with_text(joined, redacted)


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame | None:
    """Read ``blob``, ``rules`` and ``findings`` from completed scans. Return None if none exist."""
    scan_paths = [
        join_path(ledger_dir, name)
        for name in list_completed_folders(spark, ledger_dir)
    ]
    return (
        spark.read.schema(_LEDGER_SCHEMA).parquet(*scan_paths) if scan_paths else None
    )


def update_ledger(
    docs: DataFrame, ledger_dir: str, rules: Sequence[Rule] = RULES
) -> None:
    """Scan each distinct blob with its pending rule versions and append results to the ledger."""
    if not rules:
        raise ValueError("a scan needs at least one rule")
    rule_versions = lit([rule.version for rule in rules])
    texts = docs.select(_blob_hash(), text_or_empty().alias("text"))
    if (ledger := read_ledger(docs.sparkSession, ledger_dir)) is None:
        to_scan = texts.dropDuplicates(["blob"]).withColumn("rules", rule_versions)
    else:
        applied_rules = flatten(
            collect_set(array_intersect("rules", rule_versions))
        ).alias("met")
        scanned = ledger.groupBy("blob").agg(applied_rules)
        blobs = texts.select("blob").distinct().join(scanned, "blob", "left")
        missing_rules = coalesce(
            array_except(rule_versions, "met"), rule_versions
        ).alias("rules")
        pending = blobs.select("blob", missing_rules).filter(size("rules") > 0)
        to_scan = lookup_join(texts, pending, ["blob"]).dropDuplicates(["blob"])
    findings = flatten(array_compact(array(*map(_match_rule, rules))))
    write_parquet_subfolder(
        to_scan.select("blob", "rules", findings.alias("findings")), ledger_dir
    )


def _blob_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("blob")


def _match_rule(rule: Rule) -> Column:
    """Return the rule's findings, or null if its pattern does not match or it is not pending."""
    text = col("text")
    findings = zip_with(
        match_spans(text, rule.pattern),
        find_all(text, rule.pattern, rule.group),
        lambda span, value: when(
            length(value) >= rule.least_length,
            struct(
                lit(rule.version).alias("rule"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        ),
    )
    should_extract = array_contains("rules", rule.version) & text.rlike(rule.pattern)
    return when(should_extract, array_compact(findings))


def _refresh_findings(
    docs: DataFrame, ledger_dir: str | None, rules: Sequence[Rule]
) -> DataFrame:
    """Update the ledger and return each finding's ``blob``, ``start``, ``end`` and rule ``rank``."""
    ledger_dir = ledger_dir or resolve_table_folder(docs.sparkSession, "secret_ledger")
    update_ledger(docs, ledger_dir, rules)
    findings = read_ledger(docs.sparkSession, ledger_dir).select(
        "blob", inline("findings")
    )
    rank = array_position(lit([rule.version for rule in rules]), col("rule")) - 1
    return findings.select(
        "blob", "start", "end", rank.cast("int").alias("rank")
    ).filter("rank >= 0")
