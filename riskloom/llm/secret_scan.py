"""Incremental secret scanning across all versions of all files.

Blobs are content-addressed by SHA-256, and rules are versioned by a hash of their definition. The
ledger records which rules each blob has been scanned with and the match positions, but never the
secrets themselves. Later runs scan only new blobs, or existing blobs with new or changed rules.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    element_at,
    explode,
    flatten,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from riskloom.llm.documents import TEXT, text_or_empty
from riskloom.operators.skew import KeyMembershipFilter, broadcast_if_small
from riskloom.session import checkpoint
from riskloom.sources.table import Table


class SecretRule(NamedTuple):
    """A detection rule that finds leftmost, non-overlapping matches of the Java regex `pattern`.

    The pattern must not match an empty string. The secret is capture group `group`, which must
    extend to the end of the match. Secrets shorter than `min_length` are skipped. The reported span
    covers the secret, or the whole match if `with_context` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    with_context: bool = False

    @property
    def version(self) -> str:
        return hashlib.sha256(json.dumps(self).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
        with_context=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([A-Za-z0-9+/=\r\n]+)",
        1,
        40,
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer ([\w.~+/-]{20,}=*)", 1),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1, 4),
)

LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>"
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def scan_secrets(
    file_versions: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Scan `file_versions` and add `blob` (the hash of `text`) and `spans` (the detected secrets).

    Other columns, such as path and revision, pass through. Each span has a `kind`, a `start` and an
    exclusive `end`, as zero-based code point offsets. Spans are sorted by start, then by rule order,
    and spans from different rules may overlap. Null or empty text has no spans. Findings from rules
    not in `rules` remain in the ledger but are not reported.
    """
    update_ledger(file_versions, ledger_path, rules)
    spans_df = _build_spans(_open_ledger(file_versions, ledger_path).read(), rules)
    hashed_df = file_versions.drop("spans").withColumn("blob", _content_hash())
    return hashed_df.join(broadcast_if_small(spans_df), "blob", "left").withColumn(
        "spans", coalesce("spans", array().cast(SPANS_TYPE))
    )


def update_ledger(
    file_versions: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = RULES
) -> int:
    """Scan the (blob, rule) pairs missing from the ledger and return the number scanned.

    Results are appended atomically, so an interrupted run can be safely retried.
    """
    ledger = _open_ledger(file_versions, ledger_path)
    blobs = file_versions.select(
        _content_hash().alias("blob"), text_or_empty().alias(TEXT)
    )
    rule_versions = lit(sorted({rule.version for rule in rules})).cast("array<string>")
    scanned_df = (
        ledger.read().groupBy("blob").agg(flatten(collect_list("rules")).alias("seen"))
    )
    pending_df = checkpoint(
        blobs.select("blob")
        .distinct()
        .join(scanned_df, "blob", "left")
        .select(
            "blob",
            coalesce(array_except(rule_versions, "seen"), rule_versions).alias("rules"),
        )
        .filter(size("rules") > 0)
    )
    n_pairs = pending_df.agg(F.sum(size("rules"))).first()[0] or 0
    if n_pairs:
        if ledger.exists():
            blobs = KeyMembershipFilter(pending_df.select("blob")).passing(
                blobs, col("blob")
            )
        # Each task deduplicates its blobs before the shuffle, so no blob becomes a hot key.
        findings = _find_secrets(
            blobs.dropDuplicates(["blob"]).join(pending_df, "blob"), rules
        )
        ledger.append(pending_df.join(findings, "blob", "left"))
    return n_pairs


def format_spans(spans: Column) -> Column:
    """Format spans as a string, such as `hex:10:50,access:72:92`."""
    return concat_ws(
        ",", transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    )


def _content_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _open_ledger(file_versions: DataFrame, path: str) -> Table:
    return Table(file_versions.sparkSession, path, StructType.fromDDL(LEDGER_SCHEMA))


def _find_secrets(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob with the rules in its `rules` column, returning only blobs with findings.

    Spark does not return match positions. Since the text consists of matches and the gaps between
    them, each match's end offset is the running sum of their lengths.
    """

    def dispatch_by_rule(build_expr: Callable[[SecretRule], Column]) -> Column:
        return coalesce(*(when(col("rule") == r.version, build_expr(r)) for r in rules))

    def compute_part_lengths(rule: SecretRule) -> Column:
        parts = {
            "gap": split(TEXT, rule.pattern),
            "match": regexp_extract_all(TEXT, lit(rule.pattern), 0),
            "secret": regexp_extract_all(TEXT, lit(rule.pattern), rule.group),
        }
        length_cols = [
            transform(part, length).alias(name) for name, part in parts.items()
        ]
        return when(col(TEXT).rlike(rule.pattern), arrays_zip(*length_cols))

    lengths = col("part")
    window = Window.partitionBy("blob", "rule").orderBy("match_no")
    span_length = dispatch_by_rule(
        lambda rule: lengths["match" if rule.with_context else "secret"]
    )
    finding = struct("rule", (col("end") - span_length).alias("start"), "end")
    return (
        blobs.select("blob", TEXT, explode("rules").alias("rule"))
        .select(
            "blob",
            "rule",
            posexplode(dispatch_by_rule(compute_part_lengths)).alias(
                "match_no", "part"
            ),
        )
        .withColumn(
            "end", F.sum(lengths["gap"] + lengths["match"]).over(window).cast("int")
        )
        .filter(
            lengths["secret"] >= dispatch_by_rule(lambda rule: lit(rule.min_length))
        )
        .groupBy("blob")
        .agg(collect_list(finding).alias("findings"))
    )


def _build_spans(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    rule_versions = lit([rule.version for rule in rules]).cast("array<string>")
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")
    sorted_findings = sort_array(collect_set(struct("start", "rule_no", "end")))
    spans = transform(
        sorted_findings,
        lambda s: struct(element_at(kinds, s["rule_no"]), s["start"], s["end"]),
    )
    return (
        ledger.select("blob", inline("findings"))
        .withColumn("rule_no", array_position(rule_versions, col("rule")).cast("int"))
        .filter(col("rule_no") > 0)
        .groupBy("blob")
        .agg(spans.cast(SPANS_TYPE).alias("spans"))
    )
