"""Jobs that run each corpus operator on a directory of tables and return compact, comparable output.

The input tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url, html). Texts and token ids are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, sha2, size
from pyspark.sql.types import StructType

from riskloom.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    pieces,
    quality,
    secret_scan,
    token_counts,
    token_store,
    toxicity,
    url_filter,
)
from riskloom.llm.documents import ID, TEXT, new_scratch_path
from riskloom.sources.catalog import Catalog, Folders
from riskloom.sources.literals import create_local_df

URL_RULES = (
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
)


def deduplicated_lines(spark: SparkSession, data: Folders) -> DataFrame:
    """Deduplicate lines and return each document's line counts and a digest of the remaining text."""
    deduplicated_df = line_dedup.drop_duplicate_lines(_read_documents(spark, data))
    return deduplicated_df.select(
        ID, "n_lines", "n_dropped", sha2(TEXT, 256).alias("kept_sha256")
    )


def piece_round_trip(spark: SparkSession, data: Folders) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return pieces.encode(
        _read_documents(spark, data), with_text=True, as_bytes=True
    ).select(
        ID,
        (length("ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(TEXT, 256).alias("decoded_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, data: Folders, cutoff: float = 0.3
) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% `held_out` labels."""
    is_held_out = crc32(col(ID).cast("string")) % 4 == 2
    docs = _read_documents(spark, data)
    model = toxicity.fit_toxicity(
        docs, Catalog(spark, data).read("labels").filter(~is_held_out)
    )
    predicted = (col("score") >= cutoff).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        ID, is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(
    spark: SparkSession, data: Folders, width: int = 4, min_percent: int = 85
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its minimum document id."""
    return jaccard_join.JaccardJoin(
        _read_documents(spark, data), width, min_percent
    ).components()


def unigram_token_counts(spark: SparkSession, data: Folders) -> DataFrame:
    """Count each document's tokens using a unigram model of the SentencePiece vocabulary."""
    return token_counts.count_tokens(_read_documents(spark, data))


def stored_token_ids(
    spark: SparkSession, data: Folders, store: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write all documents to a new token `store`, then read back offsets, counts and checksums."""
    store = store or new_scratch_path(spark, "tokens")
    token_store.write_tokens(_read_documents(spark, data), store, end_id)
    tokens_df = token_store.read_tokens(spark, store, as_bytes=True)
    return tokens_df.select(ID, "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, data: Folders) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base and adaptive rules."""
    quality_df = quality.assess_quality(_read_documents(spark, data))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_df.select(ID, *metric_cols, "base_failed", "kept", "outliers")


def benchmark_contamination(spark: SparkSession, data: Folders) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and coverage."""
    benchmark_df = Catalog(spark, data).read("benchmark")
    return decontamination.flag_contaminated(_read_documents(spark, data), benchmark_df)


def url_verdicts(spark: SparkSession, data: Folders) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES` or its host's page labels."""
    pages = Catalog(spark, data).read("pages")
    rules_schema = StructType.fromDDL("verdict string, host string, path string")
    rules = create_local_df(spark, URL_RULES, rules_schema)
    page_labels = url_filter.label_pages(pages)
    return url_filter.classify_urls(
        pages.select("page_id", "url"), page_labels, rules
    ).drop("url")


def secret_findings(
    spark: SparkSession, data: Folders, ledger: str | None = None
) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the base rule findings.

    If `ledger` comes from a previous run, only texts not already recorded in it are scanned.
    """
    scanned_df = secret_scan.scan_secrets(
        _read_documents(spark, data), ledger or new_scratch_path(spark, "ledger")
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return scanned_df.select(
        ID,
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(secret_scan.format_spans(filter_spans(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_spans(col("spans")).alias("spans"),
    )


def _read_documents(spark: SparkSession, data: Folders) -> DataFrame:
    return Catalog(spark, data).read("documents")
