"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves the input schema, including any extra columns. An empty
input produces an empty output at every stage.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from riskloom.llm import decontamination, jaccard_join, line_dedup, pieces, quality
from riskloom.llm.documents import ID, TEXT, new_scratch_path
from riskloom.llm.expressions import WORD_PATTERN
from riskloom.session import build_session
from riskloom.sources.catalog import Catalog


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update `n_chars`, and drop documents left without words as a result.

    Documents with no lines removed, such as those with null text, pass through unchanged.
    """
    deduped = line_dedup.drop_duplicate_lines(
        docs.select(ID, TEXT, struct("*").alias("given"))
    )
    is_modified = col("n_dropped") > 0
    original_row = col("given")
    updated_row = original_row.withField(TEXT, col(TEXT))
    if "n_chars" in docs.columns:
        n_chars = length(TEXT).cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    return (
        deduped.filter(~is_modified | col(TEXT).rlike(WORD_PATTERN))
        .select(when(is_modified, updated_row).otherwise(original_row).alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, from each cluster of near-duplicates.

    Near-duplicates have a Jaccard similarity of at least 80% on five-word shingles. Rows with a
    null id or no words are not clustered and are always kept.
    """
    return jaccard_join.deduplicate_by_jaccard(docs, width=5, min_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 80% of a benchmark item's five-word shingles. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, Catalog(spark, sf_dir).read("benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, SentencePiece `ids`, `n_tokens` and the decoded `text` for each row.

    Null text is encoded as just the BOS and EOS ids, which decode to an empty string.
    """
    return pieces.encode(docs, with_text=True).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to the shared directory."""
    docs = Catalog(spark, sf_dir).read("documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help="the folder with documents and benchmark")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
