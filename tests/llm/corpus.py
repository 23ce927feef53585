"""Synthetic test documents and helpers for comparing results."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from riskloom.sources.literals import create_local_df

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "docs",
    "facts",
    "group",
    "count",
    "hash",
    "word",
    "words",
    "ids",
    "position",
    "line",
    "given",
    "row",
    "kept",
    "n_lines",
    "n_dropped",
    "dropped_lines",
    "blob",
    "spans",
    "score",
    "label",
    "item",
    "rule",
    "host",
    "page",
    "sieve",
    "_key",
    "_block",
    "_words",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    lengths = (rng.randint(2, 8) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices("aeioubdklmnprst", k=length)) for length in lengths
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"x{seed}y{edit}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, very long and unusual texts with unique, null and duplicate ids."""
    texts = [
        None,
        "",
        " ",
        "\n\n",
        "one",
        "  two  words \t",
        "a\r\nb\x0b\x0cc\x00d\x1ce  f  \ng\u0085 h \n i  \n\nj ",
        "ÉCOLE İstanbul ΟΔΟΣ ﬁn Ａ 漢字かな 😀😀 it's I'll ▁marker▁▁ <s> </s> <|endoftext|> x.,y ,z",
        "漢字" * 2_000,
        generate_text(1, 40_000),
    ]
    duplicate_row = (50, generate_text(2, 60))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (50, generate_text(3, 60)),
        (None, generate_text(2, 60)),
        (None, generate_text(4, 70)),
        (None, None),
        (-(2**63), generate_text(5, 55)),
        (2**63 - 1, generate_text(5, 55)),
    ]


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_local_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text[, lang, source]) rows and add conflicting columns."""
    docs = create_df(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    return add_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("own") for name in CONFLICTING_COLUMN_NAMES})


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count occurrences of each row, so comparisons ignore order but not duplicates."""
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in local_rows
    )
