"""Lookup table that computes a value once for each distinct word in the corpus.

Word counts are extremely skewed, so the most frequent words are broadcast with their values, up to
a fixed size in bytes. Only occurrences of the remaining words are shuffled for evaluation, and
those words are too rare to become hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    length,
    log2,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from riskloom.llm.blocks import EncodedWords, blocks
from riskloom.llm.documents import KEY, TEXT
from riskloom.session import cached

BROADCAST_BYTES = 32 << 20

# Overhead per broadcast entry, excluding the word itself.
ENTRY_BYTES = 32

# Longer words can be frequent yet too large to broadcast, so they are salted to avoid skew.
LONG_WORD_BYTES = 256


class Lexicon(NamedTuple):
    """A tokeniser (`split`) and a function (`evaluate`) mapping distinct words to `value_type`."""

    split: Callable[[pa.Array], EncodedWords]
    evaluate: Callable[[pa.Array], pa.Array]
    value_type: DataType


class FrequentWords(NamedTuple):
    """A lookup table of `word` and `value`, broadcast as a compressed Parquet file."""

    file: Broadcast[bytes]

    def column(self, name: str) -> pa.Array:
        parquet_file = pq.ParquetFile(pa.BufferReader(self.file.value))
        return parquet_file.read([name], use_threads=False)[name].combine_chunks()


def find_frequent_words(
    texts: DataFrame, lexicon: Lexicon, max_bytes: int
) -> FrequentWords:
    """Broadcast the most frequent words in `texts` with their values, up to `max_bytes`.

    A word is counted only in batches where it occurs more than once, which keeps most rare words
    out of the shuffle. The most frequent words come first, so most row indices in a text are small.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            tokenized = (lexicon.split(block[TEXT]) for block in blocks([batch], TEXT))
            block_counts = [
                pa.table({"word": w.distinct, "n": np.bincount(w.codes)})
                for w in tokenized
            ]
            by_word = pa.concat_tables(block_counts).group_by("word", use_threads=False)
            totals = by_word.aggregate([("n", "sum")]).rename_columns(["word", "n"])
            yield from totals.filter(pc.greater(totals["n"], 1)).to_batches()

    word_tiers = (
        texts.select(TEXT)
        .mapInArrow(count_words, "word binary, n bigint")
        .filter(length("word") <= LONG_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        # Bucket words into at most 500 frequency tiers, then keep the top tiers that fit.
        .select("word", floor(8 * log2("n")).alias("tier"))
    )
    with cached(word_tiers):
        sizes = (
            word_tiers.groupBy("tier")
            .agg(F.sum(length("word") + ENTRY_BYTES))
            .collect()
        )
        tiers = [
            t
            for t, _ in sizes
            if sum(n for other, n in sizes if other >= t) <= max_bytes
        ]
        top_words = word_tiers.filter(col("tier").isin(tiers)).orderBy("word")
        table = (
            _with_values(top_words, lexicon).toArrow().sort_by([("tier", "descending")])
        )
    sink = pa.BufferOutputStream()
    pq.write_table(table.drop_columns("tier"), sink, compression="zstd")
    return FrequentWords(
        texts.sparkSession.sparkContext.broadcast(sink.getvalue().to_pybytes())
    )


def lookup_words(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon, frequent_words: FrequentWords
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, pa.ListArray]]:
    """Yield each block of texts with its word row indices, text offsets and rare words per text.

    A word's row index is its position in `frequent_words`, or -1 if it is rare.
    """
    vocabulary = frequent_words.column("word")
    for batch in filter(len, batches):
        tokenized = [
            (block, lexicon.split(block[TEXT])) for block in blocks([batch], TEXT)
        ]
        distinct = pa.concat_arrays([words.distinct for _, words in tokenized])
        indices = pc.index_in(distinct, vocabulary).fill_null(-1).to_numpy()
        for block, words in tokenized:
            rows = indices[words.codes]
            indices = indices[len(words.distinct) :]
            rare_positions = np.flatnonzero(rows < 0)
            rare_offsets = rare_positions.searchsorted(words.offsets).astype(np.int32)
            rare_words = pa.ListArray.from_arrays(
                rare_offsets, words.distinct.take(words.codes[rare_positions])
            )
            yield block, rows, words.offsets, rare_words


def rare_values(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return `rare_values` for each key that has `rare_words`, preserving word order."""
    # Shuffle the key as flat columns, which take less space than a struct.
    key = struct(*texts.schema[KEY].dataType.names)
    salt = when(length("word") > LONG_WORD_BYTES, key)
    occurrences = (
        texts.select(f"{KEY}.*", posexplode("rare_words").alias("position", "word"))
        .repartition("word", salt)
        .sortWithinPartitions("word")
    )
    # A text's words are spread across partitions, so map-side aggregation would create a
    # single-element list for nearly every value. Repartition by key first to avoid that.
    values = _with_values(occurrences, lexicon).drop("word").repartition(key)
    ordered_values = sort_array(collect_set(struct("position", "value")))["value"]
    return values.groupBy(key.alias(KEY)).agg(ordered_values.alias("rare_values"))


def _with_values(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a `value` column, computed once per run of equal words. Expects `df` sorted by `word`."""

    def evaluate_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "word", 1 << 18):
            encoded = block["word"].dictionary_encode()
            values = lexicon.evaluate(encoded.dictionary)
            yield block.append_column("value", values.take(encoded.indices))

    value_field = StructField("value", lexicon.value_type)
    return df.mapInArrow(evaluate_words, StructType([*df.schema, value_field]))
