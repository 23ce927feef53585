"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets.
2. Use the minimum set hash per shared signature (the anchor) as a blocking key. Similar sets always
   share a block, and most sets are not assigned to any block.
3. Split blocks into bounded-size tiles. Within each tile, generate candidate pairs with a
   count-vector R-tree and verify them by comparing shingles.
4. Emit one edge per set from each tile, rather than all pairs, and compute connected components.

A large cluster of near duplicates produces a large block. Its slices are first searched
independently, which connects most of the block. Only the sets outside the largest component are
then compared with all other sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    when,
    xxhash64,
)

from riskloom.llm import tiles
from riskloom.llm.blocks import blocks
from riskloom.llm.components import connected_components
from riskloom.llm.documents import (
    ID,
    KEY,
    KEY_TYPE,
    TEXT,
    doc_id_from_key,
    select_keyed_text,
    only,
    anti_join_by_key,
)
from riskloom.llm.shingles import compute_shingle_sets, signatures
from riskloom.operators.skew import (
    KeyMembershipFilter,
    build_hot_key_condition,
    lookup_small_table,
)
from riskloom.session import checkpoint

SHINGLE_WORDS = 5
MIN_PERCENT = 80


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least `min_percent`.

    Shingles are distinct n-grams of `width` words, compared as 64-bit hashes; a shorter text is a
    single shingle. Rows with no words or a null id have no links. Duplicate rows are linked to
    each other. `slice_sets` only controls how finely the work is partitioned.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WORDS,
        min_percent: int = MIN_PERCENT,
        slice_sets: int = tiles.SLICE_SETS,
    ):
        if width < 1 or not 0 < min_percent <= 100:
            raise ValueError("width must be positive, and min_percent from 1 to 100")
        self._docs = docs
        self._percent = min_percent
        self._slice_sets = slice_sets
        signatures_df = checkpoint(
            _compute_signatures(select_keyed_text(docs), width, min_percent)
        )
        eligible_df = signatures_df.filter(col("fingerprint").isNotNull())
        set_aggs = F.min(KEY).alias("original"), count("*").alias("n_copies")
        distinct_sets = checkpoint(eligible_df.groupBy("fingerprint").agg(*set_aggs))
        rows = signatures_df.select(
            KEY, doc_id_from_key().alias("node"), "n_shingles", "fingerprint"
        )
        duplicate_sets = distinct_sets.filter(col("n_copies") > 1)
        self._rows = checkpoint(
            lookup_small_table(rows, duplicate_sets, ["fingerprint"], "left")
        )
        candidates = checkpoint(
            distinct_sets.join(
                _find_anchors(eligible_df), xxhash64("fingerprint") == col("holder")
            ).select(col("original").alias(KEY), "n_copies", "anchors")
        )
        shingled_df = checkpoint(
            _with_shingles(candidates, select_keyed_text(docs), width)
        )
        block_members = shingled_df.withColumn("anchor", explode("anchors"))
        self._placed = tiles.with_slice_counts(block_members, slice_sets)

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

        An unlinked row gets its own id. Texts that share an id belong to the same component.
        """
        return self._with_components().select(
            doc_id_from_key(), "n_shingles", "component_id"
        )

    def link_counts(self) -> DataFrame:
        """Return each row's `doc_id` and `n_links`, the number of other rows it is linked to.

        Unlike `components`, this requires an all-pairs comparison within near-duplicate clusters.
        """
        all_pairs = tiles.build_pairwise_tiles(
            self._placed, lit(False), self._slice_sets
        )
        neighbor_counts = (
            tiles.search_tiles(all_pairs, self._percent)
            .groupBy(col(KEY).alias("original"))
            .agg(F.sum("n_partners").alias("n_partners"))
        )
        rows = self._rows.withColumn("original", coalesce("original", KEY))
        return (
            lookup_small_table(rows, neighbor_counts, ["original"], "left")
            .fillna({"n_copies": 1, "n_partners": 0})
            .select(
                doc_id_from_key(),
                (col("n_copies") - 1 + col("n_partners")).alias("n_links"),
            )
        )

    def one_of_each(self) -> DataFrame:
        """Return the documents with the minimum id in each component, dropping duplicate rows.

        Retained rows are unchanged. Rows with a null id or no words never match and are all kept.
        """
        duplicate_keys = checkpoint(
            self._with_components()
            .withColumn("is_first", col("node") == col("component_id"))
            .filter(
                (col("n_copies") > 1) | (~col("is_first") & (col("n_shingles") > 0))
            )
            .groupBy(KEY, "is_first")
            .count()
            .filter(~col("is_first") | (col("count") > 1))
        )
        unique_docs = anti_join_by_key(self._docs, duplicate_keys)
        canonical_keys = duplicate_keys.filter("is_first")
        if canonical_keys.isEmpty():
            return unique_docs
        return unique_docs.union(
            only(self._docs, canonical_keys).dropDuplicates([ID, TEXT])
        )

    def _with_components(self) -> DataFrame:
        duplicate_edges = self._rows.select("node", col("original")[ID].alias("other"))
        roots = connected_components(
            duplicate_edges.union(self._links(tiles.build_diagonal_tiles(self._placed)))
        )
        large_blocks = self._placed.filter(col("n_slices") > 1).withColumn(
            "node", doc_id_from_key()
        )
        if large_blocks.count():
            remaining_tiles = tiles.build_pairwise_tiles(
                _with_main_component(large_blocks, roots),
                col("root") == col("main"),
                self._slice_sets,
            )
            roots = connected_components(self._links(remaining_tiles).union(roots))
        rows = self._rows.join(roots, "node", "left")
        return rows.withColumn("component_id", coalesce("root", "node"))

    def _links(self, tiles_df: DataFrame) -> DataFrame:
        return tiles.search_tiles(tiles_df, self._percent).select(
            doc_id_from_key().alias("node"), "other"
        )


def deduplicate_by_jaccard(
    docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Remove near duplicates from `docs`. See `JaccardJoin.one_of_each` for details."""
    return JaccardJoin(docs, width, min_percent).one_of_each()


def _compute_signatures(texts: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Compute each row's shingle count and signatures, plus a 128-bit set hash if it is linkable."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, TEXT):
            shingle_sets = list(compute_shingle_sets(block[TEXT], width))
            columns = {
                KEY: block[KEY],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "signatures": [
                    signatures(shingles, min_percent) for shingles in shingle_sets
                ],
            }
            yield pa.record_batch(columns)

    schema = (
        f"{KEY_TYPE}, n_shingles bigint, fingerprint binary, signatures array<bigint>"
    )
    is_eligible = doc_id_from_key().isNotNull() & (col("n_shingles") > 0)
    return texts.mapInArrow(hash_batches, schema).withColumn(
        "fingerprint", when(is_eligible, col("fingerprint"))
    )


def _find_anchors(signatures_df: DataFrame) -> DataFrame:
    """Return the distinct `anchors` of each set (`holder`) that shares a signature with another.

    Near duplicates share hundreds of signatures, but almost all have the same minimum set hash,
    so each set is replicated to only a few blocks regardless of its size.
    """
    postings = signatures_df.select(
        xxhash64("fingerprint").alias("holder"),
        explode("signatures").alias("signature"),
    )
    min_max_aggs = {"anchor": F.min("holder"), "highest": F.max("holder")}
    is_hot_key = build_hot_key_condition(postings, ["signature"])
    cold_postings = postings if is_hot_key is None else postings.filter(~is_hot_key)
    window = Window.partitionBy("signature")
    anchored_df = cold_postings.withColumns(
        {name: agg.over(window) for name, agg in min_max_aggs.items()}
    )
    if is_hot_key is not None:
        hot_bounds = (
            postings.filter(is_hot_key).groupBy("signature").agg(*min_max_aggs.values())
        )
        hot_bounds = hot_bounds.toDF("signature", *min_max_aggs)
        anchored_df = anchored_df.unionByName(
            lookup_small_table(postings.filter(is_hot_key), hot_bounds, ["signature"])
        )
    shared_postings = anchored_df.filter(col("anchor") != col("highest"))
    pairs = shared_postings.select("holder", "anchor").distinct()
    return pairs.groupBy("holder").agg(collect_list("anchor").alias("anchors"))


def _with_shingles(candidates: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, TEXT):
            shingle_sets = [
                shingles.view(np.int64)
                for shingles in compute_shingle_sets(block[TEXT], width)
            ]
            yield block.drop_columns(TEXT).append_column(
                "shingles", pa.array(shingle_sets)
            )

    schema = (
        f"{KEY_TYPE}, n_copies bigint, anchors array<bigint>, shingles array<bigint>"
    )
    candidate_texts = (
        KeyMembershipFilter(candidates.select(KEY))
        .passing(texts, col(KEY))
        .dropDuplicates([KEY])
    )
    return candidate_texts.join(candidates, KEY).mapInArrow(shingle_batches, schema)


def _with_main_component(block_members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each set's current component `root` and its block's most common root, `main`."""
    labeled_df = block_members.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    labeled_df = checkpoint(labeled_df)
    component_sizes = labeled_df.groupBy("anchor", "root").count()
    largest_components = component_sizes.groupBy("anchor").agg(
        max_by("root", "count").alias("main")
    )
    return lookup_small_table(labeled_df, largest_components, ["anchor"])
