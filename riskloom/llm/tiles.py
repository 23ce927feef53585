"""Splits the blocks of a similarity join into bounded-size tiles and finds matches in each tile.

The input has one row per (set, block), with the set's key, `n_copies`, `shingles`, the block's
`anchor` and all of the set's `anchors`. Blocks are split into slices; a tile is a pair of slices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from riskloom.llm.count_tree import (
    TokenSets,
    build_tree,
    meets_jaccard_threshold,
    search_tree,
)
from riskloom.llm.documents import ID, KEY, KEY_TYPE
from riskloom.llm.expressions import index_range
from riskloom.operators.skew import lookup_small_table
from riskloom.session import checkpoint, get_shuffle_partitions

# Approximate slice size limits, in shingles and in sets. Whichever is reached first applies.
SLICE_SHINGLES = 250_000
SLICE_SETS = 500


def with_slice_counts(block_members: DataFrame, slice_sets: int) -> DataFrame:
    """Add each block's `n_slices` and drop blocks whose sets share an earlier lowest anchor."""
    min_anchor = array_min("anchors")
    is_redundant = (F.min(min_anchor) == F.max(min_anchor)) & (
        F.max(min_anchor) < col("anchor")
    )
    blocks = block_members.groupBy("anchor").agg(
        _required_slice_count(lit(True), slice_sets).alias("n_slices"),
        is_redundant.alias("is_repeat"),
    )
    return lookup_small_table(
        block_members, blocks.filter(~col("is_repeat")), ["anchor"]
    )


def build_diagonal_tiles(block_members: DataFrame) -> DataFrame:
    """Pair each slice only with itself, keeping the tile count linear in the number of sets.

    A multi-slice block is partitioned with two different salts so matches can connect its slices.
    """
    n_slices, salt = col("n_slices"), col("cut")
    slice_id = salt * n_slices + pmod(xxhash64(KEY, salt), n_slices)
    salts = explode(index_range(least(n_slices, lit(2))))
    return block_members.withColumn("cut", salts).withColumns(
        {"slice": slice_id, "facing": slice_id}
    )


def build_pairwise_tiles(
    block_members: DataFrame, is_resolved: Column, slice_sets: int
) -> DataFrame:
    """Build tiles that cover each pair of sets in a block exactly once, unless both are resolved."""
    slice_counts = block_members.groupBy("anchor").agg(
        _required_slice_count(~is_resolved, slice_sets).alias("n_open"),
        _required_slice_count(is_resolved, slice_sets).alias("n_settled"),
    )
    n_unresolved = col("n_open")
    n_resolved = col("n_settled")
    key_hash = xxhash64(KEY)
    slice_id = when(is_resolved, n_unresolved + pmod(key_hash, n_resolved)).otherwise(
        pmod(key_hash, n_unresolved)
    )
    n_paired_slices = when(is_resolved, n_unresolved).otherwise(
        n_unresolved + n_resolved
    )
    sliced = lookup_small_table(block_members, slice_counts, ["anchor"]).withColumn(
        "slice", slice_id
    )
    return sliced.withColumn("facing", explode(index_range(n_paired_slices)))


def search_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    """Return one row per tile and matched set, with `n_partners` and its component id, `other`."""
    rows = tiles.select(
        "anchor",
        least("slice", "facing").alias("low"),
        greatest("slice", "facing").alias("high"),
        "slice",
        KEY,
        "n_copies",
        "shingles",
        F.filter("anchors", lambda other: other < col("anchor")).alias("earlier"),
    )
    # Tiles are CPU-heavy for their size, so fix the partition count to prevent AQE coalescing.
    repartitioned = rows.repartition(
        get_shuffle_partitions(tiles.sparkSession), "anchor", "low", "high"
    )
    return checkpoint(
        repartitioned.groupBy("anchor", "low", "high").applyInArrow(
            lambda key, group: _search_tile(
                group, key[1].as_py(), key[2].as_py(), percent
            ),
            f"{KEY_TYPE}, n_partners bigint, other bigint",
        )
    )


def _required_slice_count(condition: Column, slice_sets: int) -> Column:
    n_sets = count_if(condition)
    n_shingles = F.sum(when(condition, size("shingles")))
    return least(
        n_sets, ceil(greatest(n_sets / slice_sets, n_shingles / SLICE_SHINGLES))
    )


def _search_tile(rows: pa.Table, low: int, high: int, percent: int) -> pa.Table:
    """Index the sets in slice `low` and probe the index with the sets in slice `high`.

    A pair that occurs in several blocks is counted only in the block of its lowest common anchor.
    """
    sets, earlier_anchors = (
        _to_token_sets(rows[name]) for name in ("shingles", "earlier")
    )
    slice_ids = rows["slice"].to_numpy()
    n_copies = rows["n_copies"].to_numpy()
    keys = rows[KEY].combine_chunks()
    roots = keys.field(ID).to_numpy().copy()
    n_matches = np.zeros(len(rows), np.int64)
    build_rows = np.flatnonzero(slice_ids == low)
    probe_rows = np.flatnonzero(slice_ids == high)
    vectors, sizes = sets.count_vectors(), sets.sizes
    tree = build_tree(vectors, sizes, build_rows) if len(build_rows) else None
    for probes, leaf, matches in (
        search_tree(tree, vectors, sizes, probe_rows, percent) if tree else ()
    ):
        if low == high:
            matches &= probes[:, None] > leaf
        if earlier_anchors.sizes[leaf].any():
            matches &= earlier_anchors.overlaps(probes, leaf) == 0
        probes = probes[matches.any(axis=1)]
        matches = matches[matches.any(axis=1)]
        if not len(probes):
            continue
        matches &= meets_jaccard_threshold(
            sets.overlaps(probes, leaf), sizes[probes, None], sizes[leaf], percent
        )
        n_matches[probes] += matches @ n_copies[leaf]
        n_matches[leaf] += n_copies[probes] @ matches
        for member, is_match in zip(leaf, matches.T):
            roots_to_merge = np.append(roots[probes[is_match]], roots[member])
            if roots_to_merge.min() != roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({KEY: keys, "n_partners": n_matches, "other": roots}).filter(
        n_matches > 0
    )


def _to_token_sets(column: pa.ChunkedArray) -> TokenSets:
    lists = column.combine_chunks()
    return TokenSets(lists.flatten().to_numpy(), lists.value_lengths().to_numpy())
