"""Ordered window functions over groups that are too large for one task.

A window partitioned by a key sends each key's rows to a single task. This module first splits
each key's ordered rows into consecutive chunks and runs the window per chunk.
`with_cross_chunk_aggregates` then adds aggregates over the key's other chunks, computed from a
summary with one row per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, desc, expr, lit, xxhash64

from riskloom.operators.skew import find_hot_key_hashes, get_hot_key_threshold
from riskloom.session import checkpoint

CHUNK = "_chunk"
UNCHUNKED = -1

# Named aggregates whose partial results can be re-aggregated: sum, min or max of a column.
ChunkAggregates = Mapping[str, tuple[Callable[[Column], Column], Column]]


def chunk_all_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add a chunk ID that increases with `order_by` within each key.

    Chunks are much smaller than a partition, so hash partitioning distributes the rows evenly.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    chunk_id = expr(
        f"monotonically_increasing_id() div {get_hot_key_threshold(df.sparkSession)}"
    )
    # Range boundaries are resampled on each evaluation, so checkpoint to keep the IDs stable.
    return checkpoint(sorted_df.withColumn(CHUNK, chunk_id))


def chunk_skewed_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    hot_key_hashes: list[int] | None = None,
) -> DataFrame:
    """Apply `chunk_all_keys` to hot keys only. Other keys stay unchunked, with no extra shuffle.

    Pass `hot_key_hashes` if `find_hot_key_hashes` can run on a cheaper source than `df`.
    """
    if hot_key_hashes is None:
        hot_key_hashes = find_hot_key_hashes(df, keys)
    if not hot_key_hashes:
        return df.withColumn(CHUNK, lit(UNCHUNKED))
    is_hot_key = xxhash64(*keys).isin(hot_key_hashes)
    unchunked_df = df.filter(~is_hot_key).withColumn(CHUNK, lit(UNCHUNKED))
    # Range partitioning reads its input twice, so checkpoint the hot-key rows first.
    hot_key_df = checkpoint(df.filter(is_hot_key))
    # The no-op filter is a workaround: Spark 4.1 fails to optimize a self-join of a union that
    # has a checkpoint as its direct child, because the checkpoint's constraints go stale.
    chunked_df = chunk_all_keys(hot_key_df, keys, order_by).filter(
        col(CHUNK) != UNCHUNKED
    )
    return unchunked_df.unionByName(chunked_df)


def chunk_window(keys: Sequence[str], order_by: Sequence[str | Column]) -> WindowSpec:
    return Window.partitionBy(*keys, CHUNK).orderBy(*order_by)


def with_cross_chunk_aggregates(
    chunked_df: DataFrame,
    keys: Sequence[str],
    earlier: ChunkAggregates | None = None,
    later: ChunkAggregates | None = None,
    overall: ChunkAggregates | None = None,
) -> DataFrame:
    """Add aggregates over each key's `earlier` chunks, `later` chunks, or all chunks (`overall`).

    An aggregate over no chunks is null, as is every aggregate for an unchunked key.
    If no key was chunked, the optimizer removes the join.
    """
    key_window = Window.partitionBy(*keys).orderBy(CHUNK)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    agg_specs = [
        (name, agg_func, column, frame)
        for aggregates, frame in (
            (earlier, key_window.rowsBetween(start, -1)),
            (
                later,
                Window.partitionBy(*keys).orderBy(desc(CHUNK)).rowsBetween(start, -1),
            ),
            (overall, key_window.rowsBetween(start, end)),
        )
        for name, (agg_func, column) in (aggregates or {}).items()
    ]
    per_chunk_df = (
        chunked_df.filter(col(CHUNK) != UNCHUNKED)
        .groupBy(*keys, CHUNK)
        .agg(*(agg_func(column).alias(name) for name, agg_func, column, _ in agg_specs))
    )
    cross_chunk_df = per_chunk_df.select(
        *keys,
        CHUNK,
        *(
            agg_func(col(name)).over(frame).alias(name)
            for name, agg_func, _, frame in agg_specs
        ),
    )
    return chunked_df.join(cross_chunk_df, [*keys, CHUNK], "left")
