"""Skew-resistant joins for data with hot keys, such as a catch-all applicant ID."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from riskloom.defaults import SEED
from riskloom.session import checkpoint, get_int_conf, get_shuffle_partitions

# Keys with at most this many rows are never split across tasks.
HOT_KEY_ROWS_CONF = "spark.riskloom.heavyKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Expected number of sampled rows for a key at the threshold when estimating key sizes.
SAMPLES_PER_HOT_KEY = 100

# Maximum row count for explicitly broadcasting a narrow lookup table.
BROADCAST_ROWS_CONF = "spark.riskloom.broadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000

# Number of 64-bit words and key capacity per Bloom filter block. The false positive rate is
# about 3% at full capacity and 0.1% at half capacity.
BLOOM_WORDS = 8
BLOOM_KEYS = 64

SALT_COL = "_salt"


def get_hot_key_threshold(spark: SparkSession) -> int:
    return get_int_conf(spark, HOT_KEY_ROWS_CONF, DEFAULT_HOT_KEY_ROWS)


def build_hot_key_condition(
    rows: DataFrame, key_cols: Sequence[str], n_tasks: int | None = None
) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys."""
    hot_key_hashes = find_hot_key_hashes(rows, key_cols, n_tasks)
    return xxhash64(*key_cols).isin(hot_key_hashes) if hot_key_hashes else None


def find_hot_key_hashes(
    rows: DataFrame, key_cols: Sequence[str], n_tasks: int | None = None
) -> list[int]:
    """Return the `xxhash64` of each hot key.

    A key is hot if its row count exceeds both the threshold and half the average rows per task,
    so there are fewer than `2 * n_tasks` hot keys. Counts are estimated from a small random
    sample of the key columns. The estimate only affects how work is distributed across tasks;
    results are the same whichever keys it selects.
    """
    threshold = get_hot_key_threshold(rows.sparkSession)
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / threshold)
    key_hash = xxhash64(*key_cols)
    max_hot_keys = 2 * (n_tasks or get_shuffle_partitions(rows.sparkSession))
    sample_counts = dict(
        rows.select(key_hash.alias("fingerprint"))
        .sample(fraction, SEED)
        .rollup("fingerprint")
        .count()
        .filter(col("count") > threshold * fraction)
        .orderBy(desc("count"))
        .take(1 + max_hot_keys)
    )
    # The rollup's grand total is the only row with a null fingerprint.
    n_sampled = sample_counts.pop(None, 0)
    return [
        hash_value
        for hash_value, count in sample_counts.items()
        if count * max_hot_keys > n_sampled
    ]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    min_tasks: int = 0,
) -> DataFrame:
    """Inner or left join `rows` to a lookup `table` with one row per key.

    Rows with a hot key are salted across all tasks, and only that key's row of `table` is
    replicated. Unlike AQE skew join handling, this also works when the join precedes or follows
    an aggregation on the same key. Join keys must have the same types on both sides.
    `min_tasks` sets the join's minimum parallelism, regardless of Spark's shuffle size estimate.
    """
    # Spark would override a partition count below the session's, then coalesce the partitions.
    n_tasks = max(min_tasks, get_shuffle_partitions(rows.sparkSession))

    def apply_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return (
            _join_with_fixed_partitions(n_tasks, left, right, on, how)
            if min_tasks
            else left.join(right, on, how)
        )

    is_hot_key = build_hot_key_condition(rows, join_keys, n_tasks)
    if is_hot_key is None:
        return apply_join(rows, table, list(join_keys))
    # The partition ID spreads identical rows and, unlike rand(), is stable across task retries.
    salt = spark_partition_id() % n_tasks
    salted_df = rows.withColumn(SALT_COL, when(is_hot_key, salt).otherwise(0))
    max_salt = when(is_hot_key, n_tasks - 1).otherwise(0)
    replicated_df = table.withColumn(SALT_COL, explode(sequence(lit(0), max_salt)))
    return apply_join(salted_df, replicated_df, [*join_keys, SALT_COL]).drop(SALT_COL)


def lookup_small_table(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup `table` that is expected to be small.

    If a count confirms that, broadcast it to avoid shuffling `rows`; otherwise use `lookup`.
    """
    checkpointed_df = checkpoint(table)
    if _fits_broadcast(checkpointed_df):
        return rows.join(broadcast(checkpointed_df), list(join_keys), how)
    return lookup(rows, checkpointed_df, join_keys, how)


class KeyMembershipFilter:
    """Filters rows, without shuffling them, by whether their key may be in a one-column table.

    Up to the broadcast threshold, the keys are broadcast and `is_exact` is true. Up to `BLOOM_KEYS`
    times as many keys use a blocked Bloom filter whose block count stays within that threshold.
    Beyond that, every row passes. As in a join, null keys don't count as matches.
    """

    def __init__(self, keys_df: DataFrame):
        n_keys = keys_df.count()
        threshold = _get_broadcast_threshold(keys_df.sparkSession)
        self.is_exact = n_keys <= threshold
        self._type = keys_df.schema[0].dataType.simpleString()
        self._n_blocks = min(threshold, 2 * n_keys // BLOOM_KEYS + 1)
        self._table = keys_df.toDF("_key") if n_keys <= threshold * BLOOM_KEYS else None
        if self._table is not None and not self.is_exact:
            block, masks = self._place_of(col("_key"))
            words = array(*map(bit_or, masks)).alias("_words")
            self._table = checkpoint(
                self._table.groupBy(block.alias("_block")).agg(words)
            )

    def passing(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return all `rows` with a matching key, plus false positives if the filter is inexact."""
        return rows if self._table is None else self._probe(rows, key, "left_semi")

    def failing(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return the `rows` excluded by `passing`, none of which has a matching key."""
        if self._table is None:
            return rows.filter(lit(False))
        return self._probe(rows, key, "left_anti")

    def _probe(self, rows: DataFrame, key: Column, how: str) -> DataFrame:
        if self.is_exact:
            join_conditions = [key == col("sieve._key")]
        else:
            block, masks = self._place_of(key.try_cast(self._type))
            bit_checks = (
                col("sieve._words")[i].bitwiseAND(mask) != 0
                for i, mask in enumerate(masks)
            )
            join_conditions = [block == col("sieve._block"), *bit_checks]
        return rows.join(broadcast(self._table.alias("sieve")), join_conditions, how)

    def _place_of(self, key: Column) -> tuple[Column, list[Column]]:
        """Return a key's Bloom filter block index and its bit mask for each word."""
        key_hash = xxhash64(key, lit(SEED))
        one = lit(1).cast("bigint")
        shifts = (
            shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(BLOOM_WORDS)
        )
        masks = [call_function("shiftleft", one, shift.cast("int")) for shift in shifts]
        return pmod(xxhash64(key), self._n_blocks), masks


def build_join_prefilter(
    keys_df: DataFrame, join_key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that prefilters a large table before a join with `keys_df` on `join_key`.

    If `keys_df` is small enough, a broadcast semi join drops unmatched rows before the shuffle.
    Otherwise the table is left unchanged. The join result is the same either way.
    """
    if not _fits_broadcast(keys_df):
        return lambda table: table
    return lambda table: table.join(
        broadcast(keys_df.select(join_key)), join_key, "left_semi"
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint `table` and add a broadcast hint if its row count is within the threshold.

    Larger tables fall back to a shuffle join, where Spark splits skewed partitions itself.
    """
    checkpointed_df = checkpoint(table)
    return (
        broadcast(checkpointed_df)
        if _fits_broadcast(checkpointed_df)
        else checkpointed_df
    )


def _join_with_fixed_partitions(
    n_tasks: int, rows: DataFrame, table: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join `rows` to `table` using exactly `n_tasks` partitions.

    Spark normalises floating-point keys, which forces a reshuffle regardless of partitioning.
    To avoid that, the key hash is the only equi-join condition. Hashes don't compress, so the
    hash is recomputed after the shuffle instead of being shuffled as a column.
    """
    right_names = {name: f"_table_{name}" for name in on}
    left_hash = xxhash64(*on)
    right_hash = xxhash64(*right_names.values())
    left = rows.repartition(n_tasks, left_hash)
    right = table.withColumnsRenamed(right_names).repartition(n_tasks, right_hash)
    key_conditions = [
        col(name).between(col(right_names[name]), col(right_names[name])) for name in on
    ]
    return left.join(right, [left_hash == right_hash, *key_conditions], how).drop(
        *right_names.values()
    )


def _fits_broadcast(table: DataFrame) -> bool:
    return table.count() <= _get_broadcast_threshold(table.sparkSession)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return get_int_conf(spark, BROADCAST_ROWS_CONF, DEFAULT_BROADCAST_ROWS)
