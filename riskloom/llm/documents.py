"""Row keys for documents, and helpers for joining computed results back to their source rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from riskloom.operators.skew import KeyMembershipFilter
from riskloom.session import checkpoint, get_shared_dir, get_shuffle_partitions

ID = "doc_id"
TEXT = "text"
KEY = "key"
KEY_TYPE = f"{KEY} struct<{ID}: bigint, text_hash: bigint>"


def text_or_empty(column: str = TEXT) -> Column:
    return coalesce(col(column), lit(""))


def row_key(qualifier: str = "") -> Column:
    """Build a composite key of id and text hash, to distinguish rows with null or duplicate ids."""
    return struct(
        col(qualifier + ID).cast("bigint").alias(ID),
        xxhash64(text_or_empty(qualifier + TEXT)).alias("text_hash"),
    )


def doc_id_from_key() -> Column:
    return col(KEY)[ID].alias(ID)


def select_keyed_text(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select only the row key, text and `columns`, to avoid collisions with intermediate columns."""
    return docs.select(row_key().alias(KEY), text_or_empty().alias(TEXT), *columns)


def with_compact_keys(keyed_docs: DataFrame) -> DataFrame:
    """Drop the text hash from the keys built by `select_keyed_text` if all ids are unique.

    The uniqueness check reads only the ids. It is worthwhile when keys are shuffled many times per
    row.
    """
    # Repartition because ids compress so well that Spark would count millions in a single task.
    ids = keyed_docs.select(doc_id_from_key()).repartition(
        get_shuffle_partitions(keyed_docs.sparkSession), ID
    )
    duplicate_ids = ids.groupBy(ID).count().filter(col("count") > 1)
    return (
        keyed_docs.withColumn(KEY, struct(doc_id_from_key()))
        if duplicate_ids.isEmpty()
        else keyed_docs
    )


def left_join_by_key(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join `docs` to `lookup` on the row key. `lookup` must have at most one row per key."""
    value_columns = [name for name in lookup.columns if name != KEY]
    joined = _join_by_key(docs.drop(*value_columns), lookup, "left")
    return joined.select("docs.*", *(f"facts.{name}" for name in value_columns))


def only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join `docs` to `keys`. Rows resolved by `KeyMembershipFilter` alone aren't shuffled."""
    checkpointed_keys = checkpoint(keys.select(KEY))
    key_filter = KeyMembershipFilter(checkpointed_keys)
    candidates = key_filter.passing(docs, row_key())
    return (
        candidates
        if key_filter.is_exact
        else _join_by_key(candidates, checkpointed_keys, "left_semi")
    )


def anti_join_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose key is not in `keys`; the complement of `only`."""
    checkpointed_keys = checkpoint(keys.select(KEY))
    key_filter = KeyMembershipFilter(checkpointed_keys)
    unmatched = key_filter.failing(docs, row_key())
    candidates = key_filter.passing(docs, row_key())
    return (
        unmatched
        if key_filter.is_exact
        else unmatched.union(_join_by_key(candidates, checkpointed_keys, "left_anti"))
    )


def bounded_sample(keyed_docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by key hash, so the result is independent of partitioning.

    Hashes are uniformly distributed, so the row count gives a hash cutoff. Rows above the cutoff
    are filtered out before any shuffle.
    """
    key_hash = xxhash64(KEY)
    within_cutoff = key_hash / 2.0**64 + 0.5 <= (2 * max_rows + 100) / max(
        keyed_docs.count(), 1
    )
    return keyed_docs.filter(within_cutoff).orderBy(key_hash).limit(max_rows)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _join_by_key(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    join_condition = row_key("docs.") == col(f"facts.{KEY}")
    return docs.alias("docs").join(lookup.alias("facts"), join_condition, how)
