"""Tests for KeyMembershipFilter's size-dependent modes: exact, Bloom filter and pass-through."""

import pytest
from pyspark.sql.functions import col

from riskloom.operators.skew import BROADCAST_ROWS_CONF, KeyMembershipFilter


@pytest.mark.parametrize(
    ("limit", "fewest_others", "most_others"),
    [(1_280, 0, 0), (1_279, 0, 100), (20, 100, 1_000), (19, 18_720, 18_720)],
)
def test_filter_has_no_false_negatives_and_avoids_shuffle(
    spark, configure, limit, fewest_others, most_others
):
    configure({BROADCAST_ROWS_CONF: limit})
    member_keys = range(-6_400, 6_400, 10)
    key_filter = KeyMembershipFilter(
        spark.range(member_keys.start, member_keys.stop, member_keys.step)
    )
    df = spark.range(-10_000, 10_000).select(col("id").cast("int"))
    matched_df = key_filter.passing(df, col("id"))
    unmatched_df = key_filter.failing(df, col("id"))
    matched_keys, unmatched_keys = (
        [key for (key,) in subset_df.collect()]
        for subset_df in (matched_df, unmatched_df)
    )

    assert key_filter.is_exact == (len(member_keys) <= limit)
    assert sorted(matched_keys + unmatched_keys) == list(range(-10_000, 10_000))
    assert set(member_keys) <= set(matched_keys)
    assert fewest_others <= len(matched_keys) - len(member_keys) <= most_others
    assert (
        "Exchange hashpartitioning" not in matched_df._jdf.queryExecution().toString()
    )


def test_empty_filter_rejects_all_rows(spark):
    key_filter = KeyMembershipFilter(spark.range(0))
    df = spark.range(5)
    assert key_filter.passing(df, col("id")).isEmpty()
    assert key_filter.failing(df, col("id")).count() == 5
