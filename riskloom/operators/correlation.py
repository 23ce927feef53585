"""Pairwise Pearson and Spearman correlations between features.

Both are the cosine similarity of two mean-centered vectors: values for Pearson, ranks for
Spearman. Ranks come from the exact distribution, so a value shared by most applicants is ranked
only once. There can only be a few such frequent values, so their ranks are broadcast along with
the means. Only the remaining values need a shuffle to join with their ranks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    lit,
    posexplode,
    signum,
    sqrt,
    when,
)

from riskloom.functions.arithmetic import safe_divide
from riskloom.operators.distribution import (
    ALL,
    PREVIOUS_VALUE,
    VALUE,
    unpivot_features,
    value_distribution,
)
from riskloom.operators.reports import alias_columns
from riskloom.operators.skew import (
    DEFAULT_BROADCAST_ROWS,
    BROADCAST_ROWS_CONF,
    broadcast_if_small,
    lookup,
)
from riskloom.schemas import APPLICANT_ID_COL
from riskloom.session import checkpoint, get_int_conf

METHODS = ("pearson", "spearman")

# Values compress so well that shuffle size is a poor estimate of their memory usage.
VALUES_PER_TASK = 1_000_000


def compute_correlations(
    applicants: DataFrame, by: str, features: Sequence[str]
) -> DataFrame:
    """Compute both coefficients per group and non-null feature pair; null if either is constant."""
    centered_df = _center_features(
        checkpoint(applicants.select(APPLICANT_ID_COL, by, *features)), by, features
    )
    feature_names = lit(list(features))
    return (
        _sum_cross_products(centered_df, by, len(features))
        .withColumns({method: _cosine_similarity(method, by) for method in METHODS})
        .filter("a < b")
        .withColumns(
            {"feature_a": feature_names[col("a")], "feature_b": feature_names[col("b")]}
        )
        .select(by, "feature_a", "feature_b", "n_rows", *METHODS)
    )


def _center_features(
    applicants: DataFrame, by: str, features: Sequence[str]
) -> DataFrame:
    """Return each applicant's mean-centered values and ranks as `<method>_<feature index>`."""
    n_cores = applicants.sparkSession.sparkContext.defaultParallelism
    n_values = applicants.count() * len(features)
    n_tasks = max(n_cores, math.ceil(n_values / VALUES_PER_TASK))
    repartitioned_df = applicants.repartition(n_tasks, APPLICANT_ID_COL)
    # Counting keeps a task's distinct values in memory, so it needs small partitions on any key.
    count_input_df = (
        applicants if applicants.rdd.getNumPartitions() >= n_tasks else repartitioned_df
    )
    frequent_df, rare_df = _split_by_frequency(
        unpivot_features(count_input_df, features), by, n_values
    )

    join_keys = [VALUE, "feature", by]
    totals_df = frequent_df.filter(ALL.below == 0).drop(VALUE)
    # Rounding error can make a constant feature differ from its mean, so center it to exactly 0.
    pearson = when(ALL.at < ALL.total, ALL.offset).otherwise(0.0).alias("pearson")
    spearman = (ALL.mean_rank - (ALL.total + 1) / 2).alias("spearman")
    broadcast_joined_df = (
        unpivot_features(repartitioned_df, features)
        .filter(col(VALUE).isNotNull())
        .join(totals_df, ["feature", by])
        .join(frequent_df.select(*join_keys, spearman), join_keys, "left")
        .select(APPLICANT_ID_COL, by, "feature", "spearman", pearson)
    )
    rare_values_df = unpivot_features(applicants, features).join(
        frequent_df, join_keys, "left_anti"
    )
    # Each join task sees a few values from each of many applicants. Aggregating there would
    # buffer a wide, sparse row for every one of them, so repartition by applicant first.
    rare_ranks_df = (
        lookup(
            rare_values_df,
            rare_df.select(*join_keys, spearman),
            join_keys,
            min_tasks=n_tasks,
        )
        .select(APPLICANT_ID_COL, by, "feature", "spearman")
        .repartition(n_tasks, APPLICANT_ID_COL)
    )
    pivot_exprs = {
        f"{method}_{index}": f"max({method}) FILTER (WHERE feature = {index})"
        for method in METHODS
        for index in range(len(features))
    }
    # Both inputs are co-partitioned, so their union is aggregated without another shuffle.
    centered_df = broadcast_joined_df.unionByName(
        rare_ranks_df, allowMissingColumns=True
    )
    return centered_df.groupBy(by, APPLICANT_ID_COL).agg(*alias_columns(pivot_exprs))


def _split_by_frequency(
    values_df: DataFrame, by: str, n_values: int
) -> tuple[DataFrame, DataFrame]:
    """Split the distribution of `values_df` into broadcastable frequent values and the rest.

    The frequency threshold is a share of `n_values` chosen so that frequent values fill at most
    half the broadcast limit. Each feature's minimum is also included, as its row provides totals.
    """
    distribution_df = checkpoint(
        value_distribution(values_df, [by, "feature"]).drop(PREVIOUS_VALUE)
    )
    max_frequent_values = (
        get_int_conf(
            values_df.sparkSession, BROADCAST_ROWS_CONF, DEFAULT_BROADCAST_ROWS
        )
        // 2
    )
    is_frequent = (ALL.at * max_frequent_values >= n_values) | (ALL.below == 0)
    return broadcast_if_small(
        distribution_df.filter(is_frequent)
    ), distribution_df.filter(~is_frequent)


def _sum_cross_products(centered_df: DataFrame, by: str, n_features: int) -> DataFrame:
    """Sum each method's centered cross products per group and feature pair (`a`, `b`)."""
    feature_indices = range(n_features)
    stack_args = ", ".join(f"{a}, pearson_{a}, spearman_{a}" for a in feature_indices)
    cross_product_exprs = {
        method: f"array({', '.join(f'sum({method}_a * {method}_{b})' for b in feature_indices)})"
        for method in METHODS
    }
    return (
        centered_df.selectExpr(
            "*", f"stack({n_features}, {stack_args}) AS (a, pearson_a, spearman_a)"
        )
        .groupBy(by, "a")
        .agg(count("*").alias("n_rows"), *alias_columns(cross_product_exprs))
        .select(by, "n_rows", "a", posexplode(arrays_zip(*METHODS)).alias("b", "sums"))
        .select(by, "n_rows", "a", "b", "sums.*")
    )


def _cosine_similarity(dot_product_col: str, by: str) -> Column:
    squared_norm = F.max(when(col("a") == col("b"), col(dot_product_col)))
    norm_a, norm_b = (
        sqrt(squared_norm.over(Window.partitionBy(by, side))) for side in "ab"
    )
    cosine = safe_divide(dot_product_col, norm_a * norm_b)
    return when(F.abs(cosine) > 1, signum(cosine)).otherwise(cosine)
