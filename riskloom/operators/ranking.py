"""Ranking metrics for default risk scores: ROC AUC, average precision, and ROC and PR curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col
from pyspark.sql.types import ArrayType

from riskloom.functions.arithmetic import safe_divide
from riskloom.operators.bundles import bundled_distribution
from riskloom.operators.distribution import (
    VALUE,
    Sample,
    compute_distribution,
    approximate_distribution,
)

POSITIVE = Sample("positive")
NEGATIVE = Sample("negative")


def is_labelled() -> Column:
    return col("target").isin(0, 1)


def class_conditions() -> dict[Sample, Column]:
    return {POSITIVE: col("target") == 1, NEGATIVE: col("target") == 0}


def score_distribution(
    scored_df: DataFrame, group_cols: Sequence[str], score_col: str = "score"
) -> DataFrame:
    """Compute the distribution of `score_col` for both `target` classes, per group."""
    labelled_df = scored_df.filter(is_labelled()).select(
        *group_cols, "target", col(score_col).alias(VALUE)
    )
    return compute_distribution(labelled_df, group_cols, class_conditions())


def roc_auc() -> Column:
    """Return ROC AUC as the fraction of concordant (positive, negative) pairs.

    Ties count as half. The result is null if either class is absent.
    """
    concordant_pairs = F.sum(POSITIVE.at * (NEGATIVE.below + NEGATIVE.at / 2))
    return safe_divide(
        concordant_pairs, POSITIVE.size().cast("double") * NEGATIVE.size()
    )


def precision() -> Column:
    """Return the fraction of positives among rows scoring at or above the current value."""
    return safe_divide(POSITIVE.at_least, POSITIVE.at_least + NEGATIVE.at_least)


def average_precision() -> Column:
    """Return the step-wise area under the precision-recall curve, or null without positives."""
    return safe_divide(F.sum(POSITIVE.at * precision()), POSITIVE.size())


def compute_ranking_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], score_col: str = "score"
) -> DataFrame:
    """Compute class counts, exact ROC AUC and exact average precision per group.

    `target` and `score_col` may also be arrays that pack many rows, which are far cheaper to rank.
    """
    if isinstance(scored_df.select(score_col).schema[0].dataType, ArrayType):
        bundles = scored_df.select(*group_cols, "target", col(score_col).alias(VALUE))
        counts = bundled_distribution(bundles, group_cols, POSITIVE, NEGATIVE)
    else:
        counts = score_distribution(scored_df, group_cols, score_col)
    return counts.groupBy(*group_cols).agg(
        POSITIVE.size().alias("n_positive"),
        NEGATIVE.size().alias("n_negative"),
        roc_auc().alias("roc_auc"),
        average_precision().alias("average_precision"),
    )


def approximate_auc(
    scored_df: DataFrame, group_cols: Sequence[str], max_error: float
) -> DataFrame:
    """Compute exact class counts and ROC AUC to within `max_error`, without ranking rows.

    Approximating a class with a quantile sketch shifts the AUC by at most the sketch's error.
    Each sketch gets a quarter of `max_error`, which leaves half as a safety margin.
    """
    labelled_df = scored_df.filter(is_labelled()).select(
        *group_cols, "target", col("score").alias(VALUE)
    )
    return (
        approximate_distribution(
            labelled_df, group_cols, class_conditions(), max_error / 4
        )
        .groupBy(*group_cols)
        .agg(
            F.max("positive_rows").alias("n_positive"),
            F.max("negative_rows").alias("n_negative"),
            roc_auc().alias("roc_auc"),
        )
    )


def compute_roc_pr_curves(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curve points at every distinct score."""
    return score_distribution(scored_df, group_cols).select(
        *group_cols,
        col(VALUE).alias("cutoff"),
        POSITIVE.at_least.alias("true_positives"),
        NEGATIVE.at_least.alias("false_positives"),
        precision().alias("precision_rate"),
        safe_divide(POSITIVE.at_least, POSITIVE.total).alias("recall_rate"),
        safe_divide(NEGATIVE.at_least, NEGATIVE.total).alias("false_positive_rate"),
    )


def compute_risk_deciles(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute predicted and observed default rates by decile (1 = riskiest); ties share one."""
    n_rows = POSITIVE.at + NEGATIVE.at
    total = POSITIVE.total + NEGATIVE.total
    n_higher = total - POSITIVE.up_to - NEGATIVE.up_to
    decile = (1 + call_function("div", 10 * n_higher, total)).cast("int")
    return (
        score_distribution(scored_df, group_cols)
        .groupBy(*group_cols, decile.alias("decile"))
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.min(VALUE).alias("min_score"),
            F.max(VALUE).alias("max_score"),
            safe_divide(F.sum(n_rows * col(VALUE)), F.sum(n_rows)).alias("mean_score"),
            safe_divide(POSITIVE.size(), F.sum(n_rows)).alias("positive_rate"),
            F.max(safe_divide(POSITIVE.at_least, POSITIVE.total)).alias(
                "captured_share"
            ),
        )
    )
