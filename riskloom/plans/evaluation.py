"""Jobs that evaluate scores and features against later observed outcomes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.defaults import AS_OF
from riskloom.functions.arithmetic import safe_divide
from riskloom.functions.times import month_start
from riskloom.operators import ranking
from riskloom.operators.distribution import (
    ALL,
    VALUE,
    column_distributions,
    compute_distribution,
)
from riskloom.operators.ranking import NEGATIVE, POSITIVE
from riskloom.operators.reports import fill_missing_feature_rows
from riskloom.operators.skew import lookup
from riskloom.plans import frames
from riskloom.schemas import APPLICANT_ID_COL, FEATURES
from riskloom.sources.catalog import Catalog, Folders


def roc_auc_by_scorer(spark: SparkSession, data: Folders) -> DataFrame:
    """Compute each scorer's exact ROC AUC, with ties counted as 0.5.

    This is the probability that a default was scored higher than a repaid loan, over all served
    scores with a known outcome. It is null unless both classes are present.
    """
    metrics = ranking.compute_ranking_metrics(
        _load_scores_with_outcomes(spark, data), ["scorer"]
    )
    return metrics.drop("average_precision")


def approximate_roc_auc(
    spark: SparkSession, data: Folders, *, error: float = 0.005
) -> DataFrame:
    """Estimate each scorer's ROC AUC to within `error`, from sketches instead of a full ranking.

    The bound holds for any distribution of scores, and the class counts are exact. Use it for score
    logs that are too large to sort.
    """
    return ranking.approximate_auc(
        _load_scores_with_outcomes(spark, data), ["scorer"], error
    )


def average_precision_by_scorer(spark: SparkSession, data: Folders) -> DataFrame:
    """Compute each scorer's exact average precision, with the default rate as a baseline.

    This is the step-wise area under the precision-recall curve, with ties sharing one threshold.
    It reflects performance on the highest-risk applicants better than ROC AUC does.
    """
    return ranking.compute_ranking_metrics(
        _load_scores_with_outcomes(spark, data), ["scorer"]
    ).selectExpr(
        "scorer",
        "n_positive + n_negative AS n_rows",
        "n_positive / (n_positive + n_negative) AS positive_rate",
        "average_precision",
    )


def roc_and_precision_curves(spark: SparkSession, data: Folders) -> DataFrame:
    """Compute each scorer's ROC and precision-recall curves at every possible cutoff.

    Returns one row per scorer and distinct score, for threshold selection. A score at or above the
    cutoff is a positive prediction, and a rate is null if its class is absent.
    """
    return ranking.compute_roc_pr_curves(
        _load_scores_with_outcomes(spark, data), ["scorer"]
    )


def score_decile_report(spark: SparkSession, data: Folders) -> DataFrame:
    """Compare predicted and observed default rates by risk decile, where 1 is the highest risk.

    `captured_share` is the cumulative share of defaults up to and including this decile. Tied
    scores share a decile, so some deciles may be missing for a scorer with many ties.
    """
    return ranking.compute_risk_deciles(
        _load_scores_with_outcomes(spark, data), ["scorer"]
    )


def monthly_scorer_performance(spark: SparkSession, data: Folders) -> DataFrame:
    """Compute each scorer's monthly volume, mean score, default rate and ROC AUC.

    Volume and mean score also include unlabelled scores.
    """
    scores = _load_scores_with_outcomes(spark, data, "left").select(
        "scorer",
        month_start("scored_at").alias("month_start"),
        "target",
        col("score").alias(VALUE),
    )
    group_columns = ["scorer", "month_start"]
    n_labelled = POSITIVE.size() + NEGATIVE.size()
    return (
        compute_distribution(
            scores, group_columns, ranking.class_conditions(), {ALL.name: lit(True)}
        )
        .groupBy(*group_columns)
        .agg(
            ALL.size().alias("n_scored"),
            ALL.mean().alias("mean_score"),
            n_labelled.alias("n_labelled"),
            safe_divide(POSITIVE.size(), n_labelled).alias("positive_rate"),
            ranking.roc_auc().alias("roc_auc"),
        )
    )


def feature_auc_screen(
    spark: SparkSession, data: Folders, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each feature's univariate ROC AUC for separating defaults from repaid loans.

    A ROC AUC below 0.5 means that higher values are associated with fewer defaults.
    """
    labelled = frames.load_labelled_inputs(Catalog(spark, data), as_of)
    metrics = (
        column_distributions(labelled, FEATURES, ranking.class_conditions())
        .groupBy("feature")
        .agg(
            POSITIVE.size().alias("n_positive"),
            NEGATIVE.size().alias("n_negative"),
            POSITIVE.mean().alias("mean_positive"),
            NEGATIVE.mean().alias("mean_negative"),
            ranking.roc_auc().alias("roc_auc"),
        )
    )
    return fill_missing_feature_rows(metrics, "n_positive", "n_negative")


def _load_scores_with_outcomes(
    spark: SparkSession, data: Folders, how: str = "inner"
) -> DataFrame:
    """Join non-null served scores to applicant outcomes, keeping rescores and duplicates."""
    tables = Catalog(spark, data)
    scores = tables.read("served_scores").filter(col("score").isNotNull())
    outcomes = (
        tables.entities()
        .filter(ranking.is_labelled())
        .select(APPLICANT_ID_COL, "target")
    )
    return lookup(scores, outcomes, [APPLICANT_ID_COL], how)
