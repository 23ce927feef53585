"""Class-balanced logistic regression, used as the baseline for the tree models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, lit, when

from riskloom.functions.arithmetic import sigmoid
from riskloom.operators.ranking import compute_ranking_metrics
from riskloom.operators.reports import union_by_name
from riskloom.operators.scaling import Scaler, summary
from riskloom.schemas import FEATURES
from riskloom.session import checkpoint, run_concurrently

MAX_ITERATIONS = 1000

# Tighter than MLlib's default, because an extreme outlier magnifies any error in a coefficient.
TOLERANCE = 1e-8


class BaselineModel(NamedTuple):
    """A fitted baseline, with a coefficient for each of the scaler's features."""

    scaler: Scaler
    coefficients: list[float]
    intercept: float

    def score(self) -> Column:
        """Return the probability of default as a native expression over the feature columns."""
        terms = (
            column * weight
            for column, weight in zip(self.scaler.scaled(), self.coefficients)
        )
        return sigmoid(sum(terms, lit(self.intercept)))


class BaselineTrial(NamedTuple):
    """The `train` and `test` row filters and the features for one baseline evaluation."""

    train: Column
    test: Column
    features: Sequence[str] = FEATURES


class TrialResult(NamedTuple):
    """Metrics for one trial. `roc_auc` is None if the training or test set is missing a class."""

    n_train: int
    n_test: int
    n_test_positive: int
    roc_auc: float | None


def fit_baseline(
    labelled: DataFrame, features: Sequence[str] = FEATURES
) -> BaselineModel | None:
    """Fit the baseline to `labelled`, or return None if either class is missing.

    Minimises the summed log loss, with both classes weighted equally, plus an L2 penalty of half
    the sum of the squared coefficients of the standardised features.
    """
    count_exprs = ("count_if(target = 0)", "count_if(target = 1)")
    n_negative, n_positive, stats = labelled.selectExpr(
        *count_exprs, summary(features)
    ).first()
    if not n_negative or not n_positive:
        return None
    n_rows = n_negative + n_positive
    scaler = Scaler.from_summary(stats)
    class_size = when(col("target") == 1, n_positive).otherwise(n_negative)
    train_df = labelled.select(
        array_to_vector(array(*scaler.scaled())).alias("features"),
        col("target").alias("label"),
        (n_rows / 2 / class_size).alias("weight"),
    )
    # MLlib averages the loss over the weights, which sum to `n_rows`.
    model = LogisticRegression(
        regParam=1 / n_rows,
        standardization=False,
        weightCol="weight",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(train_df)
    return BaselineModel(scaler, model.coefficients.toArray().tolist(), model.intercept)


def baseline_score(labelled: DataFrame, features: Sequence[str] = FEATURES) -> Column:
    """Fit the baseline to `labelled` and return its score column (null if a class is missing)."""
    model = fit_baseline(labelled, features)
    return model.score() if model else lit(None).cast("double")


def evaluate_baselines(
    labelled: DataFrame, trials: Sequence[BaselineTrial]
) -> list[TrialResult]:
    """Fit one baseline per trial concurrently, then compute their ROC AUCs in a single query."""
    df = checkpoint(labelled)
    is_positive = col("target") == 1
    counts = [
        array(*map(count_if, (t.train, t.test, t.test & is_positive))) for t in trials
    ]
    fit_jobs = [
        partial(baseline_score, df.filter(trial.train), trial.features)
        for trial in trials
    ]
    sizes, *scores = run_concurrently(
        df.sparkSession, [df.agg(*counts).first, *fit_jobs]
    )
    test_scores = union_by_name(
        df.filter(trial.test).select(
            lit(trial_id).alias("trial"), "target", score.alias("score")
        )
        for trial_id, (trial, score) in enumerate(zip(trials, scores))
    )
    aucs = dict(
        compute_ranking_metrics(test_scores, ["trial"])
        .select("trial", "roc_auc")
        .collect()
    )
    return [
        TrialResult(*size, aucs.get(trial_id)) for trial_id, size in enumerate(sizes)
    ]
