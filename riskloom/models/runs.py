"""End-to-end training runs, and tracking of their settings, metrics and models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from riskloom.defaults import EXPERIMENT
from riskloom.functions.times import utc_now
from riskloom.models.baseline import baseline_score
from riskloom.models.boosting import TreeTrainer
from riskloom.models.scoring import tree_score
from riskloom.models.settings import MAX_FIT_ROWS, TreeSettings
from riskloom.models.tuning import best_candidate, cross_validate
from riskloom.operators.ranking import compute_ranking_metrics
from riskloom.operators.splits import FOLDS, TRAIN, VALIDATION, with_holdout
from riskloom.schemas import APPLICANT_ID_COL, SCHEMAS
from riskloom.session import checkpoint, run_concurrently
from riskloom.sources.catalog import Catalog, Workspace
from riskloom.sources.literals import create_local_df
from riskloom.sources.table import IdempotencyKey

log = logging.getLogger(__name__)

FINISHED = "FINISHED"


class RunMetrics(NamedTuple):
    """Holdout metrics: the tree model's ROC AUC and average precision, and the baseline ROC AUC."""

    val_auc: float | None = None
    val_auc_pr: float | None = None
    baseline_auc: float | None = None


class TrainingRun(NamedTuple):
    """A run's result. `scores` has each applicant's `subset`, `baseline_score` and `tree_score`."""

    run_id: str
    settings: TreeSettings
    metrics: RunMetrics
    scores: DataFrame


def train(
    workspace: Workspace,
    labelled: DataFrame,
    candidates: Sequence[TreeSettings],
    run_id: str,
    run_name: str,
    folds: int = FOLDS,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> TrainingRun:
    """Fit the baseline and the best of `candidates`, validate both, and log the run.

    A stratified 20% holdout of `labelled` is excluded from scaling, weighting and hyperparameter
    tuning. Training is reproducible, and each `run_id` is logged only once.
    """
    spark, start_time = workspace.spark, utc_now()
    split_df = checkpoint(with_holdout(labelled, folds))
    train_df = split_df.filter(col("subset") == TRAIN)
    baseline, (settings, nodes), trees_table, runs_table = run_concurrently(
        spark,
        [
            lambda: baseline_score(train_df),
            lambda: _tune_trees(train_df, candidates, max_fit_rows),
            lambda: workspace.continued("model_trees"),
            lambda: workspace.continued("training_runs"),
        ],
    )
    score_cols = [
        baseline.alias("baseline_score"),
        tree_score(spark, nodes).alias("tree_score"),
    ]
    scores = checkpoint(
        split_df.select(APPLICANT_ID_COL, "target", "subset", *score_cols)
    )
    metrics = _evaluate_holdout(scores.filter(col("subset") == VALIDATION))

    # Write the model first, so the run log never references a missing model.
    model_df = spark.createDataFrame(nodes).withColumn("run_id", lit(run_id))
    trees_table.append(model_df.coalesce(1), IdempotencyKey(run_id))
    run_record = {
        "run_id": run_id,
        "experiment": EXPERIMENT,
        "run_name": run_name,
        "run_status": FINISHED,
        "start_time": start_time,
        "params": settings._asdict(),
        "metrics": metrics._asdict(),
    }
    runs_table.append(
        create_local_df(spark, [run_record], SCHEMAS["training_runs"]),
        IdempotencyKey(run_id),
    )
    log.info("logged run %s with %s and %s", run_id, settings, metrics)
    return TrainingRun(run_id, settings, metrics, scores)


def get_logged_metrics(tables: Catalog, run_id: str) -> RunMetrics | None:
    """Return a run's metrics, or None if the run has not been logged."""
    run_df = tables.read_or_empty("training_runs").filter(col("run_id") == run_id)
    row = run_df.select("metrics.*").first()
    return None if row is None else RunMetrics(**row.asDict())


def get_finished_runs(tables: Catalog, experiment: str) -> DataFrame:
    is_finished = (col("experiment") == experiment) & (col("run_status") == FINISHED)
    return tables.read("training_runs").filter(is_finished)


def get_latest_run_with_model(
    tables: Catalog, experiment: str = EXPERIMENT
) -> str | None:
    """Return the id of the latest finished run (by start time) with a stored model, or None."""
    latest = (
        get_finished_runs(tables, experiment)
        .join(tables.read("model_trees").select("run_id").distinct(), "run_id")
        .orderBy(desc("start_time"), "run_id")
        .select("run_id")
        .first()
    )
    return None if latest is None else latest.run_id


def _tune_trees(
    train_df: DataFrame, candidates: Sequence[TreeSettings], max_fit_rows: int
) -> tuple[TreeSettings, pa.Table]:
    trainer, best_index = TreeTrainer(train_df), 0
    if len(candidates) > 1:
        best_index = best_candidate(cross_validate(trainer, candidates, max_fit_rows))
    return candidates[best_index], trainer.fit(candidates[best_index])


def _evaluate_holdout(holdout_df: DataFrame) -> RunMetrics:
    scores = holdout_df.unpivot(
        ["target"], ["baseline_score", "tree_score"], "model", "score"
    )
    metrics = {
        row.model: row for row in compute_ranking_metrics(scores, ["model"]).collect()
    }
    if "tree_score" not in metrics:
        return RunMetrics()
    trees = metrics["tree_score"]
    baseline = metrics.get("baseline_score")
    return RunMetrics(
        trees.roc_auc, trees.average_precision, baseline and baseline.roc_auc
    )
