"""Jobs that score applicants with models from the model registry."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, lit

from riskloom.defaults import AS_OF, SPLIT_QUANTILE
from riskloom.models.calibration import fit_calibration, with_probability
from riskloom.models.explanation import explain_predictions
from riskloom.models.registry import STAGING, StageModel, compute_serving_periods
from riskloom.models.runs import get_latest_run_with_model
from riskloom.models.scoring import NoModelError, StoredModels, score_request_batch
from riskloom.operators.as_of import (
    build_feature_set,
    find_skewed_applicants,
    with_features,
)
from riskloom.operators.periods import PERIOD, is_early, is_late
from riskloom.operators.ranking import is_labelled
from riskloom.operators.skew import broadcast_if_small
from riskloom.plans.frames import load_period_features
from riskloom.plans.monitoring import write_report
from riskloom.schemas import APPLICANT_ID_COL
from riskloom.session import checkpoint, run_concurrently
from riskloom.sources.catalog import Catalog, Folders, Workspace
from riskloom.sources.literals import Applicants

log = logging.getLogger(__name__)


def score_batch(
    spark: SparkSession,
    data: Folders,
    *,
    applicants: Applicants | None = None,
    stage: str = STAGING,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Score applicants (all by default) with the model in `stage`, using point-in-time features.

    Applicants without an application snapshot are excluded. Raises `NoModelError` if the stage
    has no model.
    """
    tables = Catalog(spark, data)
    model = StageModel(tables, stage)
    scored_df = model.score(_load_features(tables, applicants, as_of))
    return scored_df.select(
        APPLICANT_ID_COL, "model_version", "score", _predicted_class()
    )


def score_with_logged_run(
    spark: SparkSession,
    data: Folders,
    *,
    applicants: Applicants | None = None,
    run_id: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Score applicants (all by default) with a run's model, to test it before registration.

    `run_id` defaults to the latest finished run that has a stored model.
    """
    tables = Catalog(spark, data)
    run_id = run_id or get_latest_run_with_model(tables)
    if run_id is None:
        raise NoModelError("no finished run has a stored model")
    model = StoredModels(tables.read("model_trees"), [run_id])
    features_df = _load_features(tables, applicants, as_of).withColumn(
        "run_id", lit(run_id)
    )
    return model.score(features_df).select(
        APPLICANT_ID_COL, "run_id", "score", _predicted_class()
    )


def score_new_batch(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    stage: str = STAGING,
    as_of: datetime = AS_OF,
    split_quantile: float = SPLIT_QUANTILE,
) -> DataFrame:
    """Score the late-period applicants as a new batch and refresh the drift report.

    Features are retrieved once, so the scores and the report use the same values. The report is
    stored as version `latest_batch`.
    """
    tables = Workspace(spark, data, workspace)
    model = StageModel(tables, stage)
    features_df = checkpoint(load_period_features(tables, as_of, split_quantile))

    def score_and_save() -> DataFrame:
        batch_df = model.score(features_df.filter(is_late())).select(
            APPLICANT_ID_COL, "model_version", "score"
        )
        scores_df = tables.save("latest_batch_scores", batch_df)
        n_scored, mean_score = scores_df.agg(count("*"), avg("score")).first()
        log.info(
            "scored a batch of %d applicants, with a mean score of %s",
            n_scored,
            mean_score,
        )
        return scores_df.select(
            "*",
            lit(n_scored).cast("bigint").alias("n_scored"),
            lit(mean_score).cast("double").alias("mean_score"),
        )

    def write_report_and_count_drifted() -> int:
        return (
            write_report(tables, "latest_batch", features_df).filter("drifted").count()
        )

    scores_df, n_drifted = run_concurrently(
        spark, [score_and_save, write_report_and_count_drifted]
    )
    return scores_df.withColumn("n_drifted", lit(n_drifted))


def calibrate_model_scores(
    spark: SparkSession,
    data: Folders,
    *,
    stage: str = STAGING,
    as_of: datetime = AS_OF,
    split_quantile: float = SPLIT_QUANTILE,
) -> DataFrame:
    """Calibrate late-period scores to probabilities of default, using early-period labels.

    Training uses balanced class weights, so raw scores overstate the risk. Calibration fits an
    isotonic regression of label on score, interpolated linearly between the early-period scores
    and constant outside their range. `probability` is null if the early period has no labels.
    """
    tables = Catalog(spark, data)
    scored_df = StageModel(tables, stage).score(
        load_period_features(tables, as_of, split_quantile)
    )
    scored_df = checkpoint(
        scored_df.select(APPLICANT_ID_COL, "model_version", "score", "target", PERIOD)
    )
    early_df = scored_df.filter(is_early() & is_labelled())
    late_df = scored_df.filter(is_late()).select(
        APPLICANT_ID_COL, "model_version", "score"
    )
    return with_probability(late_df, fit_calibration(early_df))


def explain_scores(
    spark: SparkSession, data: Folders, *, stage: str = STAGING, as_of: datetime = AS_OF
) -> DataFrame:
    """Decompose each applicant's log-odds into the average `base_value` and feature contributions.

    `main_reason` is the feature with the largest positive contribution, or null if there is none.
    """
    tables = Catalog(spark, data)
    model = StageModel(tables, stage)
    contributions_df = explain_predictions(
        _load_features(tables, None, as_of), model.stored
    )
    version_col = lit(model.version.number).cast("bigint").alias("model_version")
    return contributions_df.select(
        APPLICANT_ID_COL, version_col, *contributions_df.columns[1:]
    )


def replay_request_scores(spark: SparkSession, data: Folders) -> DataFrame:
    """Rescore every past request with the features and model version as of its request time.

    Later snapshots and registry events never change a row, so the result is suitable for audits.
    """
    tables = Catalog(spark, data)
    events_df = tables.read("stage_events")
    periods_df = broadcast_if_small(
        compute_serving_periods(events_df, ["model_version", "run_id"])
    )
    run_ids = [run_id for (run_id,) in periods_df.select("run_id").distinct().collect()]
    join_condition = expr(
        "request.stage = period.stage AND as_of >= served_from"
        " AND (as_of < served_to OR served_to IS NULL)"
    )
    requests_df = tables.read("score_requests")
    histories = tables.histories()
    routed_df = (
        requests_df.distinct()
        .alias("request")
        .join(periods_df.alias("period"), join_condition, "left")
    )
    models = StoredModels(tables.read("model_trees"), run_ids)
    skewed_applicants = find_skewed_applicants([requests_df, *histories.values()])
    return score_request_batch(routed_df, histories, models, skewed_applicants)


def _load_features(
    tables: Catalog, applicants: Applicants | None, as_of: datetime
) -> DataFrame:
    if applicants is None:
        return with_features(tables.entities(), tables.histories(as_of), as_of)
    return build_feature_set(tables.histories(as_of), as_of, applicants)


def _predicted_class() -> Column:
    return (col("margin") > 0).cast("int").alias("predicted_class")
