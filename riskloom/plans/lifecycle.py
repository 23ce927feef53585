"""Jobs that compare training runs and manage stage transitions in the model registry."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from riskloom.defaults import AS_OF, EXPERIMENT, SPLIT_QUANTILE
from riskloom.functions.times import utc_now
from riskloom.models import registry, runs
from riskloom.models.registry import PRODUCTION, SERVED_STAGES, STAGING, ModelVersion
from riskloom.models.scoring import StoredModels
from riskloom.models.settings import TreeSettings
from riskloom.operators import drift
from riskloom.operators.periods import PERIOD, is_late
from riskloom.operators.ranking import is_labelled, compute_ranking_metrics
from riskloom.plans.frames import load_period_features, load_period_inputs
from riskloom.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    RUN_METRICS_SCHEMA,
    STRING,
    TIMESTAMP,
    TREE_PARAMS_SCHEMA,
    build_struct,
)
from riskloom.session import checkpoint
from riskloom.sources.catalog import Catalog, Folders, Workspace
from riskloom.sources.literals import create_local_df
from riskloom.sources.table import IdempotencyKey

log = logging.getLogger(__name__)

PROMOTION_DECISIONS = build_struct(
    decision=STRING,
    decided_at=TIMESTAMP,
    stage=STRING,
    model_version=BIGINT,
    n_applicants=BIGINT,
    roc_auc=DOUBLE,
    stage_after=STRING,
)
RETRAINING_RESULT = build_struct(
    n_breached=INT,
    retrained=BOOLEAN,
    n_labelled=BIGINT,
    new_version=BIGINT,
    val_auc=DOUBLE,
)


def latest_run_vs_baseline(spark: SparkSession, data: Folders) -> DataFrame:
    """Return each experiment's latest run and its AUC gain over the baseline.

    Runs of any status are included, so that an older success doesn't mask a failure. Ties on
    start time are broken by the smallest run ID. Missing metrics are filled with 0.
    """
    recency_window = Window.partitionBy("experiment").orderBy(
        desc("start_time"), "run_id"
    )
    return (
        Catalog(spark, data)
        .read("training_runs")
        .withColumn("recency", row_number().over(recency_window))
        .filter("recency = 1")
        .select("experiment", "run_id", "run_status", "start_time", "metrics.*")
        .fillna(0.0, RUN_METRICS_SCHEMA.names)
        .withColumn("auc_gain", col("val_auc") - col("baseline_auc"))
    )


def compare_runs_by_setting(
    spark: SparkSession, data: Folders, *, experiment: str = EXPERIMENT
) -> DataFrame:
    """Aggregate an experiment's finished runs by tree hyperparameter and value.

    The mean and best validation AUC per value show where the search grid is worth narrowing or
    widening. Ties for the best run are broken by the latest start time.
    """
    id_cols = ["run_id", "start_time", "val_auc"]
    params_df = (
        runs.get_finished_runs(Catalog(spark, data), experiment)
        .select("run_id", "start_time", "metrics.val_auc", "params.*")
        .unpivot(id_cols, TREE_PARAMS_SCHEMA.names, "setting", "setting_value")
        .dropna(subset=["val_auc", "setting_value"])
    )
    sort_key = expr("struct(-val_auc, TIMESTAMP_NTZ '1970-01-01' - start_time, run_id)")
    return params_df.groupBy("setting", "setting_value").agg(
        count("*").alias("n_runs"),
        avg("val_auc").alias("mean_val_auc"),
        F.max("val_auc").alias("best_val_auc"),
        min_by("run_id", sort_key).alias("best_run_id"),
    )


def stage_serving_history(spark: SparkSession, data: Folders) -> DataFrame:
    """Reconstruct the Staging and Production serving history from the registry's event log.

    Returns one row per continuous serving period, so a past score can be traced to its model.
    `served_to` is exclusive, and null for the currently serving version.
    """
    periods_df = registry.compute_serving_periods(
        Catalog(spark, data).read("stage_events")
    )
    return periods_df.filter(col("stage").isin(*SERVED_STAGES))


def register_and_stage_model(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Register a run's model as a new version in Staging, and return the updated registry state.

    Defaults to the latest finished run that has a model. The job is idempotent: a run that is
    already registered is left unchanged.
    """
    tables = Workspace(spark, data, workspace)
    run_id = run_id or runs.get_latest_run_with_model(tables)
    previous_version = lit(registry.get_latest_version(tables.origin))
    if run_id is not None:
        registry.register_model_version(tables, run_id, STAGING)
    is_new = previous_version.isNull() | (col("model_version") > previous_version)
    return _get_registry_state(tables).withColumn("is_new", is_new)


def move_model_version(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    version: int,
    stage: str,
    changed_at: datetime | None = None,
) -> DataFrame:
    """Transition a version to a stage without evaluating it, to promote, roll back or retire it.

    Appends one event at `changed_at` (default: now); a retry is a no-op, as the version is already
    in that stage. Returns the event log with `is_new` and `is_served` flags.
    """
    tables = Workspace(spark, data, workspace)
    source_events_df = tables.origin.read_or_empty("stage_events")
    registry.transition_stage(tables, version, stage, changed_at=changed_at)
    return _load_registry_log(tables, source_events_df)


def release_staging_model(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Promote the version serving Staging in `data` to Production at `as_of`.

    Behaves like `move_model_version`, with at most one release per `as_of`. This is a no-op if no
    version serves Staging.
    """
    tables = Workspace(spark, data, workspace)
    source_events_df = tables.origin.read_or_empty("stage_events")
    for version in registry.get_serving_versions(tables.origin, [STAGING]).values():
        registry.transition_stage(
            tables,
            version.number,
            PRODUCTION,
            IdempotencyKey(f"release at {as_of}"),
            as_of,
        )
    return _load_registry_log(tables, source_events_df)


def stage_swap_sets(
    spark: SparkSession,
    data: Folders,
    *,
    as_of: datetime = AS_OF,
    split_quantile: float = SPLIT_QUANTILE,
) -> DataFrame:
    """Run a swap set analysis: the decisions a promotion would change, and their actual outcomes.

    Late-period applicants are grouped by whether the Production and Staging models predict a
    default. Those flagged only by the better model default more often than those flagged only by
    the worse one.
    """
    tables = Catalog(spark, data)
    stage_by_flag_col = {"production_flags": PRODUCTION, "staging_flags": STAGING}
    applicants_df = load_period_features(tables, as_of, split_quantile).filter(
        is_late()
    )
    for flag_col, stage in stage_by_flag_col.items():
        scored_df = registry.StageModel(tables, stage).score(applicants_df)
        applicants_df = scored_df.withColumn(flag_col, col("margin") > 0)
    return applicants_df.groupBy(*stage_by_flag_col).agg(
        count("*").alias("n_applicants"),
        count_if(is_labelled()).alias("n_labelled"),
        avg(when(is_labelled(), col("target"))).alias("positive_rate"),
    )


def promote_to_production(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    decision: str | None = None,
    as_of: datetime = AS_OF,
    split_quantile: float = SPLIT_QUANTILE,
) -> DataFrame:
    """Promote the Staging model if its late-period ROC AUC is at least as high as Production's.

    The decision and its metrics are written to `promotion_decisions`, with `decision` as the
    idempotency key, before the registry is updated. A retry applies the recorded decision instead
    of evaluating the next older version in Staging. The default key changes with `as_of` and with
    every registry event not written by the decision itself. Note that the comparison is biased
    towards a model trained on late-period applicants.
    """
    tables = Workspace(spark, data, workspace)
    decision = decision or _get_decision_name(tables, as_of)
    decisions_table = tables.table("promotion_decisions", PROMOTION_DECISIONS)
    idempotency_key = IdempotencyKey(decision)
    if not decisions_table.includes(idempotency_key):
        eval_df = load_period_features(tables, as_of, split_quantile).filter(
            is_late() & is_labelled()
        )
        audit_fields = {"decision": decision, "decided_at": utc_now()}
        decision_rows = [audit_fields | row for row in _compare_stages(tables, eval_df)]
        decisions_table.append(
            create_local_df(spark, decision_rows, PROMOTION_DECISIONS).coalesce(1),
            idempotency_key,
        )
    decision_df = (
        decisions_table.read()
        .filter(col("decision") == decision)
        .drop("decision", "decided_at")
    )
    for row in decision_df.filter("stage != stage_after").collect():
        registry.transition_stage(
            tables, row.model_version, row.stage_after, idempotency_key
        )
    return decision_df


def retrain_on_drift(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    ks_limit: float = drift.DriftThresholds().ks,
    settings: TreeSettings = TreeSettings(),
    as_of: datetime = AS_OF,
    split_quantile: float = SPLIT_QUANTILE,
) -> DataFrame:
    """Train and stage a new model if any feature's Kolmogorov-Smirnov distance reaches `ks_limit`.

    The distances are written to `retraining_checks`. The run ID is derived from `as_of`, so a
    retry neither logs nor registers the run again. Promotion remains a separate decision.
    """
    tables = Workspace(spark, data, workspace)
    run_id = f"retrain-{as_of:%Y%m%dT%H%M%S}"
    applicants_df = checkpoint(load_period_inputs(tables, as_of, split_quantile))
    checks_df = drift.run_ks_tests(applicants_df).withColumn(
        "breached", col("ks") >= ks_limit
    )
    n_breached = (
        tables.save(f"retraining_checks/{run_id}", checks_df).filter("breached").count()
    )
    log.info(
        "%d features have a Kolmogorov-Smirnov distance of %s or more",
        n_breached,
        ks_limit,
    )
    result = {"n_breached": n_breached, "retrained": n_breached > 0}
    if n_breached:
        labelled_df = applicants_df.filter(is_labelled()).drop(PERIOD)
        metrics = runs.get_logged_metrics(tables, run_id)
        if metrics is None:
            metrics = runs.train(
                tables, labelled_df, [settings], run_id, "retrained"
            ).metrics
        result |= {
            "n_labelled": labelled_df.count(),
            "new_version": registry.register_model_version(tables, run_id, STAGING),
            "val_auc": metrics.val_auc,
        }
    return create_local_df(spark, [result], RETRAINING_RESULT)


def _get_decision_name(tables: Workspace, as_of: datetime) -> str:
    """Build the default decision name from `as_of` and the latest registry event ID.

    If this decision wrote that event, the previous ID is used so that retries get the same name.
    """
    last_event_id = registry.get_last_event_id(tables)
    previous_name, current_name = (
        f"{as_of.isoformat()} after event {event_id}"
        for event_id in (last_event_id - 1, last_event_id)
    )
    return (
        previous_name
        if tables.table("stage_events").includes(IdempotencyKey(previous_name))
        else current_name
    )


def _load_registry_log(tables: Workspace, source_events_df: DataFrame) -> DataFrame:
    """Load the registry's event log with `is_new` and `is_served` flags.

    `is_new` marks events absent from `source_events_df`, and `is_served` marks the latest event of
    each currently serving version.
    """
    events_df = tables.continued("stage_events").read()
    serving_versions = [
        version.number for version in registry.get_serving_versions(tables).values()
    ]
    is_latest_event = col("event_id") == F.max("event_id").over(
        Window.partitionBy("model_version")
    )
    return (
        events_df.join(
            source_events_df.select("event_id", lit(False).alias("is_new")),
            "event_id",
            "left",
        )
        .fillna({"is_new": True})
        .withColumn(
            "is_served", is_latest_event & col("model_version").isin(serving_versions)
        )
    )


def _get_registry_state(tables: Workspace) -> DataFrame:
    """Return every version with its stage, its run's ROC AUC, and whether it serves that stage."""
    version = col("model_version")
    is_latest_in_stage = version == F.max(version).over(Window.partitionBy("stage"))
    metrics_df = tables.read("training_runs").select("run_id", "metrics.val_auc")
    return (
        registry.get_version_states(tables.read_or_empty("stage_events"))
        .join(metrics_df, "run_id", "left")
        .select(
            version,
            "run_id",
            "stage",
            "val_auc",
            (is_latest_in_stage & col("stage").isin(*SERVED_STAGES)).alias("is_served"),
        )
    )


def _compare_stages(tables: Catalog, labelled_df: DataFrame) -> list[dict]:
    """Return each served stage's version, its ROC AUC on `labelled_df`, and its target stage."""
    versions = registry.get_serving_versions(tables)
    metrics_by_stage = {
        stage: {"n_applicants": 0, "roc_auc": None} for stage in SERVED_STAGES
    }
    if versions:
        metrics_by_stage |= _evaluate_versions(tables, versions, labelled_df)
    challenger_auc, champion_auc = (
        metrics_by_stage[stage]["roc_auc"] for stage in (STAGING, PRODUCTION)
    )
    should_promote = challenger_auc is not None and (
        champion_auc is None or challenger_auc >= champion_auc
    )
    return [
        {
            "stage": stage,
            "model_version": version.number,
            **metrics_by_stage[stage],
            "stage_after": PRODUCTION if should_promote else stage,
        }
        for stage, version in versions.items()
    ]


def _evaluate_versions(
    tables: Catalog, versions: dict[str, ModelVersion], labelled_df: DataFrame
) -> dict:
    models = StoredModels(
        tables.read("model_trees"), [v.run_id for v in versions.values()]
    )
    stage_run_structs = [
        struct(lit(stage).alias("stage"), lit(version.run_id).alias("run_id"))
        for stage, version in versions.items()
    ]
    scored_df = models.score(labelled_df.select("*", inline(array(*stage_run_structs))))
    return {
        row.stage: {
            "n_applicants": row.n_positive + row.n_negative,
            "roc_auc": row.roc_auc,
        }
        for row in compute_ranking_metrics(scored_df, ["stage"]).collect()
    }
