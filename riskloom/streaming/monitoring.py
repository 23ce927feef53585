"""Streaming monitors for application feature drift and the performance of served scores."""

from __future__ import annotations

import json
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from riskloom.defaults import MONITORING_START
from riskloom.functions.arithmetic import holds, coalesce_zero
from riskloom.functions.times import month_start
from riskloom.operators.as_of import model_inputs, build_applicant_prefilter
from riskloom.operators.drift import DriftThresholds
from riskloom.operators.features import income_ratios
from riskloom.operators.ranking import is_labelled
from riskloom.operators.reports import union_by_name
from riskloom.operators.stability import Bins, bin_counts, fit_bins, stability_index
from riskloom.schemas import (
    APPLICANT_ID_COL,
    APPLICATION,
    BIGINT,
    BOOLEAN,
    DATE,
    SMALLINT,
    STRING,
    build_struct,
)
from riskloom.session import checkpoint
from riskloom.sources.catalog import Folders, Workspace
from riskloom.sources.table import IdempotencyKey
from riskloom.streaming.runner import (
    get_batch_applicants,
    process_available_batches,
    upsert_streaming_aggregate,
)

# Maps each confusion matrix cell to the SQL predicate for the scores it counts.
CELLS = {
    "true_positives": "flagged AND target = 1",
    "false_positives": "flagged AND target = 0",
    "false_negatives": "NOT flagged AND target = 1",
    "true_negatives": "NOT flagged AND target = 0",
    "n_waiting": "target IS NULL",
}
CONFUSION = build_struct(
    scorer=STRING, month_start=DATE, **dict.fromkeys(CELLS, BIGINT)
)
WAITING = build_struct(
    sk_id_curr=BIGINT, scorer=STRING, month_start=DATE, flagged=BOOLEAN, n=BIGINT
)
WAITING_KEY = (APPLICANT_ID_COL, "scorer", "month_start", "flagged")
OUTCOMES = build_struct(sk_id_curr=BIGINT, target=SMALLINT)


def stream_drift_monitor(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    start: date = MONITORING_START,
    psi_limit: float = DriftThresholds().psi,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track monthly PSI of incoming applications against those before `start` in `drift_monitor`.

    The first run persists the decile bins so that counts stay additive across restarts.
    The state is ten counts per feature and month.
    """
    tables = Workspace(spark, data, workspace)
    is_monitored = col("application_date") >= lit(start)
    bins = _get_or_create_reference_bins(
        tables, tables.read(APPLICATION.source).filter(~is_monitored)
    )
    applications_df = tables.stream(APPLICATION.source, files_per_batch).filter(
        is_monitored
    )
    monthly_psi_df = (
        bin_counts(
            _build_application_inputs(applications_df),
            "month_start",
            APPLICATION.columns,
            bins,
        )
        .select(
            "feature",
            "month_start",
            col("n_rows").alias("n_applications"),
            stability_index(bins).alias("psi"),
        )
        .withColumn("alert", holds(col("psi") >= psi_limit))
    )
    return upsert_streaming_aggregate(
        monthly_psi_df, tables, "drift_monitor", ["feature", "month_start"]
    )


def stream_scores_with_outcomes(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    cutoff: float = 0.5,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join scores to outcomes and update the `live_confusion` matrix per scorer and month.

    Either side may arrive first, with unbounded delay, so a stream-stream join would keep every
    score in state indefinitely. Instead, pending scores are stored as counts per applicant, and
    each batch looks up and writes only its own applicants. An applicant's first outcome is final;
    if several arrive in the same batch, a loan default takes precedence.
    """
    tables = Workspace(spark, data, workspace)
    confusion_table = tables.table("live_confusion", CONFUSION)
    pending_table = tables.table("waiting_scores", WAITING)
    outcome_table = tables.table("known_outcomes", OUTCOMES)

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        prefilter = build_applicant_prefilter(get_batch_applicants(batch_df))
        known_outcomes_df = prefilter(outcome_table.read())
        batch_outcomes_df = (
            batch_df.filter(is_labelled())
            .groupBy(APPLICANT_ID_COL)
            .max("target")
            .toDF(*OUTCOMES.names)
        )
        new_outcomes_df = batch_outcomes_df.join(
            known_outcomes_df, APPLICANT_ID_COL, "left_anti"
        )
        counts_df = _combine_with_pending_scores(
            batch_df, prefilter(pending_table.read())
        )
        joined_df = checkpoint(
            counts_df.join(
                known_outcomes_df.unionByName(new_outcomes_df), APPLICANT_ID_COL, "left"
            )
        )
        # This write order ensures a retried batch writes the same data to the remaining tables.
        confusion_table.replace(
            _update_confusion_matrix(confusion_table.read(), joined_df), idempotency_key
        )
        pending_table.upsert(
            _get_pending_updates(joined_df), WAITING_KEY, idempotency_key
        )
        outcome_table.append(
            new_outcomes_df.sortWithinPartitions(APPLICANT_ID_COL), idempotency_key
        )

    scores_df = tables.stream("served_scores", files_per_batch).select(
        APPLICANT_ID_COL,
        "scorer",
        month_start("scored_at").alias("month_start"),
        (col("score") > cutoff).alias("flagged"),
    )
    outcomes_df = tables.stream(APPLICATION.source, files_per_batch).select(
        APPLICANT_ID_COL, "target"
    )
    output_tables = [confusion_table, pending_table, outcome_table]
    process_available_batches(
        union_by_name([scores_df, outcomes_df]),
        tables,
        "live_confusion",
        process_batch,
        results=output_tables,
    )
    return confusion_table.read()


def _build_application_inputs(applications_df: DataFrame) -> DataFrame:
    month = month_start("application_date").alias("month_start")
    features_df = applications_df.withColumns(income_ratios())
    return features_df.select(month, *model_inputs(APPLICATION.columns))


def _get_or_create_reference_bins(
    tables: Workspace, applications_df: DataFrame
) -> dict[str, Bins]:
    path = tables.path("_checkpoints/drift_monitor_bins.json")
    if not tables.files.exists(path):
        bins = fit_bins(_build_application_inputs(applications_df), APPLICATION.columns)
        tables.files.publish_text(path, json.dumps(bins, default=asdict))
    return {
        name: Bins(**fields)
        for name, fields in json.loads(tables.files.read_text(path)).items()
    }


def _combine_with_pending_scores(
    batch_df: DataFrame, pending_df: DataFrame
) -> DataFrame:
    """Count scores for the batch's applicants: `n` in total, of which `n_before` were pending."""
    new_scores_df = batch_df.filter("flagged IS NOT NULL").withColumn("n", lit(1))
    prior_scores_df = pending_df.filter("n > 0").join(
        batch_df.select(APPLICANT_ID_COL).distinct(), APPLICANT_ID_COL
    )
    return (
        union_by_name([prior_scores_df.withColumn("n_before", col("n")), new_scores_df])
        .groupBy(*WAITING_KEY)
        .agg(F.sum("n").alias("n"), coalesce_zero(F.sum("n_before")).alias("n_before"))
    )


def _get_pending_updates(joined_df: DataFrame) -> DataFrame:
    """Return changed pending counts. Null applicant IDs never match an outcome and are dropped."""
    changed_df = joined_df.filter(
        f"{APPLICANT_ID_COL} IS NOT NULL AND (target IS NULL OR n_before > 0)"
    )
    updates_df = changed_df.withColumn("n", expr("if(target IS NULL, n, 0)"))
    return updates_df.sortWithinPartitions(APPLICANT_ID_COL)


def _update_confusion_matrix(
    confusion_df: DataFrame, joined_df: DataFrame
) -> DataFrame:
    """Add the scores in `joined_df` to the matrix, subtracting their previous pending counts."""
    deltas = {cell: expr(f"if({predicate}, n, 0)") for cell, predicate in CELLS.items()}
    deltas["n_waiting"] -= col("n_before")
    return (
        confusion_df.unionByName(joined_df.withColumns(deltas).select(*CONFUSION.names))
        .groupBy("scorer", "month_start")
        .agg(*(F.sum(cell).alias(cell) for cell in CELLS))
    )
