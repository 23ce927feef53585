"""Resumable end-to-end pipelines: raw data to a model and drift report, and CSV files to scores."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.defaults import AS_OF
from riskloom.functions.times import utc_now
from riskloom.models.registry import STAGING, StageModel
from riskloom.models.runs import get_logged_metrics
from riskloom.operators import deliveries
from riskloom.operators.reports import union_by_name
from riskloom.plans.monitoring import drift_report, stored_report_part
from riskloom.plans.store import build_feature_store
from riskloom.plans.training import train_and_log_model
from riskloom.schemas import (
    APPLICANT_ID_COL,
    APPLICATION,
    BIGINT,
    BUREAU,
    DOUBLE,
    FEATURES,
    INT,
    PREVIOUS,
    RAW_TABLES,
    SCHEMAS,
    build_struct,
)
from riskloom.session import cached, checkpoint, run_concurrently
from riskloom.sources.catalog import Folders, Workspace
from riskloom.sources.literals import create_local_df
from riskloom.streaming.features import stream_online_feature_view

log = logging.getLogger(__name__)

SUMMARY = build_struct(
    n_entities=BIGINT,
    n_bureau_snapshots=BIGINT,
    n_previous_snapshots=BIGINT,
    n_labelled=BIGINT,
    n_early=BIGINT,
    n_late=BIGINT,
    n_drifted=INT,
    baseline_auc=DOUBLE,
    val_auc=DOUBLE,
)


def store_raw_tables(
    spark: SparkSession, data: Folders, workspace: str | None = None
) -> DataFrame:
    """Ingest the three raw tables from Parquet or clean CSV into typed tables; return row counts.

    Undeclared columns are preserved: unchanged from Parquet, or as strings from CSV.
    """
    tables = Workspace(spark, data, workspace)

    def ingest_table(name: str) -> DataFrame:
        tables.table(name).replace(tables.origin.read_raw(name))
        return tables.read(name).selectExpr(
            f"'{name}' AS table_name", "count(*) AS n_rows"
        )

    return union_by_name(
        run_concurrently(spark, [partial(ingest_table, name) for name in RAW_TABLES])
    )


def run_all_stages(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    draws: int = 4,
    folds: int = 3,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Ingest the raw tables, build the feature store, train and report drift; return a summary row.

    Each stage is also a standalone job and reads the output of earlier stages. If one fails, the
    later stages don't run. A rerun with the same workspace and `as_of` skips the stages that have
    already completed.
    """
    tables = Workspace(spark, data, workspace)
    run_id = f"build-{as_of:%Y%m%dT%H%M%S}"
    workspace_dir = tables.folders[0]
    stages: dict[str, Callable[[], DataFrame]] = {
        "ingest": lambda: store_raw_tables(spark, data, workspace_dir),
        "store": lambda: build_feature_store(
            spark, workspace_dir, workspace_dir, as_of=as_of
        ),
        "train": lambda: train_and_log_model(
            spark,
            workspace_dir,
            workspace_dir,
            draws=draws,
            folds=folds,
            run_id=run_id,
            as_of=as_of,
        ),
        "drift": lambda: drift_report(spark, workspace_dir, workspace_dir, as_of=as_of),
    }
    for name, run_stage in stages.items():
        marker_path = tables.path(f"_finished/{run_id}/{name}")
        if tables.files.exists(marker_path):
            log.info("skipping stage %s, which has already finished", name)
            continue
        run_stage()
        tables.files.publish_text(marker_path, utc_now().isoformat())
        log.info("finished stage %s", name)
    return _build_summary(tables, run_id)


def load_and_score(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    as_of: datetime | None = None,
    stage: str = STAGING,
) -> DataFrame:
    """Ingest delivered CSV files, rebuild the feature store and score every applicant.

    Valid lines are merged into the raw tables and invalid lines are quarantined. The store is
    rebuilt with snapshots at `as_of` (default: now) and feeds `online_features`, which is then
    scored. Lines are keyed by file name and line number, so reruns and restarts never load one
    twice. Returns each application with its features, its score, and a `delivered` flag that is
    set if any valid line was delivered for it.
    """
    tables = Workspace(spark, data, workspace)
    model = StageModel(tables, stage)
    workspace_dir = tables.folders[0]
    now = utc_now()
    with cached(deliveries.validate_lines(tables.delivered_lines())) as checked_df:
        tables.save("quarantine", deliveries.get_rejected_lines(checked_df))
        merge_actions = [
            partial(_merge_lines, tables, checked_df, name, now) for name in RAW_TABLES
        ]
        run_concurrently(spark, merge_actions)
        valid_df = checked_df.filter(deliveries.is_valid())
        delivered_df = checkpoint(
            valid_df.select(APPLICANT_ID_COL, lit(True).alias("delivered")).distinct()
        )
    build_feature_store(spark, workspace_dir, workspace_dir, as_of=as_of or now)
    online_df = stream_online_feature_view(spark, workspace_dir, workspace_dir)
    applicants_df = (
        tables.entities()
        .join(online_df, APPLICANT_ID_COL)
        .join(delivered_df, APPLICANT_ID_COL, "left")
    )
    return model.score(applicants_df.fillna({"delivered": False})).select(
        *SCHEMAS["entities"].names, "delivered", *FEATURES, "model_version", "score"
    )


def deliveries_to_scores(
    spark: SparkSession, data: Folders, workspace: str | None = None
) -> DataFrame:
    """Run `load_and_score` at `AS_OF`, the default time at which other jobs read the store."""
    return load_and_score(spark, data, workspace, as_of=AS_OF)


def _merge_lines(
    tables: Workspace, checked: DataFrame, name: str, arrival: datetime
) -> None:
    table = tables.table(name)
    new_df = deliveries.to_raw_rows(checked, name, arrival)
    if not table.exists():
        table.replace(tables.read_raw(name) if tables.has(name) else new_df.limit(0))
    existing_df = table.read()
    if set(deliveries.LINEAGE_COLUMNS) <= set(existing_df.columns):
        new_df = new_df.join(
            existing_df.dropna(subset=deliveries.LINEAGE_COLUMNS),
            deliveries.LINEAGE_COLUMNS,
            "left_anti",
        )
    if name == APPLICATION.source:
        table.replace(
            deliveries.apply_corrections(union_by_name([existing_df, new_df]))
        )
    else:
        table.append(new_df)


def _build_summary(tables: Workspace, run_id: str) -> DataFrame:
    count_dfs = [
        tables.entities().selectExpr(
            "count(*) AS n_entities", "count_if(target IN (0, 1)) AS n_labelled"
        ),
        tables.read(BUREAU.table).selectExpr("count(*) AS n_bureau_snapshots"),
        tables.read(PREVIOUS.table).selectExpr("count(*) AS n_previous_snapshots"),
        stored_report_part(tables.spark, tables.folders).selectExpr(
            "max(n_early) AS n_early",
            "max(n_late) AS n_late",
            "count_if(drifted) AS n_drifted",
        ),
    ]
    summary = get_logged_metrics(tables, run_id)._asdict()
    for row in run_concurrently(tables.spark, [df.first for df in count_dfs]):
        summary |= row.asDict()
    return create_local_df(tables.spark, [summary], SUMMARY)
