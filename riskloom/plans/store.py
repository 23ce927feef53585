"""Jobs that build the feature store and maintain its snapshot histories.

Each table is updated atomically. An interrupted job can be rerun with the same workspace and
produces the same tables as an uninterrupted run.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from riskloom.defaults import AS_OF
from riskloom.functions.times import timestamp_literal
from riskloom.operators import history
from riskloom.operators.as_of import (
    has_features,
    get_latest_snapshots,
    with_latest_features,
)
from riskloom.operators.features import (
    BUREAU_FEATURES,
    PREVIOUS_FEATURES,
    build_all_snapshots,
    build_group_snapshots,
)
from riskloom.operators.keys import require_unique_key
from riskloom.schemas import (
    APPLICANT_ID_COL,
    APPLICATION,
    BUREAU,
    FEATURES,
    FEATURE_GROUPS,
    PREVIOUS,
    SCHEMAS,
    SNAPSHOT_KEY,
    SNAPSHOT_TIME_COL,
    conform_to_schema,
    get_feature_group,
    require_columns,
)
from riskloom.session import checkpoint, run_concurrently
from riskloom.sources.catalog import Folders, Workspace

log = logging.getLogger(__name__)


class RetrievalError(RuntimeError):
    """Raised when a newly built feature store fails point-in-time retrieval validation."""


def build_feature_store(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild `entities` and the three feature tables from the raw tables.

    Validates columns and keys before writing, and point-in-time retrieval afterwards. Returns
    every entity with its features retrieved from the new store.
    """
    tables = Workspace(spark, data, workspace)
    dfs_by_table = {
        group.table: df for group, df in build_all_snapshots(tables.read, as_of).items()
    }
    applications_df = tables.read(APPLICATION.source)
    dfs_by_table["entities"] = conform_to_schema(
        applications_df, SCHEMAS["entities"], APPLICATION.source
    )
    # The history features are aggregated by non-null ID, so only this key needs validation.
    require_unique_key(applications_df, [APPLICANT_ID_COL], APPLICATION.source)
    write_actions = [
        partial(tables.table(name).replace, df) for name, df in dfs_by_table.items()
    ]
    run_concurrently(spark, write_actions)

    retrieved_df = with_latest_features(
        tables.entities(), tables.histories(as_of), as_of
    )
    _validate_retrieval(retrieved_df, as_of)
    snapshot_time = col(APPLICATION.time_column).alias(SNAPSHOT_TIME_COL)
    return retrieved_df.select(*SCHEMAS["entities"].names, snapshot_time, *FEATURES)


def append_feature_snapshot(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    table: str = PREVIOUS.table,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Append a new snapshot with timestamp `as_of` to a feature table and return the table.

    Snapshots whose key already exists are rejected, and the existing rows are kept. This run's
    rejected rows are written to `<table>_refused`.
    """
    tables = Workspace(spark, data, workspace)
    group = get_feature_group(table)
    snapshots_df = build_group_snapshots(group, tables.read(group.source), as_of)
    rejected_df = history.append_snapshots(tables.continued(table), snapshots_df)
    n_rejected = tables.save(f"{table}_refused", rejected_df).count()
    level = logging.WARNING if n_rejected else logging.INFO
    log.log(
        level, "%s: %d snapshots refused, as their keys are stored", table, n_rejected
    )
    return tables.read(table)


def backfill_bureau_snapshots(
    spark: SparkSession, data: Folders, workspace: str | None = None
) -> DataFrame:
    """Backfill the bureau feature history with a snapshot for each month that has new records.

    Each snapshot is timestamped at the start of the next month and includes only records received
    before then, so any past date can be served without data leakage.
    """
    tables = Workspace(spark, data, workspace)
    return tables.save(
        BUREAU.table, BUREAU_FEATURES.monthly(tables.read(BUREAU.source))
    )


def backfill_previous_loan_snapshots(
    spark: SparkSession, data: Folders, workspace: str | None = None
) -> DataFrame:
    """Backfill the previous-loan feature history with a snapshot for each month that has decisions.

    Applications are included from their decision time onward, so undecided ones are excluded.
    """
    tables = Workspace(spark, data, workspace)
    return tables.save(
        PREVIOUS.table, PREVIOUS_FEATURES.monthly(tables.read(PREVIOUS.source))
    )


def refresh_changed_applicants(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Append a bureau snapshot only for applicants with records newer than their latest snapshot.

    Returns each applicant's latest snapshot, with `refreshed` set if this run created it.
    """
    tables = Workspace(spark, data, workspace)
    bureau_df = tables.read(BUREAU.source)
    require_columns(bureau_df, ["received_at"], BUREAU.source)
    table = tables.continued(BUREAU.table)
    existing_df = tables.history(BUREAU.table, as_of)
    totals_df = BUREAU_FEATURES.add_up(
        bureau_df.filter(col("received_at") <= timestamp_literal(as_of)),
        last_received=F.max("received_at"),
    )
    latest_keys_df = get_latest_snapshots(existing_df.select(*SNAPSHOT_KEY), as_of)
    changed_df = totals_df.join(latest_keys_df, APPLICANT_ID_COL, "left").filter(
        f"{SNAPSHOT_TIME_COL} IS NULL OR last_received > {SNAPSHOT_TIME_COL}"
    )
    # Applicants with a snapshot at `as_of` can't have a newer record, so the new keys can't conflict.
    new_df = checkpoint(BUREAU_FEATURES.snapshots(changed_df, timestamp_literal(as_of)))
    table.append(new_df)
    flagged_existing_df = existing_df.withColumn("refreshed", lit(False))
    return get_latest_snapshots(
        flagged_existing_df.unionByName(new_df.withColumn("refreshed", lit(True))),
        as_of,
    )


def replace_snapshot_date(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    table: str = APPLICATION.table,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Overwrite a feature table's snapshots for the date of `as_of`, e.g. after a faulty build.

    All snapshots on that date are replaced by new ones with timestamp `as_of`. Only that month's
    partition is rewritten. Returns the full table with a `snapshot_date` column.
    """
    tables = Workspace(spark, data, workspace)
    group = get_feature_group(table)
    snapshots_df = build_group_snapshots(group, tables.read(group.source), as_of)
    history.replace_day(tables.continued(table), as_of.date(), snapshots_df)
    snapshot_date = col(SNAPSHOT_TIME_COL).cast("date").alias("snapshot_date")
    return tables.read(table).select(*SNAPSHOT_KEY, snapshot_date, *group.columns)


def compact_snapshot_history(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    table: str = APPLICATION.table,
) -> DataFrame:
    """Merge consecutive unchanged snapshots into validity periods and write `<table>_periods`.

    Point-in-time lookups return the same features from both tables.
    """
    tables = Workspace(spark, data, workspace)
    return tables.save(
        f"{table}_periods", history.compute_validity_periods(tables.read(table))
    )


def _validate_retrieval(retrieved_df: DataFrame, as_of: datetime) -> None:
    latest_snapshot_time = greatest(*(group.time_column for group in FEATURE_GROUPS))
    n_entities, n_missing, n_future = retrieved_df.agg(
        count("*"),
        count_if(~has_features()),
        count_if(latest_snapshot_time > timestamp_literal(as_of)),
    ).first()
    if n_missing or n_future:
        raise RetrievalError(
            f"of {n_entities} entities, {n_missing} have no features as of {as_of}"
            f" and {n_future} got a later snapshot"
        )
    log.info("the store serves features for all of its %d entities", n_entities)
