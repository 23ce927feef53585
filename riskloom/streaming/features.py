"""Streaming jobs that incrementally update features from incoming records and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, make_dt_interval, when

from riskloom.functions.arithmetic import holds, coalesce_zero
from riskloom.functions.times import start_of_day
from riskloom.operators.as_of import build_applicant_prefilter, latest_row_aggregates
from riskloom.operators.features import ACTIVE, BUREAU_FEATURES
from riskloom.operators.reports import union_by_name
from riskloom.schemas import (
    APPLICANT_ID_COL,
    BUREAU,
    FEATURES,
    FEATURE_GROUPS,
    SNAPSHOT_KEY,
    SNAPSHOT_TIME_COL,
)
from riskloom.session import run_concurrently
from riskloom.sources.catalog import Folders, Workspace
from riskloom.sources.table import IdempotencyKey, Table
from riskloom.streaming.runner import (
    get_batch_applicants,
    process_available_batches,
    upsert_streaming_aggregate,
)


def stream_bureau_features(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each applicant's bureau features in `live_bureau_features`.

    Late records always count, so there is no watermark. The state is one row of running totals
    per applicant, and records are partially aggregated in each task before the shuffle.
    """
    tables = Workspace(spark, data, workspace)
    records_df = tables.stream(BUREAU.source, files_per_batch)
    totals_df = BUREAU_FEATURES.add_up(records_df, last_received=F.max("received_at"))
    features_df = BUREAU_FEATURES.snapshots(totals_df, col("last_received"))
    return upsert_streaming_aggregate(
        features_df, tables, "live_bureau_features", [APPLICANT_ID_COL]
    )


def stream_online_feature_view(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each applicant's latest 15 features from three snapshot streams into `online_features`.

    A newer snapshot replaces its entire feature group. Late-arriving older snapshots are ignored.
    """
    tables = Workspace(spark, data, workspace)
    snapshots_df = union_by_name(
        tables.stream(group.table, files_per_batch).withColumnRenamed(
            SNAPSHOT_TIME_COL, group.time_column
        )
        for group in FEATURE_GROUPS
    )
    features_df = (
        snapshots_df.groupBy(APPLICANT_ID_COL)
        .agg(
            *(
                column
                for group in FEATURE_GROUPS
                for column in latest_row_aggregates(group.time_column, group.columns)
            )
        )
        .select(
            APPLICANT_ID_COL,
            *(group.time_column for group in FEATURE_GROUPS),
            *FEATURES,
        )
    )
    return upsert_streaming_aggregate(
        features_df, tables, "online_features", [APPLICANT_ID_COL]
    )


def stream_daily_bureau_snapshots(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    allowed_delay_days: int = 30,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate bureau records by applicant and reporting day into `bureau_daily`.

    Records with no applicant ID or reporting time, or received after the allowed delay, are
    quarantined in `bureau_set_aside`. Unlike a watermark, this rule is independent of processing
    order. The query is stateless: each batch looks up and upserts only the affected days.
    """
    tables = Workspace(spark, data, workspace)
    snapshot_table = tables.table("bureau_daily")
    deadline = col("reported_at") + make_dt_interval(lit(allowed_delay_days))
    rejection_reason = (
        when(col(APPLICANT_ID_COL).isNull(), "no_applicant")
        .when(col("reported_at").isNull(), "no_reporting_time")
        .when(col("received_at") > deadline, "late")
    )
    records_df = tables.stream(BUREAU.source, files_per_batch).withColumn(
        "reason", rejection_reason
    )
    quarantine_table = tables.table("bureau_set_aside", records_df.schema)

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        run_concurrently(
            spark,
            [
                lambda: _upsert_daily_snapshots(
                    snapshot_table, batch_df.filter("reason IS NULL"), idempotency_key
                ),
                lambda: quarantine_table.append(
                    batch_df.filter("reason IS NOT NULL"), idempotency_key
                ),
            ],
        )

    process_available_batches(
        records_df,
        tables,
        "bureau_daily",
        process_batch,
        results=[snapshot_table, quarantine_table],
    )
    return snapshot_table.read()


def _upsert_daily_snapshots(
    table: Table, records_df: DataFrame, idempotency_key: IdempotencyKey
) -> None:
    # Timestamp each daily snapshot at the next midnight so that all of its records precede it.
    increments_df = records_df.select(
        APPLICANT_ID_COL,
        start_of_day(date_add(col("reported_at").cast("date"), 1)).alias(
            SNAPSHOT_TIME_COL
        ),
        lit(1).alias("n_records"),
        holds(col("credit_active") == ACTIVE).cast("int").alias("n_active"),
        col("days_credit_overdue").alias("max_days_overdue"),
        coalesce_zero("amt_credit_sum_debt").alias("sum_debt"),
    )
    existing_df = table.read(table.parts_of(increments_df))
    affected_df = existing_df.transform(
        build_applicant_prefilter(get_batch_applicants(records_df))
    ).join(increments_df.select(*SNAPSHOT_KEY).distinct(), list(SNAPSHOT_KEY))
    daily_df = (
        affected_df.unionByName(increments_df)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_records", "n_active", "sum_debt")
            ),
            F.max("max_days_overdue").alias("max_days_overdue"),
        )
    )
    table.upsert(table.grouped_by_part(daily_df), SNAPSHOT_KEY, idempotency_key)
