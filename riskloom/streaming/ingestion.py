"""Streaming ingestion of CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_distinct, count_if, when

from riskloom.functions.arithmetic import coalesce_zero
from riskloom.operators.deliveries import validate_lines, is_rejected, is_valid
from riskloom.plans.ingestion import routes
from riskloom.schemas import (
    APPLICANT_ID_COL,
    BIGINT,
    BOOLEAN,
    DOUBLE,
    STRING,
    build_struct,
)
from riskloom.session import cached, run_concurrently
from riskloom.sources import csv_files
from riskloom.sources.catalog import Folders, Workspace
from riskloom.sources.table import IdempotencyKey
from riskloom.streaming.runner import process_available_batches

LOAD_RECORDS = build_struct(
    file_name=STRING,
    source_table=STRING,
    header_valid=BOOLEAN,
    n_loaded=BIGINT,
    n_rejected=BIGINT,
    n_applicants=BIGINT,
    credit_total=DOUBLE,
)


def stream_ingest_files(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each new CSV file to its typed table exactly once, with one audit record per file.

    Files arrive in `<source>/*.csv`, or as rows of `csv_lines.parquet`; either way, all lines of
    a file must arrive together. Invalid lines go to `quarantine`. Returns the `load_records` table.
    """
    tables = Workspace(spark, data, workspace)
    audit_table = tables.table("load_records", LOAD_RECORDS)
    has_line_numbers = tables.origin.has("csv_lines")
    if has_line_numbers:
        lines_df = tables.origin.stream("csv_lines", files_per_batch)
    else:
        lines_df = csv_files.stream_lines(spark, tables.origin.inbox(), files_per_batch)

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        with cached(
            validate_lines(
                batch_df if has_line_numbers else csv_files.add_line_numbers(batch_df)
            )
        ) as validated_df:
            writes = routes(tables, validated_df)
            run_concurrently(
                spark,
                [partial(table.append, df, idempotency_key) for table, df in writes],
            )
            audit_table.append(_summarize_ingested_files(validated_df), idempotency_key)

    process_available_batches(lines_df, tables, "load_records", process_batch)
    return audit_table.read()


def _summarize_ingested_files(validated_df: DataFrame) -> DataFrame:
    credit_amount = coalesce("amt_credit", "amt_credit_sum")
    return validated_df.groupBy("file_name", "source_table").agg(
        bool_or("header_valid").alias("header_valid"),
        count_if(is_valid()).alias("n_loaded"),
        count_if(is_rejected()).alias("n_rejected"),
        count_distinct(when(is_valid(), col(APPLICANT_ID_COL))).alias("n_applicants"),
        coalesce_zero(F.sum(when(is_valid(), credit_amount))).alias("credit_total"),
    )
