"""Helpers to run streaming queries over all available data, checkpointing in the workspace."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from riskloom.schemas import APPLICANT_ID_COL
from riskloom.sources.catalog import Workspace
from riskloom.sources.literals import Applicants
from riskloom.sources.table import IdempotencyKey, Table

MAX_PUSHDOWN_IDS = 200


def process_available_batches(
    stream_df: DataFrame,
    tables: Workspace,
    name: str,
    process_batch: Callable[[DataFrame, IdempotencyKey], None],
    output_mode: str = "append",
    results: Sequence[Table] = (),
) -> None:
    """Call `process_batch` on each new micro-batch.

    After a restart, Spark replays the unfinished batch with the same rows and `IdempotencyKey`,
    which lets each table skip a batch it has already committed.

    If a source was rewritten, e.g. by a feature store rebuild, the stream can't resume from its
    checkpoint. It then truncates the `results` tables and reprocesses from the beginning.
    """
    if epoch := tables.stream_epoch():
        name = f"{name}-{epoch}"
        for table in results:
            table.replace(table.read().limit(0), IdempotencyKey(f"start of {name}"))
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, IdempotencyKey(name, batch_id)
            )
        )
        .option("checkpointLocation", tables.path(f"_checkpoints/{name}"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, tables: Workspace, name: str, key: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate's changed rows into table `name`, and return that table.

    A replayed batch is written again rather than skipped: it contains the same rows, and Spark
    must evaluate it to commit the aggregation state.
    """
    table = tables.table(name, aggregate_df.schema)
    process_available_batches(
        aggregate_df,
        tables,
        name,
        lambda batch_df, _: table.upsert(batch_df, key),
        "update",
        [table],
    )
    return table.read()


def get_batch_applicants(batch_df: DataFrame) -> Applicants:
    """Return a list of applicant IDs for predicate pushdown, or the batch if there are too many."""
    ids = [
        row[0]
        for row in batch_df.select(APPLICANT_ID_COL)
        .dropna()
        .distinct()
        .take(MAX_PUSHDOWN_IDS + 1)
    ]
    return ids if len(ids) <= MAX_PUSHDOWN_IDS else batch_df
