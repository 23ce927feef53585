"""Streaming inference for scoring requests."""

from __future__ import annotations

from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from riskloom.models.registry import get_serving_versions
from riskloom.models.scoring import StoredModels, score_request_batch
from riskloom.operators.as_of import find_skewed_applicants, prefilter_histories
from riskloom.schemas import BIGINT, STRING, build_struct
from riskloom.sources.catalog import Folders, Workspace
from riskloom.sources.literals import create_local_df
from riskloom.sources.table import IdempotencyKey, Table
from riskloom.streaming.runner import get_batch_applicants, process_available_batches

ROUTES = build_struct(stage=STRING, model_version=BIGINT, run_id=STRING)


def stream_score_requests(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each request exactly once and append the response to `request_scores`.

    Each request uses point-in-time features and the model that served its stage at job start.
    Retries are deduplicated against the output table, however late they arrive. Each batch prunes
    feature store months after its latest as-of time, and small batches also skip other applicants.
    """
    tables = Workspace(spark, data, workspace)
    response_table = tables.table("request_scores")
    versions = get_serving_versions(tables)
    models = StoredModels(
        tables.read("model_trees"), [v.run_id for v in versions.values()]
    )
    route_rows = [
        dict(zip(ROUTES.names, (stage, *version)))
        for stage, version in versions.items()
    ]
    stage_routes_df = broadcast(create_local_df(spark, route_rows, ROUTES))
    get_skewed_store_ids = cache(
        lambda: find_skewed_applicants(tables.histories().values())
    )

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        routed_df = _get_unanswered_requests(batch_df, response_table).join(
            stage_routes_df, "stage", "left"
        )
        applicants = get_batch_applicants(batch_df)
        max_as_of = batch_df.agg(F.max("as_of")).first()[0]
        histories = prefilter_histories(
            tables.histories(max_as_of or datetime.min), applicants
        )
        if isinstance(applicants, list):
            skewed_ids = find_skewed_applicants([batch_df, *histories.values()])
        else:
            skewed_ids = find_skewed_applicants([batch_df]) + get_skewed_store_ids()
        response_table.append(
            score_request_batch(routed_df, histories, models, skewed_ids),
            idempotency_key,
        )

    process_available_batches(
        tables.stream("score_requests", files_per_batch),
        tables,
        "request_scores",
        process_batch,
    )
    return response_table.read()


def _get_unanswered_requests(
    requests_df: DataFrame, response_table: Table
) -> DataFrame:
    if not response_table.exists():
        return requests_df.distinct()
    # Filter on the batch's ID range so that predicate pushdown skips most older responses.
    min_id, max_id = requests_df.agg(F.min("request_id"), F.max("request_id")).first()
    responses_df = response_table.read().filter(
        col("request_id").between(min_id, max_id)
    )
    return requests_df.distinct().join(responses_df, "request_id", "left_anti")
