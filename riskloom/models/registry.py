"""Model registry backed by an event log of stage transitions for numbered model versions.

A version's latest event determines its stage, and each stage is served by its highest version.
The log is append-only, so it also records which version was serving at any point in time.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    dense_rank,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from riskloom.functions.times import utc_now
from riskloom.models.scoring import NoModelError, StoredModels
from riskloom.sources.catalog import Catalog, Workspace
from riskloom.sources.literals import create_local_df
from riskloom.sources.table import IdempotencyKey, Table

log = logging.getLogger(__name__)

# Stage names as stored in the event log. A newly registered version is in "None".
UNSTAGED = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
STAGES = (UNSTAGED, STAGING, PRODUCTION, ARCHIVED)
SERVED_STAGES = (STAGING, PRODUCTION)


class ModelVersion(NamedTuple):
    number: int
    run_id: str


def get_version_states(events: DataFrame) -> DataFrame:
    """Return each version's run and stage from its latest event."""
    latest_values = [
        max_by(name, "event_id").alias(name) for name in ("run_id", "stage")
    ]
    return events.groupBy("model_version").agg(*latest_values)


def get_latest_version(tables: Catalog) -> int | None:
    return tables.read_or_empty("stage_events").agg(F.max("model_version")).first()[0]


def get_last_event_id(tables: Catalog) -> int:
    """Return the id of the latest event, or 0 if the log is empty."""
    return tables.read_or_empty("stage_events").agg(F.max("event_id")).first()[0] or 0


def get_serving_versions(
    tables: Catalog, stages: Sequence[str] = SERVED_STAGES
) -> dict[str, ModelVersion]:
    """Return the version currently serving each of `stages`, omitting stages without one."""
    serving_versions = (
        get_version_states(tables.read_or_empty("stage_events"))
        .filter(col("stage").isin(*stages))
        .groupBy("stage")
        .agg(F.max("model_version"), max_by("run_id", "model_version"))
    )
    return {
        stage: ModelVersion(number, run_id)
        for stage, number, run_id in serving_versions.collect()
    }


def compute_serving_periods(
    events: DataFrame, model_cols: Sequence[str] = ("model_version",)
) -> DataFrame:
    """Return, per stage, the maximal periods over which the serving `model_cols` are unchanged.

    `served_to` is exclusive, and null for an ongoing period. Events with the same timestamp
    take effect together.
    """
    by_stage = Window.partitionBy("stage").orderBy("at")
    serving_model = struct(*(col("highest")[name].alias(name) for name in model_cols))
    return (
        _highest_active_versions(_stage_intervals(events))
        .withColumn(
            "takes_over", ~serving_model.eqNullSafe(lag(serving_model).over(by_stage))
        )
        .filter("takes_over")
        .withColumn("served_to", lead("at").over(by_stage))
        .filter("highest IS NOT NULL")
        .withColumnRenamed("at", "served_from")
        .select(
            "stage",
            "served_from",
            "served_to",
            *(f"highest.{name}" for name in model_cols),
        )
    )


class StageModel:
    """The model currently serving a stage."""

    def __init__(self, tables: Catalog, stage: str):
        self.version = get_serving_versions(tables, [stage]).get(stage)
        if self.version is None:
            raise NoModelError(f"the registry has no model version in stage {stage!r}")
        self.stored = StoredModels(tables.read("model_trees"), [self.version.run_id])

    def score(self, features: DataFrame) -> DataFrame:
        """Add `model_version`, the log-odds `margin` and the probability `score`."""
        model_cols = {
            "model_version": lit(self.version.number).cast("bigint"),
            "run_id": lit(self.version.run_id),
        }
        return self.stored.score(features.withColumns(model_cols))


def register_model_version(
    workspace: Workspace, run_id: str, stage: str = UNSTAGED
) -> int:
    """Register a run's model as the next version and move it to `stage` in a single write.

    Returns the version number. An already registered run keeps its version and stage.
    """
    _validate_stage(stage)
    is_run = col("run_id") == run_id
    if workspace.read_or_empty("model_trees").filter(is_run).isEmpty():
        raise NoModelError(f"run {run_id} can't be registered: it has no stored model")
    events = workspace.continued("stage_events")
    run_version = F.max(when(is_run, col("model_version")))
    last_event_id, latest_version, existing_version = (
        events.read()
        .agg(F.max("event_id"), F.max("model_version"), run_version)
        .first()
    )
    if existing_version is not None:
        return existing_version
    version = ModelVersion((latest_version or 0) + 1, run_id)
    _append_stage_events(
        events, last_event_id or 0, version, list(dict.fromkeys([UNSTAGED, stage]))
    )
    return version.number


def transition_stage(
    workspace: Workspace,
    version: int,
    stage: str,
    idempotency_key: IdempotencyKey | None = None,
    changed_at: datetime | None = None,
) -> None:
    """Move a registered version to `stage`.

    No-op if the version is already in that stage or `idempotency_key` has already been applied.
    """
    _validate_stage(stage)
    states = get_version_states(workspace.read_or_empty("stage_events"))
    state = states.filter(col("model_version") == version).first()
    if state is None:
        raise NoModelError(f"the registry has no version {version}")
    if state.stage != stage:
        events = workspace.continued("stage_events")
        model_version = ModelVersion(version, state.run_id)
        _append_stage_events(
            events,
            get_last_event_id(workspace),
            model_version,
            [stage],
            idempotency_key,
            changed_at,
        )


def _validate_stage(stage: str) -> None:
    if stage not in STAGES:
        raise ValueError(f"{stage!r} is none of the stages {', '.join(STAGES)}")


def _highest_active_versions(intervals: DataFrame) -> DataFrame:
    """Return a stage's `highest` active version at each time (`at`) a version enters or leaves it.

    As in a segment tree, a stage's timestamps are ranked and grouped into aligned blocks of size
    1, 2, 4 and so on. An interval is covered by at most two blocks per level, and a timestamp falls
    in one block per level, so the join stays small however many timestamps an interval spans.
    """
    endpoints = intervals.select(
        "*", explode(array_compact(array("since", "until"))).alias("at")
    )
    ranked = endpoints.withColumn(
        "no", dense_rank().over(Window.partitionBy("stage").orderBy("at"))
    )
    level = explode(sequence(lit(0), lit(30))).alias("level")
    outermost_blocks = (
        "array(shiftright(first - 1, level) + 1, shiftright(beyond, level) - 1)"
    )
    block_versions = (
        ranked.groupBy(
            "stage", "since", struct("model_version", "run_id").alias("version")
        )
        .agg(
            F.min("no").alias("first"),
            expr(f"max(if(until IS NULL, {2**30}, no)) AS beyond"),
        )
        .select("*", level)
        .withColumn("blocks", expr(outermost_blocks))
        .filter("blocks[0] <= blocks[1]")
        .withColumn("block", explode("blocks"))
        .groupBy("stage", "level", "block")
        .agg(F.max("version").alias("version"))
    )
    return (
        ranked.select("stage", "at", "no", level)
        .withColumn("block", expr("shiftright(no, level)"))
        .join(block_versions, ["stage", "level", "block"], "left")
        .groupBy("stage", "at")
        .agg(F.max("version").alias("highest"))
    )


def _stage_intervals(events: DataFrame) -> DataFrame:
    """Return each version's stage and run per interval [`since`, `until`) between its events.

    `until` is null for a version's last interval.
    """
    by_version = Window.partitionBy("model_version").orderBy("changed_at", "event_id")
    # Event ids define the event order, which may differ from timestamp order.
    latest_event = F.max(struct("event_id", "stage", "run_id")).over(by_version)
    return (
        events.withColumns(
            {"last": latest_event, "until": lead("changed_at").over(by_version)}
        )
        .filter("until IS NULL OR until > changed_at")
        .selectExpr(
            "model_version", "last.stage", "last.run_id", "changed_at AS since", "until"
        )
    )


def _append_stage_events(
    events: Table,
    last_event_id: int,
    version: ModelVersion,
    stages: list[str],
    idempotency_key: IdempotencyKey | None = None,
    changed_at: datetime | None = None,
) -> None:
    changed_at = changed_at or utc_now()
    version_fields = {"model_version": version.number, "run_id": version.run_id}
    rows = [
        {
            "event_id": event_id,
            "stage": stage,
            "changed_at": changed_at,
            **version_fields,
        }
        for event_id, stage in enumerate(stages, last_event_id + 1)
    ]
    events.append(
        create_local_df(events.spark, rows, events.schema).coalesce(1), idempotency_key
    )
    log.info("version %d (run %s) is in stage %s", *version, stages[-1])
