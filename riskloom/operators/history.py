"""Append and replace feature table snapshots, and compute their validity periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from riskloom.functions.arithmetic import coalesce_zero
from riskloom.operators.chunks import (
    CHUNK,
    with_cross_chunk_aggregates,
    chunk_skewed_keys,
    chunk_window,
)
from riskloom.operators.keys import require_unique_key
from riskloom.schemas import (
    APPLICANT_ID_COL,
    SNAPSHOT_KEY,
    SNAPSHOT_TIME_COL,
    conform_to_schema,
)
from riskloom.session import checkpoint
from riskloom.sources.table import Table


def append_snapshots(table: Table, snapshots: DataFrame) -> DataFrame:
    """Append `snapshots` by column name and return those skipped because their key exists.

    Existing rows are never overwritten, so the append is idempotent. Only the month partitions
    of the incoming snapshots are scanned for existing keys.
    """
    incoming_df = _validate_snapshots(table, snapshots)
    existing_keys = table.read(table.parts_of(incoming_df)).select(*SNAPSHOT_KEY)
    table.append(incoming_df.join(existing_keys, list(SNAPSHOT_KEY), "left_anti"))
    return incoming_df.join(existing_keys, list(SNAPSHOT_KEY), "left_semi")


def replace_day(table: Table, day: date, snapshots: DataFrame) -> None:
    """Replace all snapshots of `day` with `snapshots`, rewriting only that month's partition."""
    incoming_df = _validate_snapshots(table, snapshots)
    is_other_day = col(SNAPSHOT_TIME_COL).cast("date") != lit(day)
    if not incoming_df.filter(is_other_day).isEmpty():
        raise ValueError(
            f"the snapshots that replace {day} must all be stamped on that day"
        )
    table.rewrite(
        [f"{day:%Y-%m}"],
        lambda month_df: month_df.filter(is_other_day).unionByName(incoming_df),
    )


def compute_validity_periods(history: DataFrame) -> DataFrame:
    """Collapse each applicant's consecutive equal snapshots into validity periods (SCD Type 2).

    `valid_to` is exclusive, and null for the latest period. Hot keys are split into chunks.
    """
    feature_cols = [name for name in history.columns if name not in SNAPSHOT_KEY]
    timeline = history.select(*SNAPSHOT_KEY, struct(*feature_cols).alias("features"))
    window = chunk_window([APPLICANT_ID_COL], [SNAPSHOT_TIME_COL])
    snapshots = with_cross_chunk_aggregates(
        chunk_skewed_keys(timeline, [APPLICANT_ID_COL], [SNAPSHOT_TIME_COL]),
        [APPLICANT_ID_COL],
        earlier={
            "inherited": (F.max, struct(SNAPSHOT_TIME_COL, "features")),
            "n_earlier": (F.sum, lit(1)),
        },
        overall={"n_all": (F.sum, lit(1))},
    ).withColumns(
        {
            "before": coalesce(lag("features").over(window), "inherited.features"),
            "place": coalesce_zero("n_earlier") + row_number().over(window),
            "n_all": coalesce(
                "n_all", count("*").over(Window.partitionBy(APPLICANT_ID_COL, CHUNK))
            ),
        }
    )
    period_start = struct(SNAPSHOT_TIME_COL, "place")
    change_points = snapshots.filter(~col("features").eqNullSafe(col("before")))
    periods = with_cross_chunk_aggregates(
        change_points, [APPLICANT_ID_COL], later={"next_run": (F.min, period_start)}
    ).withColumn("next_run", coalesce(lead(period_start).over(window), "next_run"))
    return periods.selectExpr(
        APPLICANT_ID_COL,
        f"{SNAPSHOT_TIME_COL} AS valid_from",
        f"next_run.{SNAPSHOT_TIME_COL} AS valid_to",
        "coalesce(next_run.place, n_all + 1) - place AS n_snapshots",
        "features.*",
    )


def _validate_snapshots(table: Table, snapshots: DataFrame) -> DataFrame:
    dataset_name = f"input of {table.path}"
    incoming_df = checkpoint(conform_to_schema(snapshots, table.schema, dataset_name))
    require_unique_key(incoming_df, SNAPSHOT_KEY, dataset_name)
    return incoming_df
