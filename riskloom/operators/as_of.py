"""Point-in-time feature retrieval: the latest snapshot at or before a given timestamp."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, last, max_by, struct, xxhash64

from riskloom.functions.times import timestamp_literal
from riskloom.operators.chunks import (
    with_cross_chunk_aggregates,
    chunk_skewed_keys,
    chunk_window,
)
from riskloom.operators.skew import find_hot_key_hashes, lookup, build_join_prefilter
from riskloom.schemas import (
    APPLICANT_ID_COL,
    APPLICATION,
    FEATURES,
    SNAPSHOT_TIME_COL,
    FeatureGroup,
)
from riskloom.sources.literals import Applicants, create_applicant_id_df

Histories = Mapping[FeatureGroup, DataFrame]


def latest_row_aggregates(time_col: str, columns: list[str]) -> list[Column]:
    """Return aggregates selecting `time_col` and `columns` from a group's latest row, even if null.

    One `max_by` per column allows partial hash aggregation, so each task emits a single row
    per applicant regardless of the number of snapshots.
    """
    return [
        F.max(time_col).alias(time_col),
        *(max_by(name, time_col).alias(name) for name in columns),
    ]


def get_latest_snapshots(
    history_df: DataFrame, as_of: datetime, applicants: Applicants | None = None
) -> DataFrame:
    """Return each applicant's entire latest row in `history_df` at or before `as_of`.

    If given, `applicants` restricts the result to those IDs. Duplicate IDs are ignored.
    """
    if applicants is not None:
        latest_df = get_latest_snapshots(
            history_df.transform(build_applicant_prefilter(applicants)), as_of
        )
        return latest_df.join(
            create_applicant_id_df(history_df.sparkSession, applicants).distinct(),
            APPLICANT_ID_COL,
        )
    feature_cols = [
        name
        for name in history_df.columns
        if name not in (APPLICANT_ID_COL, SNAPSHOT_TIME_COL)
    ]
    return (
        history_df.filter(col(SNAPSHOT_TIME_COL) <= timestamp_literal(as_of))
        .groupBy(APPLICANT_ID_COL)
        .agg(*latest_row_aggregates(SNAPSHOT_TIME_COL, feature_cols))
    )


def with_latest_features(
    applicants_df: DataFrame, histories: Histories, as_of: datetime
) -> DataFrame:
    """Left join each group's latest snapshot time and features. Expects one row per applicant."""
    return reduce(
        lambda df, group: df.join(
            _get_latest_group_snapshots(group, histories, as_of),
            APPLICANT_ID_COL,
            "left",
        ),
        histories,
        applicants_df,
    )


def with_features(
    applicants_df: DataFrame, histories: Histories, as_of: datetime
) -> DataFrame:
    """Apply `with_latest_features` and drop applicants with no application snapshot yet."""
    return with_latest_features(applicants_df, histories, as_of).filter(has_features())


def has_features() -> Column:
    """Return whether an application snapshot was found, which is required for scoring."""
    return col(APPLICATION.time_column).isNotNull()


def build_feature_set(
    histories: Histories, as_of: datetime, applicants: Applicants
) -> DataFrame:
    """Return all 15 features at `as_of` for the given applicants with an application snapshot.

    `feature_timestamp` is that snapshot's time. Other groups are null if they have no snapshot.
    """
    applicant_ids_df = create_applicant_id_df(
        histories[APPLICATION].sparkSession, applicants
    ).distinct()
    return with_features(
        applicant_ids_df, prefilter_histories(histories, applicants), as_of
    ).select(
        APPLICANT_ID_COL,
        col(APPLICATION.time_column).alias(SNAPSHOT_TIME_COL),
        *FEATURES,
    )


def prefilter_histories(histories: Histories, applicants: Applicants) -> Histories:
    """Prefilter `histories` for use with only `applicants`, reducing the scan if they are few."""
    prefilter = build_applicant_prefilter(applicants)
    return {group: prefilter(history_df) for group, history_df in histories.items()}


def with_features_until(
    applicants_df: DataFrame, cutoff: Column, histories: Histories
) -> DataFrame:
    """Apply `with_latest_features` with a per-applicant `cutoff` instead of a single timestamp."""
    cutoffs_df = applicants_df.select(APPLICANT_ID_COL, cutoff.alias("cutoff"))
    within_cutoff = col(SNAPSHOT_TIME_COL) <= col("cutoff")
    filtered_histories = {
        group: lookup(history_df, cutoffs_df, [APPLICANT_ID_COL])
        .filter(within_cutoff)
        .drop("cutoff")
        for group, history_df in histories.items()
    }
    return with_latest_features(applicants_df, filtered_histories, datetime.max)


def find_skewed_applicants(dfs: Iterable[DataFrame]) -> list[int]:
    """Return hashes of the applicant IDs that are hot keys across `dfs`, reading only the IDs."""
    id_dfs = [df.select(col(APPLICANT_ID_COL).cast("bigint")) for df in dfs]
    return find_hot_key_hashes(reduce(DataFrame.union, id_dfs), [APPLICANT_ID_COL])


def with_point_in_time_features(
    entity_df: DataFrame,
    event_time: Column,
    histories: Histories,
    hot_key_hashes: list[int] | None = None,
) -> DataFrame:
    """Add each group's snapshot time and features as of each row's `event_time`.

    An applicant may have any number of rows, and a join would pair each with all their snapshots.
    Instead, entity rows and snapshots are unioned into one timeline per applicant, and each
    group's latest snapshot is forward-filled. This takes one shuffle regardless of the number of
    groups. Skewed applicants' timelines are split into chunks. If `entity_df` is expensive to
    compute, run `find_skewed_applicants` on its source and pass the result as `hot_key_hashes`.
    Rows with a null ID or event time get null features.
    """
    timeline_df = entity_df.select(
        APPLICANT_ID_COL,
        event_time.alias("at"),
        struct(*entity_df.columns).alias("probe"),
    )
    for group, history_df in histories.items():
        snapshot = struct(
            col(SNAPSHOT_TIME_COL).alias(group.time_column), *group.columns
        )
        snapshots_df = history_df.dropna(
            subset=[APPLICANT_ID_COL, SNAPSHOT_TIME_COL]
        ).select(
            APPLICANT_ID_COL,
            col(SNAPSHOT_TIME_COL).alias("at"),
            snapshot.alias(group.name),
        )
        timeline_df = timeline_df.unionByName(snapshots_df, allowMissingColumns=True)

    # Sort snapshots before entity rows with the same timestamp to make the bound inclusive.
    order_by = ["at", col("probe").isNotNull()]
    chunked_df = chunk_skewed_keys(
        timeline_df, [APPLICANT_ID_COL], [*order_by, xxhash64("probe")], hot_key_hashes
    )
    # The timestamp is the first struct field, so `max` returns the latest snapshot.
    earlier_aggs = {
        f"earlier_{group.name}": (F.max, col(group.name)) for group in histories
    }
    running_window = chunk_window([APPLICANT_ID_COL], order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    latest_snapshots = {
        group.name: coalesce(
            last(group.name, True).over(running_window), f"earlier_{group.name}"
        )
        for group in histories
    }
    return (
        with_cross_chunk_aggregates(
            chunked_df, [APPLICANT_ID_COL], earlier=earlier_aggs
        )
        .withColumns(latest_snapshots)
        .filter(col("probe").isNotNull())
        .select("probe.*", *(f"{name}.*" for name in latest_snapshots))
    )


def model_inputs(features: Sequence[str] = FEATURES) -> list[Column]:
    """Cast features to double and fill nulls with 0, as models and drift checks expect."""
    return [expr(f"coalesce(double({name}), 0D) AS {name}") for name in features]


def _get_latest_group_snapshots(
    group: FeatureGroup, histories: Histories, as_of: datetime
) -> DataFrame:
    latest_df = get_latest_snapshots(histories[group], as_of)
    return latest_df.withColumnRenamed(SNAPSHOT_TIME_COL, group.time_column)


def build_applicant_prefilter(
    applicants: Applicants,
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that prefilters a DataFrame before a join with `applicants`."""
    if isinstance(applicants, DataFrame):
        return build_join_prefilter(
            create_applicant_id_df(applicants.sparkSession, applicants),
            APPLICANT_ID_COL,
        )
    # An ID list becomes a pushed-down predicate, which lets the Parquet reader skip row groups.
    return lambda history_df: history_df.filter(col(APPLICANT_ID_COL).isin(applicants))
