"""Jobs for point-in-time retrieval from the feature store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.defaults import AS_OF
from riskloom.operators.as_of import (
    build_feature_set,
    find_skewed_applicants,
    get_latest_snapshots,
    with_point_in_time_features,
)
from riskloom.plans import frames
from riskloom.schemas import APPLICANT_ID_COL, APPLICATION, FEATURES, FEATURE_GROUPS
from riskloom.sources.catalog import Catalog, Folders
from riskloom.sources.literals import Applicants


def applicant_snapshot_lookup(
    spark: SparkSession,
    data: Folders,
    *,
    applicant: int = 100002,
    table: str = APPLICATION.table,
) -> DataFrame:
    """Return all snapshots of one applicant. The ID filter is pushed down to the Parquet reader.

    There is no time filter, so future-dated snapshots are included. An unknown ID returns no rows.
    """
    return Catalog(spark, data).read(table).filter(col(APPLICANT_ID_COL) == applicant)


def features_as_of(
    spark: SparkSession,
    data: Folders,
    *,
    as_of: datetime = datetime(2025, 1, 1),
    table: str = APPLICATION.table,
    applicants: Applicants | None = None,
) -> DataFrame:
    """Retrieve each applicant's latest snapshot at or before `as_of` from one feature table.

    Defaults to all applicants in the table.
    """
    return get_latest_snapshots(
        Catalog(spark, data).history(table, as_of), as_of, applicants
    )


def feature_set_for_entities(
    spark: SparkSession,
    data: Folders,
    *,
    as_of: datetime = AS_OF,
    applicants: Applicants | None = None,
) -> DataFrame:
    """Retrieve all 15 features as of `as_of`, by default for all applicants in `score_requests`.

    Applicants without an application snapshot are excluded; other missing feature groups are null.
    """
    tables = Catalog(spark, data)
    requested_applicants = (
        tables.read("score_requests") if applicants is None else applicants
    )
    return build_feature_set(tables.histories(as_of), as_of, requested_applicants)


def features_per_request(spark: SparkSession, data: Folders) -> DataFrame:
    """Join each scoring request to its applicant's features as of the request timestamp.

    Retries are deduplicated, giving one row per request with each feature group's snapshot
    timestamp. A group is null if it has no snapshot at or before the request. All groups are null
    if the request has no applicant ID or timestamp.
    """
    tables = Catalog(spark, data)
    requests_df = tables.read("score_requests").select(
        "request_id", APPLICANT_ID_COL, "as_of"
    )
    histories = tables.histories()
    skewed_applicants = find_skewed_applicants([requests_df, *histories.values()])
    features_df = with_point_in_time_features(
        requests_df.distinct(), col("as_of"), histories, skewed_applicants
    )
    return features_df.select(
        *requests_df.columns,
        *(group.time_column for group in FEATURE_GROUPS),
        *FEATURES,
    )


def training_set(
    spark: SparkSession, data: Folders, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Load labelled applicants with their features as of `as_of`, filling missing values with 0.

    The features are doubles in model input order. They may postdate the application;
    `training_set_at_application_date` prevents this leakage, and `leakage_audit` measures it.
    """
    return frames.load_labelled_inputs(Catalog(spark, data), as_of)


def training_set_at_application_date(spark: SparkSession, data: Folders) -> DataFrame:
    """Load a leakage-free training set, with features as of each applicant's application date.

    Only snapshots up to the start of that day are used, and `newest_snapshot` holds the timestamp
    of the latest one. Applicants without an application date or a label are excluded.
    """
    return frames.load_labelled_inputs_at_application(Catalog(spark, data))
