"""Jobs that compute features from the raw tables, without accessing the feature store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.defaults import AS_OF
from riskloom.functions.times import start_of_day
from riskloom.operators.features import (
    BUREAU_FEATURES,
    PREVIOUS_FEATURES,
    build_application_snapshots,
    compute_features_from_raw,
)
from riskloom.operators.risk_rule import compute_rule_scores
from riskloom.schemas import (
    APPLICANT_ID_COL,
    APPLICATION,
    BUREAU,
    PREVIOUS,
    SNAPSHOT_TIME_COL,
)
from riskloom.sources.catalog import Catalog, Folders


def application_features(
    spark: SparkSession, data: Folders, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each application's amount, employment and income ratio features.

    Returns one snapshot per application, timestamped `as_of`. Raw values are unchanged, including
    nulls and sentinel values. A ratio is null if the income is 0 or either operand is null.
    """
    return build_application_snapshots(
        Catalog(spark, data).read(APPLICATION.source), as_of
    )


def bureau_features(
    spark: SparkSession, data: Folders, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each applicant's loan counts, mean days overdue and debt-to-credit ratio.

    Returns one snapshot per applicant with bureau records, timestamped `as_of`. Records are not
    deduplicated, and a loan is active only if its status is exactly `Active`.
    """
    return BUREAU_FEATURES.compute(Catalog(spark, data).read(BUREAU.source), as_of)


def previous_loan_features(
    spark: SparkSession, data: Folders, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each applicant's previous outcome counts, approval rate and mean requested amount.

    Returns one snapshot per applicant with previous applications, timestamped `as_of`. Statuses
    other than exactly `Approved` and `Refused` count only towards the total.
    """
    return PREVIOUS_FEATURES.compute(Catalog(spark, data).read(PREVIOUS.source), as_of)


def features_known_at_application(spark: SparkSession, data: Folders) -> DataFrame:
    """Compute point-in-time history features as of each applicant's application date.

    A bureau record is available once received, and a previous application once decided. Later
    records never change an applicant's row.
    """
    tables = Catalog(spark, data)
    applicants = tables.entities().select(APPLICANT_ID_COL, "application_date").dropna()
    cutoffs = applicants.select(
        APPLICANT_ID_COL, start_of_day(col("application_date")).alias("cutoff")
    )
    for history in (BUREAU_FEATURES, PREVIOUS_FEATURES):
        features = history.known_by(tables.read(history.group.source), cutoffs)
        applicants = applicants.join(
            features.drop(SNAPSHOT_TIME_COL), APPLICANT_ID_COL, "left"
        )
    return applicants


def rule_based_risk_score(spark: SparkSession, data: Folders) -> DataFrame:
    """Compute each applicant's probability of default with a fixed rule, without a trained model.

    The rule weighs leverage and arrears, both standardized across all applicants, against the
    approval history. It serves as a fallback and as a benchmark for the models.
    """
    return compute_rule_scores(compute_features_from_raw(Catalog(spark, data).read))
