"""Loaders for the applicant and feature DataFrames shared across jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, greatest, raise_error, when

from riskloom.functions.times import start_of_day
from riskloom.operators.as_of import (
    has_features,
    model_inputs,
    with_features,
    with_features_until,
)
from riskloom.operators.periods import PERIOD, with_period
from riskloom.operators.ranking import is_labelled
from riskloom.schemas import APPLICANT_ID_COL, FEATURE_GROUPS
from riskloom.sources.catalog import Catalog


def load_labelled_inputs(tables: Catalog, as_of: datetime) -> DataFrame:
    """Load labelled applicants with their model inputs at `as_of`."""
    labelled = tables.entities().filter(is_labelled())
    features = with_features(labelled, tables.histories(as_of), as_of)
    return features.select(APPLICANT_ID_COL, "target", *model_inputs())


def load_labelled_inputs_at_application(tables: Catalog) -> DataFrame:
    """Load labelled applicants with their model inputs as of the start of their application date.

    Applicants with a null date are excluded. To guard against data leakage, evaluating the result
    raises an error if any snapshot is later than that cutoff.
    """
    cutoff = start_of_day(col("application_date"))
    labelled = tables.entities().filter(is_labelled() & cutoff.isNotNull())
    latest_timestamp = greatest(*(group.time_column for group in FEATURE_GROUPS))
    leakage_message = format_string(
        "applicant %s got a snapshot from after their application", APPLICANT_ID_COL
    )
    return (
        with_features_until(labelled, cutoff, tables.histories())
        .filter(
            when(latest_timestamp > cutoff, raise_error(leakage_message)).otherwise(
                has_features()
            )
        )
        .withColumn("newest_snapshot", latest_timestamp)
        .select(
            APPLICANT_ID_COL,
            "target",
            "application_date",
            "newest_snapshot",
            *model_inputs(),
        )
    )


def load_period_features(
    tables: Catalog, as_of: datetime, split_quantile: float
) -> DataFrame:
    """Load early- and late-period applicants with their stored features, preserving nulls."""
    applicants = with_period(tables.entities(), split_quantile)
    return with_features(applicants, tables.histories(as_of), as_of)


def load_period_inputs(
    tables: Catalog, as_of: datetime, split_quantile: float
) -> DataFrame:
    """Load early- and late-period applicants with their model inputs."""
    features = load_period_features(tables, as_of, split_quantile)
    return features.select(APPLICANT_ID_COL, "target", PERIOD, *model_inputs())
