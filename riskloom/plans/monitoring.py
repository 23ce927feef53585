"""Jobs that monitor drift between the early (reference) and late (current) applicant periods.

Applicants up to the `split_quantile` of all application dates form the early period. Features are
read from the store as of `as_of`, with missing values filled with 0 to match the model inputs.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from riskloom.defaults import AS_OF, MONITORING_START, SPLIT_QUANTILE
from riskloom.functions.times import month_start
from riskloom.models.registry import STAGING, StageModel
from riskloom.operators import drift, stability
from riskloom.operators.as_of import model_inputs, with_features
from riskloom.operators.correlation import compute_correlations
from riskloom.operators.periods import PERIOD, is_early, is_late, with_period
from riskloom.operators.reports import union_by_name
from riskloom.operators.skew import lookup
from riskloom.plans.frames import load_period_features, load_period_inputs
from riskloom.schemas import APPLICANT_ID_COL, BUREAU, FEATURES, PREVIOUS
from riskloom.session import checkpoint, run_concurrently
from riskloom.sources.catalog import Catalog, Folders, Workspace

log = logging.getLogger(__name__)

# Per-feature overrides of the default drift thresholds. Income is an input to both ratio features.
RETRAIN_LIMITS = {"amt_income_total": drift.DriftThresholds(psi=0.1, ks=0.05)}

STATUS_COLUMNS = {
    BUREAU.source: "credit_active",
    PREVIOUS.source: "name_contract_status",
}


def early_late_feature_frames(
    spark: SparkSession,
    data: Folders,
    *,
    as_of: datetime = AS_OF,
    split_quantile: float = SPLIT_QUANTILE,
) -> DataFrame:
    """Return the period (early or late) and model inputs of applicants with an application date.

    These are the rows that all drift checks compare. `split_day` is in days since the Unix epoch
    and can be fractional. It is logged along with the row count of each period.
    """
    features_df = load_period_features(Catalog(spark, data), as_of, split_quantile)
    applicants_df = checkpoint(
        features_df.select(
            APPLICANT_ID_COL, "application_date", PERIOD, "split_day", *model_inputs()
        )
    )
    count_exprs = (count_if(is_early()), count_if(is_late()))
    n_early, n_late, split_day = applicants_df.agg(
        *count_exprs, F.max("split_day")
    ).first()
    split_ts = (
        None if split_day is None else datetime(1970, 1, 1) + timedelta(days=split_day)
    )
    log.info(
        "%d early applicants up to %s, and %d late ones after it",
        n_early,
        split_ts,
        n_late,
    )
    return applicants_df


def drift_report(
    spark: SparkSession,
    data: Folders,
    workspace: str | None = None,
    *,
    version: str = "v1",
    as_of: datetime = AS_OF,
    split_quantile: float = SPLIT_QUANTILE,
) -> DataFrame:
    """Compare the periods on all features, and write the report to `reports/<version>`.

    A report consists of a drift table, which is returned, and a data quality profile. Rerunning a
    version overwrites only that version.
    """
    tables = Workspace(spark, data, workspace)
    return write_report(
        tables, version, load_period_features(tables, as_of, split_quantile)
    )


def stored_report(
    spark: SparkSession, data: Folders, *, version: str = "v1"
) -> DataFrame:
    """Load a stored report, joining each feature's per-period statistics with its drift metrics.

    Only the report's own tables are read; nothing is recomputed.
    """
    drift_df, quality_df = (
        stored_report_part(spark, data, version=version, part=part)
        for part in ("drift", "quality")
    )
    profile_cols = ("feature", PERIOD, "n_rows", "mean_value", "min_value", "max_value")
    return quality_df.join(drift_df, "feature").select(
        lit(version).alias("report_version"), *profile_cols, "distance", "drifted"
    )


def stored_report_part(
    spark: SparkSession, data: Folders, *, version: str = "v1", part: str = "drift"
) -> DataFrame:
    """Read the full `drift` or `quality` table of a stored report."""
    tables = Catalog(spark, data)
    table_name = _get_report_table_name(version, part)
    if not tables.has(table_name):
        raise FileNotFoundError(
            f"no {part} report of version {version} is stored in {data}"
        )
    return tables.read(table_name)


def data_quality_profile(
    spark: SparkSession,
    data: Folders,
    *,
    as_of: datetime = AS_OF,
    split_quantile: float = SPLIT_QUANTILE,
) -> DataFrame:
    """Profile each feature in both periods, with exact counts, quartiles and mode.

    `n_filled` counts the missing values imputed with 0. All other statistics are computed after
    imputation, so they describe the actual model inputs.
    """
    applicants_df = load_period_features(Catalog(spark, data), as_of, split_quantile)
    return drift.build_quality_table(drift.summarize_features(applicants_df))


def dataset_quality_summary(
    spark: SparkSession,
    data: Folders,
    *,
    as_of: datetime = AS_OF,
    split_quantile: float = SPLIT_QUANTILE,
) -> DataFrame:
    """Summarize data quality per period: missing values, duplicate rows and constant features.

    A bad upstream load often shows up here before it shifts any single feature's distribution.
    """
    return drift.compute_completeness(
        load_period_features(Catalog(spark, data), as_of, split_quantile)
    )


def feature_correlations(
    spark: SparkSession,
    data: Folders,
    *,
    as_of: datetime = AS_OF,
    split_quantile: float = SPLIT_QUANTILE,
) -> DataFrame:
    """Compute pairwise feature correlations per period, to detect redundancy and correlation drift.

    Returns one row per period and pair, with the Pearson and Spearman coefficients. Both are null
    if either feature is constant in the period.
    """
    applicants_df = load_period_inputs(Catalog(spark, data), as_of, split_quantile)
    return compute_correlations(applicants_df, PERIOD, FEATURES)


def drift_ks_test(
    spark: SparkSession,
    data: Folders,
    *,
    as_of: datetime = AS_OF,
    split_quantile: float = SPLIT_QUANTILE,
) -> DataFrame:
    """Run the exact two-sample Kolmogorov-Smirnov test on every feature.

    `ks` is the maximum distance between the periods' empirical CDFs, and a feature has drifted
    if the asymptotic p-value is below 0.05. `ks` and the p-value are null if a period is empty.
    """
    return drift.run_ks_tests(
        load_period_features(Catalog(spark, data), as_of, split_quantile)
    )


def approximate_drift_ks(
    spark: SparkSession,
    data: Folders,
    *,
    error: float = 0.01,
    as_of: datetime = AS_OF,
    split_quantile: float = SPLIT_QUANTILE,
) -> DataFrame:
    """Estimate every feature's Kolmogorov-Smirnov distance to within `error`, using sketches.

    No sort is needed, which makes this the cheapest drift check to run frequently. The error bound
    also holds for tied values and outliers.
    """
    return drift.approximate_ks(
        load_period_features(Catalog(spark, data), as_of, split_quantile), error
    )


def drift_tests_by_feature_kind(
    spark: SparkSession,
    data: Folders,
    *,
    as_of: datetime = AS_OF,
    split_quantile: float = SPLIT_QUANTILE,
) -> DataFrame:
    """Test each feature for drift, choosing the test by sample size and feature cardinality.

    With up to 1,000 early-period applicants, a p-value is used: Kolmogorov-Smirnov for features
    with more than five distinct values, otherwise chi-square or the z-test. In larger samples even
    negligible differences are significant, so a distance is used instead: Wasserstein, or
    Jensen-Shannon for low-cardinality features.
    """
    return drift.run_adaptive_drift_tests(
        load_period_features(Catalog(spark, data), as_of, split_quantile)
    )


def drift_psi_bins(
    spark: SparkSession,
    data: Folders,
    *,
    as_of: datetime = AS_OF,
    split_quantile: float = SPLIT_QUANTILE,
) -> DataFrame:
    """Break down each feature's population stability index (PSI) by bin, to locate the shift.

    Upper bin edges are the early period's deciles, with an unbounded final bin. Duplicate edges
    are merged. Returns no rows if a period is empty.
    """
    applicants_df = load_period_features(Catalog(spark, data), as_of, split_quantile)
    return drift.compute_psi_bins(applicants_df).drop("ks")


def retrain_trigger(
    spark: SparkSession,
    data: Folders,
    *,
    limits: Mapping[str, Sequence[float]] = RETRAIN_LIMITS,
    as_of: datetime = AS_OF,
    split_quantile: float = SPLIT_QUANTILE,
) -> DataFrame:
    """Flag that retraining is needed if any feature breaches a drift threshold.

    `limits` maps features to (PSI, Kolmogorov-Smirnov distance) thresholds that override the
    defaults of 0.2 and 0.1.
    """
    return drift.check_drift_thresholds(
        load_period_features(Catalog(spark, data), as_of, split_quantile), limits
    )


def monthly_feature_drift(
    spark: SparkSession,
    data: Folders,
    *,
    start: date = MONITORING_START,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute each feature's monthly PSI, using the applicants before `start` as the reference.

    This shows when a shift began, and whether it persisted. Upper bin edges are the deciles of the
    reference data; if it is empty, `psi` is null.
    """
    tables = Catalog(spark, data)
    entities_df = tables.entities().filter(col("application_date").isNotNull())
    applicants_df = checkpoint(
        with_features(entities_df, tables.histories(as_of), as_of).select(
            (col("application_date") >= lit(start)).alias("monitored"),
            month_start("application_date").alias("month_start"),
            *model_inputs(),
        )
    )
    bins = stability.fit_bins(applicants_df.filter("NOT monitored"), FEATURES)
    counts_df = stability.bin_counts(
        applicants_df.filter("monitored"), "month_start", FEATURES, bins
    )
    return counts_df.select(
        "feature",
        "month_start",
        col("n_rows").alias("n_applicants"),
        "mean_value",
        stability.stability_index(bins).alias("psi"),
    )


def status_mix_drift(
    spark: SparkSession, data: Folders, *, split_quantile: float = SPLIT_QUANTILE
) -> DataFrame:
    """Test the loan and application status columns for categorical drift between the periods.

    Features count exact status matches, so a new spelling would silently change them. Each distinct
    string is a category, as is null. A Jensen-Shannon distance of 0.1 or more counts as drift.
    """
    tables = Catalog(spark, data)
    statuses_df = union_by_name(
        tables.read(source).selectExpr(
            APPLICANT_ID_COL,
            f"'{status_col}' AS column_name",
            f"{status_col} AS category",
        )
        for source, status_col in STATUS_COLUMNS.items()
    )
    periods_df = with_period(tables.entities(), split_quantile).select(
        APPLICANT_ID_COL, PERIOD
    )
    period_statuses_df = lookup(statuses_df, periods_df, [APPLICANT_ID_COL])
    return drift.compute_categorical_drift(
        period_statuses_df, list(STATUS_COLUMNS.values())
    )


def model_score_drift(
    spark: SparkSession,
    data: Folders,
    *,
    stage: str = STAGING,
    as_of: datetime = AS_OF,
    split_quantile: float = SPLIT_QUANTILE,
) -> DataFrame:
    """Measure score drift between the periods for a stage's model. No labels are needed.

    Labels take months to arrive, so this is the earliest warning. Returns one row per period;
    `distance` is their Wasserstein distance, normalized by the early period's standard deviation.
    """
    tables = Catalog(spark, data)
    scored_df = StageModel(tables, stage).score(
        load_period_features(tables, as_of, split_quantile)
    )
    return drift.compute_score_drift(scored_df, "model_version")


def write_report(tables: Workspace, version: str, applicants: DataFrame) -> DataFrame:
    """Write the drift and quality tables for `applicants`, and return the saved drift table."""
    drift_name = _get_report_table_name(version, "drift")
    quality_name = _get_report_table_name(version, "quality")
    summary_df = checkpoint(drift.summarize_features(applicants))
    drift_df, _ = run_concurrently(
        tables.spark,
        [
            lambda: tables.save(drift_name, drift.build_drift_table(summary_df)),
            lambda: tables.save(quality_name, drift.build_quality_table(summary_df)),
        ],
    )
    log.info("stored the drift report %s", tables.path(drift_name))
    return drift_df


def _get_report_table_name(version: str, part: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", version):
        raise ValueError(f"a report version must be a plain name, not {version!r}")
    return f"reports/{version}/{part}"
