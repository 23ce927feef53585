"""Jobs that audit the feature store for coverage, freshness, consistency and leakage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, when, year

from riskloom.defaults import AS_OF
from riskloom.functions.arithmetic import exceeds_tolerance
from riskloom.functions.times import days_between, start_of_day, timestamp_literal
from riskloom.operators.as_of import has_features, with_latest_features
from riskloom.operators.distribution import ALL, VALUE, value_distribution
from riskloom.operators.features import (
    PREVIOUS_FEATURES,
    compute_features_from_raw,
    income_ratios,
)
from riskloom.operators.keys import summarize_key_violations
from riskloom.operators.reports import (
    aggregate_rows,
    fill_missing_rows,
    alias_columns,
    union_by_name,
)
from riskloom.operators.skew import lookup
from riskloom.schemas import (
    APPLICANT_ID_COL,
    APPLICATION,
    BUREAU,
    FEATURES,
    FEATURE_GROUPS,
    INT,
    PREVIOUS,
    SCHEMAS,
    SNAPSHOT_KEY,
    SNAPSHOT_TIME_COL,
    STRING,
    FeatureGroup,
    build_struct,
)
from riskloom.sources.catalog import Catalog, Folders
from riskloom.sources.literals import create_local_df

# Relative differences within these tolerances are treated as floating-point error.
DEFINITION_TOLERANCE = 1e-9
REBUILD_TOLERANCE = 1e-6

# Quantiles and sketch sizes for the store profile. Quantiles have a rank error of at most
# 0.1%, and distinct counts have a standard error of 0.6%.
PROFILE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
QUANTILE_ACCURACY = 1000
DISTINCT_SKETCH_BITS = 15


def feature_catalog(
    spark: SparkSession, data: Folders, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the data dictionary for the 15 features, with applicant coverage for each.

    `n_stored` counts non-null values across all snapshots. `coverage` is the fraction of applicants
    with a non-null value at `as_of`; missing values are imputed as 0 for the models.
    """
    catalog = Catalog(spark, data)
    histories = catalog.histories()
    stored_counts = union_by_name(
        aggregate_rows(
            history, "feature", {f: {"n_stored": f"count({f})"} for f in group.columns}
        )
        for group, history in histories.items()
    )
    coverage = aggregate_rows(
        with_latest_features(catalog.entities(), histories, as_of),
        "feature",
        {
            name: {
                "n_applicants_with_value": f"count({name})",
                "coverage": f"try_divide(count({name}), count(*))",
            }
            for name in FEATURES
        },
    )
    return (
        _build_feature_dictionary(spark)
        .join(stored_counts, "feature")
        .join(coverage, "feature")
    )


def feature_freshness(
    spark: SparkSession, data: Folders, *, as_of: datetime = AS_OF, stale_days: int = 90
) -> DataFrame:
    """Report the age of the snapshots served at `as_of`, per feature table.

    A table whose builds have stopped keeps serving old values, which only their age reveals.
    Ages are in days, and a snapshot is stale when it is older than `stale_days`.
    """
    catalog = Catalog(spark, data)
    applicants = catalog.entities()
    table_names = [group.table for group in FEATURE_GROUPS]
    ages = with_latest_features(applicants, catalog.histories(as_of), as_of).select(
        *(
            days_between(col(g.time_column), timestamp_literal(as_of)).alias(g.table)
            for g in FEATURE_GROUPS
        )
    )
    age_stats = (
        value_distribution(
            ages.unpivot([], table_names, "feature_table", VALUE), ["feature_table"]
        )
        .groupBy("feature_table")
        .agg(
            ALL.size().alias("n_with"),
            F.sum(when(col(VALUE) > stale_days, ALL.at)).alias("n_stale"),
            ALL.mean().alias("mean_age_days"),
            ALL.quantile(0.5).alias("median_age_days"),
            ALL.greatest().alias("max_age_days"),
        )
    )
    n_without = (applicants.count() - col("n_with")).alias("n_without")
    return fill_missing_rows(
        age_stats, "feature_table", table_names, ["n_with", "n_stale"]
    ).select("feature_table", "n_with", n_without, *age_stats.columns[2:])


def store_key_audit(spark: SparkSession, data: Folders) -> DataFrame:
    """Check that the key of each store table is non-null and unique.

    Retrieval relies on this constraint, and Parquet can't enforce it on externally written tables.
    """
    catalog = Catalog(spark, data)
    summaries = {
        "entities": summarize_key_violations(catalog.entities(), [APPLICANT_ID_COL])
    }
    for group, history in catalog.histories().items():
        summaries[group.table] = summarize_key_violations(history, SNAPSHOT_KEY)
    return union_by_name(
        summary.select(lit(name).alias("table_name"), "*")
        for name, summary in summaries.items()
    )


def store_consistency_audit(spark: SparkSession, data: Folders) -> DataFrame:
    """List the snapshots that violate their feature definitions, one row per violated rule.

    A stored ratio must match the same row's amounts or counts, and subtotals must not exceed
    their total. A violation indicates a faulty build or a manual edit.
    """
    histories = Catalog(spark, data).histories()
    violations = []
    for group, rules in _build_consistency_rules().items():
        violated_rules = array(
            *(when(is_violated, name) for name, is_violated in rules.items())
        )
        table_name = lit(group.table).alias("feature_table")
        checked_df = histories[group].select(
            table_name, *SNAPSHOT_KEY, explode(violated_rules).alias("rule_name")
        )
        violations.append(checked_df.filter(col("rule_name").isNotNull()))
    return union_by_name(violations)


def store_vs_raw_skew(
    spark: SparkSession, data: Folders, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare served values with values recomputed from raw data, per feature.

    Large differences mean the raw data was revised after the store was built. Applicants are
    counted by which of the two values they have, and those with both by whether they differ.
    """
    catalog = Catalog(spark, data)
    fresh_df = compute_features_from_raw(catalog.read).withColumnsRenamed(
        {f: f"fresh_{f}" for f in FEATURES}
    )

    def build_diff_aggs(stored_col: str, fresh_col: str) -> dict[str, Column | str]:
        n_both = f"count_if({stored_col} IS NOT NULL AND {fresh_col} IS NOT NULL)"
        return {
            "n_both": n_both,
            "n_stored_only": f"count({stored_col}) - {n_both}",
            "n_fresh_only": f"count({fresh_col}) - {n_both}",
            "n_differ": count_if(
                exceeds_tolerance(col(stored_col), col(fresh_col), REBUILD_TOLERANCE)
            ),
            "mean_abs_diff": f"try_divide(sum(abs(double({stored_col}) - {fresh_col})), {n_both})",
        }

    joined_df = with_latest_features(fresh_df, catalog.histories(as_of), as_of)
    return aggregate_rows(
        joined_df, "feature", {f: build_diff_aggs(f, f"fresh_{f}") for f in FEATURES}
    )


def entities_missing_features(
    spark: SparkSession, data: Folders, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List the applicants that training, scoring and drift checks skip due to missing features.

    They have no application snapshot by `as_of`; `reason` is `only_later` or `never_built`.
    """
    catalog = Catalog(spark, data)
    applicants = catalog.entities()
    for group, history in catalog.histories().items():
        earliest_df = history.groupBy(APPLICANT_ID_COL).agg(
            F.min(SNAPSHOT_TIME_COL).alias(group.time_column)
        )
        applicants = applicants.join(earliest_df, APPLICANT_ID_COL, "left")

    def has_snapshot_as_of(group: FeatureGroup) -> Column:
        return (col(group.time_column) <= timestamp_literal(as_of)).eqNullSafe(True)

    return applicants.filter(~has_snapshot_as_of(APPLICATION)).select(
        *SCHEMAS["entities"].names,
        when(has_features(), "only_later").otherwise("never_built").alias("reason"),
        col(APPLICATION.time_column).alias("first_snapshot"),
        has_snapshot_as_of(BUREAU).alias("has_bureau"),
        has_snapshot_as_of(PREVIOUS).alias("has_previous"),
    )


def leakage_audit(
    spark: SparkSession, data: Folders, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Measure temporal leakage in a training set that retrieves all features as of one time.

    Per feature, each applicant's snapshot at `as_of` is compared with the point-in-time correct
    snapshot that was available when they applied.
    """
    catalog = Catalog(spark, data)
    applied_at = start_of_day(col("application_date"))
    applicants = catalog.entities().filter(applied_at <= timestamp_literal(as_of))
    cutoffs = applicants.select(APPLICANT_ID_COL, applied_at.alias("applied"))
    return union_by_name(
        _audit_group_leakage(
            group,
            history.filter(col(SNAPSHOT_TIME_COL) <= timestamp_literal(as_of)),
            cutoffs,
        )
        for group, history in catalog.histories(as_of).items()
    )


def approximate_store_profile(spark: SparkSession, data: Folders) -> DataFrame:
    """Profile all snapshots per feature and year, in one pass that shuffles only sketches.

    Counts, minima and maxima are exact; distinct counts and quantiles are estimates.
    """
    quantile_levels = ", ".join(map(str, PROFILE_QUANTILES.values()))

    def build_profile_aggs(feature: str) -> dict[str, str]:
        value_expr = f"double({feature})"
        hash_expr = f"if({feature} IS NULL, NULL, xxhash64({feature}))"
        return {
            "n_values": f"count({feature})",
            "n_null": f"count(*) - count({feature})",
            "min_value": f"min({value_expr})",
            "max_value": f"max({value_expr})",
            "n_distinct": f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {DISTINCT_SKETCH_BITS}))",
            "quantiles": f"percentile_approx({value_expr}, array({quantile_levels}), {QUANTILE_ACCURACY})",
        }

    profiles = union_by_name(
        aggregate_rows(
            history.withColumn("snapshot_year", year(SNAPSHOT_TIME_COL)),
            "feature",
            {name: build_profile_aggs(name) for name in group.columns},
            by=["snapshot_year"],
        )
        for group, history in Catalog(spark, data).histories().items()
    )
    return profiles.selectExpr(
        "feature",
        "* EXCEPT (feature, quantiles)",
        *(f"quantiles[{i}] AS {name}" for i, name in enumerate(PROFILE_QUANTILES)),
    )


def _build_feature_dictionary(spark: SparkSession) -> DataFrame:
    entries = [
        {
            "feature": feature.name,
            "feature_no": FEATURES.index(feature.name) + 1,
            "feature_table": group.table,
            "data_type": feature.data_type.simpleString(),
            "meaning": feature.meaning,
        }
        for group in FEATURE_GROUPS
        for feature in group.features
    ]
    schema = build_struct(
        feature=STRING,
        feature_no=INT,
        feature_table=STRING,
        data_type=STRING,
        meaning=STRING,
    )
    return create_local_df(spark, entries, schema)


def _audit_group_leakage(
    group: FeatureGroup, history: DataFrame, cutoffs: DataFrame
) -> DataFrame:
    """Audit one group, finding the latest and point-in-time snapshots in a single aggregation."""
    safe_time = f"if({SNAPSHOT_TIME_COL} <= applied, {SNAPSHOT_TIME_COL}, NULL)"
    applicant_aggs = {
        "has_safe": f"max({safe_time}) IS NOT NULL",
        "has_later": f"bool_or({SNAPSHOT_TIME_COL} > applied)",
    }
    for name in group.columns:
        latest_value, point_in_time_value = (
            f"max_by({name}, {time_expr})"
            for time_expr in (SNAPSHOT_TIME_COL, safe_time)
        )
        applicant_aggs[f"same_{name}"] = f"{latest_value} <=> {point_in_time_value}"
    feature_aggs = {
        name: {
            "n_applicants": "count(*)",
            "n_after_application": "count_if(has_later)",
            "n_no_safe_snapshot": "count_if(NOT has_safe)",
            "n_value_changed": f"count_if(has_safe AND NOT same_{name})",
        }
        for name in group.columns
    }
    per_applicant = (
        lookup(history, cutoffs, [APPLICANT_ID_COL])
        .groupBy(APPLICANT_ID_COL)
        .agg(*alias_columns(applicant_aggs))
    )
    return aggregate_rows(per_applicant, "feature", feature_aggs)


def _build_consistency_rules() -> dict[FeatureGroup, dict[str, Column]]:
    """Return the violation predicate for each consistency rule, by feature group."""

    def is_mismatch(name: str, expected: Column) -> Column:
        stored = col(name)
        null_mismatch = stored.isNull() != expected.isNull()
        return null_mismatch | exceeds_tolerance(stored, expected, DEFINITION_TOLERANCE)

    approval_rate = PREVIOUS_FEATURES.formulas()["approval_rate"]
    n_decided = col("num_approved").cast("bigint") + col("num_refused")
    return {
        APPLICATION: {
            name: is_mismatch(name, value) for name, value in income_ratios().items()
        },
        BUREAU: {"loan_counts": col("num_active_loans") > col("num_prior_loans")},
        PREVIOUS: {
            "approval_rate": is_mismatch("approval_rate", approval_rate),
            "application_counts": n_decided > col("num_previous_applications"),
        },
    }
