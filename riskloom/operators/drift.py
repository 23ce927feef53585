"""Drift detection between early-period and late-period applicants.

All comparisons start from rows with a `period` column. Numeric feature metrics are aggregates
over one exact distribution, so adding metrics to a report adds no shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    row_number,
    sqrt,
    struct,
    when,
)

from riskloom.functions import statistics
from riskloom.functions.arithmetic import holds, coalesce_zero, safe_divide
from riskloom.operators.as_of import model_inputs
from riskloom.operators.distribution import (
    VALUE,
    Sample,
    compute_distribution,
    kolmogorov_smirnov,
    unpivot_features,
    approximate_distribution,
    wasserstein,
    with_feature_names,
)
from riskloom.operators.periods import EARLY, LATE, PERIOD, is_early, is_late
from riskloom.operators.reports import (
    fill_missing_rows,
    fill_missing_feature_rows,
    alias_columns,
    with_overall_aggregates,
)
from riskloom.operators.stability import DECILES, quantile_slot
from riskloom.schemas import FEATURES

early, late = Sample(EARLY), Sample(LATE)

# A feature has drifted at or above this distance, or below this p-value.
DRIFT_DISTANCE_THRESHOLD = 0.1
SIGNIFICANCE_LEVEL = 0.05

# Dataset drift is flagged when at least this share of features has drifted.
DATASET_DRIFT_SHARE = 0.5

# Lower bound on the early-period standard deviation used to normalize distances.
MIN_STDDEV = 0.001

# Significance tests are used up to this many early applicants. On larger samples they flag
# negligible differences, so distances are used. Low-cardinality features count as categorical.
SMALL_SAMPLE_THRESHOLD = 1000
LOW_CARDINALITY_THRESHOLD = 5


class DriftThresholds(NamedTuple):
    """Breach thresholds for the population stability index and Kolmogorov-Smirnov distance."""

    psi: float = 0.2
    ks: float = 0.1


def period_conditions() -> dict[Sample, Column]:
    return {early: is_early(), late: is_late()}


def feature_values(applicants_df: DataFrame) -> DataFrame:
    """Unpivot to one row per applicant and feature index. Nulls become 0, flagged as `filled`."""
    values_df = unpivot_features(applicants_df, FEATURES)
    return values_df.withColumns({"filled": isnull(VALUE), VALUE: coalesce_zero(VALUE)})


def feature_distribution(
    applicants_df: DataFrame, extra_counts: dict[str, Column] | None = None
) -> DataFrame:
    """Compute each feature's distribution in both periods."""
    distribution_df = compute_distribution(
        feature_values(applicants_df), ["feature"], period_conditions(), extra_counts
    )
    return with_feature_names(distribution_df, FEATURES)


def normalized_wasserstein_distance() -> Column:
    """Return the Wasserstein-1 distance between periods, in early-period standard deviations."""
    return wasserstein(early, late) / greatest(early.deviation(), lit(MIN_STDDEV))


def summarize_features(applicants_df: DataFrame) -> DataFrame:
    """Summarize each feature that has values, for `build_drift_table` and `build_quality_table`."""
    imputed_conditions = {
        f"{sample.name}_filled": condition & col("filled")
        for sample, condition in period_conditions().items()
    }
    return (
        feature_distribution(applicants_df, imputed_conditions)
        .groupBy("feature")
        .agg(
            normalized_wasserstein_distance().alias("distance"),
            *(
                struct(*alias_columns(_profile_aggregates(sample))).alias(sample.name)
                for sample in (early, late)
            ),
        )
    )


def build_drift_table(summary_df: DataFrame) -> DataFrame:
    """Return each feature's distance and drift flag, along with the dataset-level drift flag."""
    features_df = summary_df.selectExpr(
        "feature",
        "early.n_rows AS n_early",
        "late.n_rows AS n_late",
        "early.mean_value AS mean_early",
        "late.mean_value AS mean_late",
        "distance",
    )
    has_drifted = col("distance") >= DRIFT_DISTANCE_THRESHOLD
    return _with_drift_flags(
        fill_missing_feature_rows(features_df, "n_early", "n_late"), has_drifted
    )


def build_quality_table(summary_df: DataFrame) -> DataFrame:
    """Return the profile of each feature in each non-empty period."""
    profiles_df = summary_df.unpivot(["feature"], [EARLY, LATE], PERIOD, "profile")
    return profiles_df.filter("profile.n_rows > 0").select(
        PERIOD, "feature", "profile.*"
    )


def compute_completeness(applicants_df: DataFrame) -> DataFrame:
    """Count missing values, duplicate rows and constant features in each non-empty period.

    Rows are duplicates if their model inputs are equal. Duplicates are partially aggregated
    before the shuffle, so each task emits one row for any number of copies.
    """
    n_missing_sql = " + ".join(f"int({name} IS NULL)" for name in FEATURES)
    distinct_df = (
        applicants_df.select(
            PERIOD, expr(f"{n_missing_sql} AS n_missing"), *model_inputs()
        )
        .groupBy(PERIOD, *FEATURES)
        .agg(
            count("*").alias("copies"),
            count_if(col("n_missing") > 0).alias("incomplete"),
            F.sum("n_missing").alias("missing"),
        )
    )
    metric_exprs = {
        "n_rows": "sum(copies)",
        "n_repeated_rows": "sum(copies - 1)",
        "n_incomplete_rows": "sum(incomplete)",
        "n_missing_values": "sum(missing)",
        "missing_share": f"sum(missing) / (sum(copies) * {len(FEATURES)})",
        "n_constant_features": " + ".join(
            f"int(min({name}) = max({name}))" for name in FEATURES
        ),
    }
    return distinct_df.groupBy(PERIOD).agg(*alias_columns(metric_exprs))


def run_ks_tests(applicants_df: DataFrame) -> DataFrame:
    """Run the exact two-sample Kolmogorov-Smirnov test on each feature."""
    distances_df = (
        feature_distribution(applicants_df)
        .groupBy("feature")
        .agg(*_sample_sizes(), kolmogorov_smirnov(early, late).alias("ks"))
    )
    return (
        fill_missing_feature_rows(distances_df, "n_early", "n_late")
        .withColumn("p_value", _ks_p_value())
        .withColumn("drifted", holds(col("p_value") < SIGNIFICANCE_LEVEL))
    )


def approximate_ks(applicants_df: DataFrame, max_error: float) -> DataFrame:
    """Estimate each feature's Kolmogorov-Smirnov distance within `max_error`, without sorting rows.

    The two sketches' errors can add up, so each gets a quarter of the error budget, leaving half
    as a safety margin.
    """
    distances_df = (
        approximate_distribution(
            feature_values(applicants_df),
            ["feature"],
            period_conditions(),
            max_error / 4,
        )
        .groupBy("feature")
        .agg(
            F.max("early_rows").alias("n_early"),
            F.max("late_rows").alias("n_late"),
            kolmogorov_smirnov(early, late).alias("ks"),
        )
    )
    return fill_missing_feature_rows(
        with_feature_names(distances_df, FEATURES), "n_early", "n_late"
    )


def compute_psi_bins(applicants_df: DataFrame) -> DataFrame:
    """Count both periods' applicants per early-period decile bin, with each feature's PSI and KS.

    Returns no rows if either period is empty.
    """
    non_empty_bins_df = (
        feature_distribution(applicants_df)
        .filter((early.total > 0) & (late.total > 0))
        .groupBy("feature", quantile_slot(early, DECILES).alias("slot"))
        .agg(
            *_sample_sizes(),
            F.max(VALUE).alias("edge"),
            kolmogorov_smirnov(early, late).alias("ks"),
        )
    )
    # Every bin contains its upper edge, so only the unbounded last bin can be empty.
    feature_window = Window.partitionBy("feature")
    unbounded_bin_index = DECILES - 1
    current_bin_sql = "struct(slot, n_early, n_late)"
    empty_bin_sql = (
        f"struct({unbounded_bin_index}L AS slot, 0L AS n_early, 0L AS n_late)"
    )
    bins_df = non_empty_bins_df.withColumn(
        "last_slot", F.max("slot").over(feature_window)
    ).selectExpr(
        "feature",
        "edge",
        "ks",
        f"inline(if(slot = last_slot AND slot < {unbounded_bin_index},"
        f" array({current_bin_sql}, {empty_bin_sql}), array({current_bin_sql})))",
    )
    proportions = (
        col(count_col) / F.sum(count_col).over(feature_window)
        for count_col in ("n_early", "n_late")
    )
    return bins_df.withColumn("term", statistics.psi_term(*proportions)).select(
        "feature",
        (row_number().over(feature_window.orderBy("slot")) - 1).alias("bin_no"),
        when(col("slot") < unbounded_bin_index, col("edge")).alias("upper_edge"),
        "n_early",
        "n_late",
        F.sum("term").over(feature_window).alias("psi"),
        F.max("ks").over(feature_window).alias("ks"),
    )


def check_drift_thresholds(
    applicants_df: DataFrame, overrides: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Flag features that breach their `DriftThresholds`, and set `retrain` if any does.

    Features not listed in `overrides` use the default thresholds.
    """
    unknown_features = sorted(set(overrides) - set(FEATURES))
    if unknown_features:
        raise ValueError(
            f"limits are given for unknown feature(s): {', '.join(unknown_features)}"
        )

    def is_breached(thresholds: DriftThresholds) -> Column:
        return (col("psi") >= thresholds.psi) | (col("ks") >= thresholds.ks)

    override_checks = [
        when(col("feature") == name, is_breached(DriftThresholds(*pair)))
        for name, pair in overrides.items()
    ]
    results_df = (
        compute_psi_bins(applicants_df)
        .filter(col("bin_no") == 0)
        .select(
            "feature",
            "psi",
            "ks",
            coalesce(*override_checks, is_breached(DriftThresholds())).alias(
                "breached"
            ),
        )
    )
    return with_overall_aggregates(results_df, retrain=bool_or("breached"))


def run_adaptive_drift_tests(applicants_df: DataFrame) -> DataFrame:
    """Test each feature for drift, choosing the test by sample size and cardinality."""
    metrics_df = (
        feature_distribution(applicants_df)
        .groupBy("feature")
        .agg(
            *_sample_sizes(),
            count("*").alias("n_distinct"),
            kolmogorov_smirnov(early, late).alias("ks"),
            normalized_wasserstein_distance().alias("distance"),
            *_categorical_drift_metrics(),
        )
    )
    n_distinct = col("n_distinct")
    is_small_sample = col("n_early") <= SMALL_SAMPLE_THRESHOLD
    is_numeric = n_distinct > LOW_CARDINALITY_THRESHOLD
    # With two values, the chi-square test is equivalent to a two-sided two-proportion z-test.
    chi_square_p = statistics.chi_square_p_value(
        col("chi_square"), n_distinct - 1, LOW_CARDINALITY_THRESHOLD
    )
    test_name = (
        when(is_small_sample & is_numeric, "kolmogorov_smirnov")
        .when(is_small_sample, when(n_distinct > 2, "chi_square").otherwise("z_test"))
        .otherwise(when(is_numeric, "wasserstein").otherwise("jensen_shannon"))
    )
    drift_score = (
        when(is_small_sample & is_numeric, _ks_p_value())
        .when(is_small_sample, chi_square_p)
        .otherwise(when(is_numeric, col("distance")).otherwise(col("js_distance")))
    )
    has_drifted = when(is_small_sample, expr("drift_score < threshold")).otherwise(
        expr("drift_score >= threshold")
    )
    results_df = fill_missing_feature_rows(
        metrics_df, "n_early", "n_late", "n_distinct"
    ).select(
        "feature",
        "n_early",
        "n_late",
        "n_distinct",
        when(is_numeric, "numeric").otherwise("categorical").alias("feature_kind"),
        test_name.alias("test_name"),
        when(is_small_sample, "p_value").otherwise("distance").alias("score_kind"),
        drift_score.alias("drift_score"),
        when(is_small_sample, SIGNIFICANCE_LEVEL)
        .otherwise(DRIFT_DISTANCE_THRESHOLD)
        .alias("threshold"),
    )
    return _with_drift_flags(results_df, has_drifted)


def compute_score_drift(scored_df: DataFrame, by: str) -> DataFrame:
    """Summarize `score` per group and non-empty period, with the distance between periods."""

    def summarize_scores(sample: Sample) -> Column:
        n_flagged = F.sum(when(col(VALUE) > 0.5, sample.at))
        return struct(
            sample.size().alias("n_scored"),
            sample.mean().alias("mean_score"),
            sample.quantile(0.5).alias("median_score"),
            safe_divide(coalesce_zero(n_flagged), sample.size()).alias("flagged_share"),
        ).alias(sample.name)

    return (
        compute_distribution(
            scored_df.withColumnRenamed("score", VALUE), [by], period_conditions()
        )
        .groupBy(by)
        .agg(
            normalized_wasserstein_distance().alias("distance"),
            summarize_scores(early),
            summarize_scores(late),
        )
        .unpivot([by, "distance"], [EARLY, LATE], PERIOD, "summary")
        .filter("summary.n_scored > 0")
        .select(PERIOD, by, "summary.*", "distance")
    )


def compute_categorical_drift(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare the `category` distribution between periods for each `column_name` in `columns`.

    Null is treated as a separate category.
    """
    counts_df = df.groupBy("column_name", "category").agg(
        *(
            count_if(condition).alias(sample.name)
            for sample, condition in period_conditions().items()
        )
    )
    # Free text has unbounded cardinality, but totals are safe to broadcast at one row per column.
    totals_df = counts_df.groupBy("column_name").agg(
        *(sample.size().alias(f"{sample.name}_total") for sample in (early, late))
    )
    metrics_df = (
        counts_df.join(broadcast(totals_df), "column_name")
        .groupBy("column_name")
        .agg(
            *_sample_sizes(),
            count("*").alias("n_categories"),
            *_categorical_drift_metrics(),
        )
    )
    report_df = fill_missing_rows(
        metrics_df, "column_name", columns, ["n_early", "n_late", "n_categories"]
    )
    return report_df.withColumn(
        "drifted", holds(col("js_distance") >= DRIFT_DISTANCE_THRESHOLD)
    )


def _with_drift_flags(features_df: DataFrame, has_drifted: Column) -> DataFrame:
    """Add each feature's `drifted` flag, the share of drifted features, and `dataset_drift`."""
    drift_share = count_if("drifted") / len(FEATURES)
    return with_overall_aggregates(
        features_df.withColumn("drifted", holds(has_drifted)),
        drift_share=drift_share,
        dataset_drift=drift_share >= DATASET_DRIFT_SHARE,
    )


def _sample_sizes() -> list[Column]:
    return [early.size().alias("n_early"), late.size().alias("n_late")]


def _ks_p_value() -> Column:
    return statistics.kolmogorov_p_value(col("ks"), col("n_early"), col("n_late"))


def _categorical_drift_metrics() -> list[Column]:
    """Return Pearson's chi-square and the Jensen-Shannon distance; null if a period is empty."""
    chi_square = F.sum(
        statistics.chi_square_term(early.at, late.at, early.total, late.total)
    )
    proportions = (safe_divide(sample.at, sample.total) for sample in (early, late))
    divergence = F.sum(statistics.jensen_shannon_term(*proportions))
    return [
        chi_square.alias("chi_square"),
        sqrt(F.abs(divergence)).alias("js_distance"),
    ]


def _profile_aggregates(sample: Sample) -> dict[str, Column]:
    return {
        "n_rows": sample.size(),
        "n_filled": F.sum(f"{sample.name}_filled"),
        "n_distinct": sample.distinct_values(),
        "mean_value": sample.mean(),
        "std_value": sample.deviation(lost_degrees=1),
        "min_value": sample.smallest(),
        "p25": sample.quantile(0.25),
        "p50": sample.quantile(0.5),
        "p75": sample.quantile(0.75),
        "max_value": sample.greatest(),
        "most_common": sample.mode(),
        "most_common_count": F.max(sample.at),
    }
