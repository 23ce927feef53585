"""Test distributed statistics against reference results and sketches against their error bounds."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from riskloom.functions import statistics
from riskloom.functions.arithmetic import percentage
from riskloom.operators import drift, ranking
from riskloom.operators.distribution import (
    compute_distribution,
    kolmogorov_smirnov,
    wasserstein,
)
from riskloom.plans import (
    audits,
    evaluation,
    evaluation_sql,
    monitoring,
    monitoring_sql,
)
from riskloom.schemas import FEATURES, FEATURE_GROUPS
from tests import brute_force
from tests.comparison import collect_sorted_rows, run_sql

# Transforms that map standard normal samples to edge-case distributions.
DISTRIBUTIONS = {
    "smooth": lambda x: x,
    "three values": lambda x: np.floor(x).clip(-1, 1),
    "crowded": lambda x: 0.5 + x * 1e-12,
    "long tail": lambda x: np.exp(8 * x),
    "half zeros": lambda x: np.maximum(x, 0),
    "constant": np.zeros_like,
}


def make_shifted_samples(n_rows: int) -> pd.DataFrame:
    """Sample each distribution, with 25% of rows shifted, marked late and labeled as defaults."""
    is_late = np.arange(n_rows) % 4 == 0
    normal_samples = np.random.default_rng(3).normal(is_late * 0.5)
    shared_columns = {
        "period": np.where(is_late, "late", "early"),
        "target": is_late.astype(int),
    }
    return pd.concat(
        pd.DataFrame(
            {"form": name, "value": transform(normal_samples), **shared_columns}
        )
        for name, transform in DISTRIBUTIONS.items()
    )


def to_spark(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def create_applicants_df(spark, samples_pdf: pd.DataFrame):
    """Create applicants with one feature per distribution and the remaining features null."""
    smooth_pdf = samples_pdf[samples_pdf.form == "smooth"]
    feature_values = {
        name: transform(smooth_pdf.value)
        for name, transform in zip(FEATURES, DISTRIBUTIONS.values())
    }
    return to_spark(
        spark, smooth_pdf.assign(**dict.fromkeys(FEATURES, np.nan) | feature_values)
    )


def test_exact_statistics_are_independent_of_chunking(spark, as_if_large):
    samples_pdf = make_shifted_samples(301)
    early = drift.early
    late = drift.late
    stats_df = (
        compute_distribution(
            to_spark(spark, samples_pdf), ["form"], drift.period_conditions()
        )
        .groupBy("form")
        .agg(
            kolmogorov_smirnov(early, late),
            wasserstein(early, late),
            early.quantile(0.3),
            early.mode(),
            late.mean(),
            late.deviation(),
        )
    )
    for distribution, *actual in stats_df.collect():
        a, b = (
            sample.value
            for _, sample in samples_pdf[samples_pdf.form == distribution].groupby(
                "period"
            )
        )
        distances = [
            brute_force.kolmogorov_smirnov(a, b),
            brute_force.wasserstein(a, b),
        ]
        expected = [
            *distances,
            a.quantile(0.3),
            a.mode().min(),
            b.mean(),
            b.std(ddof=0),
        ]
        assert actual == pytest.approx(expected, rel=1e-9), distribution


def test_ranking_metrics_give_ties_half_credit(spark, as_if_large):
    samples_pdf = make_shifted_samples(301)
    for metrics in ranking.compute_ranking_metrics(
        to_spark(spark, samples_pdf), ["form"], "value"
    ).collect():
        group_pdf = samples_pdf[samples_pdf.form == metrics.form]
        assert metrics.roc_auc == pytest.approx(
            brute_force.roc_auc(group_pdf.target, group_pdf.value)
        )
        expected_precision = brute_force.average_precision(
            group_pdf.target, group_pdf.value
        )
        assert metrics.average_precision == pytest.approx(expected_precision)


def test_approximate_auc_is_within_error_bound(spark):
    scores_df = to_spark(spark, make_shifted_samples(20_000)).withColumnRenamed(
        "value", "score"
    )
    columns = ("form", "n_positive", "n_negative", "roc_auc")
    exact = collect_sorted_rows(
        ranking.compute_ranking_metrics(scores_df, ["form"]), *columns
    )
    estimated = collect_sorted_rows(
        ranking.approximate_auc(scores_df, ["form"], 0.005), *columns
    )
    assert estimated == [pytest.approx(row, abs=0.005) for row in exact]


def test_approximate_ks_distance_is_within_error_bound(spark):
    applicants_df = create_applicants_df(spark, make_shifted_samples(20_000))
    exact = collect_sorted_rows(
        drift.run_ks_tests(applicants_df), "feature", "n_early", "n_late", "ks"
    )
    estimated = collect_sorted_rows(drift.approximate_ks(applicants_df, 0.01))
    assert estimated == [pytest.approx(row, abs=0.01) for row in exact]


def test_approximate_jobs_are_within_error_bounds_on_edge_cases(spark, odd_data):
    for job, exact_sql, tolerance in [
        (evaluation.approximate_roc_auc, evaluation_sql.ROC_AUC_BY_SCORER, 0.005),
        (monitoring.approximate_drift_ks, monitoring_sql.DRIFT_KS_TEST, 0.01),
    ]:
        estimated_df = job(spark, odd_data)
        exact = collect_sorted_rows(
            spark.createDataFrame(run_sql(exact_sql, odd_data)), *estimated_df.columns
        )
        assert collect_sorted_rows(estimated_df) == [
            pytest.approx(row, abs=tolerance) for row in exact
        ]


def test_estimates_are_null_without_a_second_sample(spark, one_sided_data):
    auc_df = evaluation.approximate_roc_auc(spark, one_sided_data)
    assert set(collect_sorted_rows(auc_df, "n_positive", "roc_auc")) == {(0, None)}
    ks_df = monitoring.approximate_drift_ks(spark, one_sided_data)
    assert collect_sorted_rows(ks_df, "n_late", "ks") == [(0, None)] * len(FEATURES)


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
def test_approximate_store_profile_is_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profile = audits.approximate_store_profile(spark, data_dir).collect()
    unchecked_rows = {(row.feature, row.snapshot_year): row for row in profile}
    for group in FEATURE_GROUPS:
        history_pdf = pd.read_parquet(f"{data_dir}/{group.table}.parquet")
        for year, snapshots_pdf in history_pdf.groupby(
            history_pdf.feature_timestamp.dt.year
        ):
            for feature in group.columns:
                row, values = (
                    unchecked_rows.pop((feature, year)),
                    snapshots_pdf[feature].dropna(),
                )
                assert (row.n_values, row.n_null) == (
                    len(values),
                    len(snapshots_pdf) - len(values),
                )
                assert (row.min_value, row.max_value) == (values.min(), values.max())
                assert row.n_distinct == pytest.approx(
                    values.nunique(), rel=0.05, abs=2
                )
                for column, quantile in audits.PROFILE_QUANTILES.items():
                    assert (values < row[column]).sum() <= (quantile + 0.005) * len(
                        values
                    ) + 1
                    assert (values <= row[column]).sum() >= (quantile - 0.005) * len(
                        values
                    ) - 1
    assert not unchecked_rows


@pytest.mark.parametrize(
    ("n_rows", "for_many_values", "for_three_values", "for_one_value"),
    [
        (800, "kolmogorov_smirnov", "chi_square", "z_test"),
        (4_000, "wasserstein", "jensen_shannon", "jensen_shannon"),
    ],
)
def test_drift_test_is_selected_by_sample_size_and_cardinality(
    spark, n_rows, for_many_values, for_three_values, for_one_value
):
    report_df = drift.run_adaptive_drift_tests(
        create_applicants_df(spark, make_shifted_samples(n_rows))
    )
    results_by_feature = {
        row.feature: (row.test_name, row.drifted) for row in report_df.collect()
    }
    assert results_by_feature[FEATURES[0]] == (for_many_values, True)
    assert results_by_feature[FEATURES[1]] == (for_three_values, True)
    assert results_by_feature[FEATURES[-1]] == (for_one_value, False)


def test_small_sample_p_values_match_reference(spark, odd_data):
    applicants_pdf = run_sql(
        monitoring_sql.EARLY_LATE_FEATURE_FRAMES, odd_data
    ).to_pandas()
    early_pdf, late_pdf = (
        period_pdf for _, period_pdf in applicants_pdf.groupby("period")
    )
    ks_results_pdf = (
        run_sql(monitoring_sql.DRIFT_KS_TEST, odd_data).to_pandas().set_index("feature")
    )
    report = monitoring.drift_tests_by_feature_kind(spark, odd_data).collect()
    assert {row.test_name for row in report} == {"chi_square", "kolmogorov_smirnov"}
    for row in report:
        if applicants_pdf[row.feature].nunique() > 5:
            expected = ks_results_pdf.p_value[row.feature]
        else:
            expected = brute_force.chi_square_p_value(
                early_pdf[row.feature], late_pdf[row.feature]
            )
        assert row.drift_score == pytest.approx(expected, abs=1e-4)
        assert row.drifted == (expected < 0.05)


def test_large_sample_distances_match_reference(spark):
    samples_pdf = make_shifted_samples(2_000)
    report_df = drift.run_adaptive_drift_tests(create_applicants_df(spark, samples_pdf))
    scores = dict(collect_sorted_rows(report_df, "feature", "drift_score"))
    for feature, distribution in zip(FEATURES, DISTRIBUTIONS):
        a, b = (
            sample.value
            for _, sample in samples_pdf[samples_pdf.form == distribution].groupby(
                "period"
            )
        )
        distance_fn = (
            brute_force.scaled_distance
            if a.nunique() > 5
            else brute_force.jensen_shannon
        )
        assert scores[feature] == pytest.approx(distance_fn(a, b)), distribution


def test_p_values_match_known_critical_values(spark):
    n = lit(20_000)
    critical_values = {1: 3.841459, 2: 5.991465, 4: 9.487729}
    p_values = [
        statistics.chi_square_p_value(lit(x), lit(dof), 5)
        for dof, x in critical_values.items()
    ]
    p_values.append(
        statistics.kolmogorov_p_value(lit(1.358099 / math.sqrt(10_000)), n, n)
    )
    assert list(spark.range(1).select(*p_values).first()) == pytest.approx(
        [0.05] * 4, abs=1e-6
    )


def test_percentage_rounds_half_up(spark):
    percentages = [
        percentage(lit(a), lit(b)) for a, b in [(201, 20_000), (1, 3), (0, 0)]
    ]
    assert list(spark.range(1).select(*percentages).first()) == [1.01, 33.33, None]
