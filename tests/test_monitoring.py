"""Tests for stored drift reports, their parameters and job logging."""

import logging

import pytest

from riskloom.operators.periods import with_period
from riskloom.plans import exploration, monitoring, serving
from tests.comparison import assert_matches_sql, collect_sorted_rows


def test_report_overwrites_only_its_own_version(
    spark, odd_data, one_sided_data, workspace, caplog
):
    monitoring.drift_report(spark, odd_data, workspace)
    with caplog.at_level(logging.INFO, "riskloom"):
        n_scored = serving.score_new_batch(spark, odd_data, workspace).count()
    monitoring.drift_report(spark, one_sided_data, workspace)

    def read_report_part(version, part):
        return monitoring.stored_report_part(
            spark, workspace, version=version, part=part
        )

    assert_matches_sql(
        read_report_part("v1", "drift"), monitoring.drift_report, one_sided_data
    )
    assert_matches_sql(
        read_report_part("latest_batch", "drift"), monitoring.drift_report, odd_data
    )
    assert_matches_sql(
        read_report_part("latest_batch", "quality"),
        monitoring.data_quality_profile,
        odd_data,
    )
    assert f"batch of {n_scored} applicants" in caplog.text


def test_report_version_rejects_path_traversal(spark, odd_data, workspace):
    with pytest.raises(ValueError, match="plain name"):
        monitoring.drift_report(spark, odd_data, workspace, version="../entities")


@pytest.mark.parametrize(
    ("n_days", "quantile", "split", "n_early"),
    [(3, 0.7, 1.4, 2), (91, 0.7, 63.0, 64), (5, 0.5, 2.0, 3)],
)
def test_split_day_is_interpolated_and_included_in_early_period(
    spark, n_days, quantile, split, n_early
):
    applicants_df = spark.range(n_days).selectExpr(
        "date_from_unix_date(id) AS application_date"
    )
    early_df = with_period(applicants_df, quantile).filter("period = 'early'")
    assert collect_sorted_rows(early_df, "split_day") == [(split,)] * n_early


def test_retrain_trigger_supports_per_feature_thresholds(spark, odd_data):
    thresholds = {"amt_credit": (0.0, 0.0), "amt_annuity": (99.0, 2.0)}
    trigger_df = monitoring.retrain_trigger(spark, odd_data, limits=thresholds)
    breached = dict(collect_sorted_rows(trigger_df, "feature", "breached"))
    assert breached["amt_credit"] and not breached["amt_annuity"]
    with pytest.raises(ValueError, match="unknown feature.*salary"):
        monitoring.retrain_trigger(spark, odd_data, limits={"salary": (0.1, 0.1)})


def test_exploration_logs_class_balance_and_monthly_counts(spark, odd_data, caplog):
    with caplog.at_level(logging.INFO, "riskloom"):
        exploration.explore_raw_tables(spark, odd_data)
    assert "target 1: " in caplog.text
    assert "month ending 2024-03-31: 0 applications" in caplog.text


def test_exploration_profiles_undeclared_columns(spark, odd_data, tmp_path):
    (tmp_path / "bureau.csv").write_text("SK_ID_CURR,CREDIT TYPE\n1,card\n2,\n")
    report_df = exploration.explore_raw_tables(spark, [str(tmp_path), odd_data])
    actual = collect_sorted_rows(
        report_df.filter("table_name = 'bureau'"), "column_name", "missing_pct"
    )
    assert actual == [("CREDIT TYPE", 50.0), ("SK_ID_CURR", 0.0)]


def test_stored_report_loads_without_source_tables(spark, odd_data, workspace):
    distances = collect_sorted_rows(
        monitoring.drift_report(spark, odd_data, workspace), "feature", "distance"
    )
    monitoring.drift_report(
        spark, odd_data, workspace, version="v2", split_quantile=0.5
    )
    report_df = monitoring.stored_report(spark, workspace)
    columns = ("feature", "period", "n_rows", "min_value", "max_value")
    profile_df = monitoring.data_quality_profile(spark, odd_data)
    assert collect_sorted_rows(report_df, *columns) == collect_sorted_rows(
        profile_df, *columns
    )
    assert collect_sorted_rows(report_df, "feature", "distance") == sorted(
        2 * distances
    )
    with pytest.raises(FileNotFoundError, match="report of version v3"):
        monitoring.stored_report(spark, workspace, version="v3")
