"""Tests for the feature definitions, using inputs small enough to verify by hand."""

from datetime import date, datetime

import pytest

from riskloom.defaults import AS_OF
from riskloom.operators.features import (
    BUREAU_FEATURES,
    PREVIOUS_FEATURES,
    build_application_snapshots,
)
from riskloom.plans import features
from riskloom.schemas import APPLICATION, BUREAU, PREVIOUS, MissingColumnError
from tests.comparison import collect_sorted_rows
from tests.made_up import MICROSECOND, create_df, write_tables


@pytest.mark.parametrize(
    ("given", "ratios"),
    [
        pytest.param((100_000.0, 200_000.0, 10_000.0, -500), (2.0, 0.1), id="plain"),
        pytest.param((0.0, 9_000.0, 300.0, -40), (None, None), id="no income"),
        pytest.param((None, 9_000.0, 300.0, 99_999), (None, None), id="unknown income"),
        pytest.param(
            (4_000.0, 1_000.0, None, None), (0.25, None), id="unknown annuity"
        ),
    ],
)
def test_application_snapshots_contain_raw_values_and_income_ratios(
    spark, given, ratios
):
    snapshots_df = build_application_snapshots(
        create_df(spark, "application_train", [(1, 0, *given)]), AS_OF
    )
    assert collect_sorted_rows(snapshots_df) == [(1, AS_OF, *given, *ratios)]


@pytest.mark.parametrize(
    ("records", "expected"),
    [
        pytest.param(
            [("Active", 0, 100, 50), ("Active", 0, 100, 50), ("Closed", 9, 200, 0)],
            (3, 2, 3.0, 0.25),
            id="repeats count",
        ),
        pytest.param(
            [("Active", 0, 0, 7), ("Closed", 4, 0, 9)],
            (2, 1, 2.0, None),
            id="no credit",
        ),
        pytest.param(
            [("Closed", None, 800, None)], (1, 0, None, 0.0), id="nothing reported"
        ),
        pytest.param(
            [("active", 2), ("Active ",), (None, 4)], (3, 0, 3.0, None), id="odd status"
        ),
    ],
)
def test_bureau_features(spark, records, expected):
    bureau_df = create_df(
        spark, "bureau", [(1, *record) for record in records] + [(None, "Active")]
    )
    assert collect_sorted_rows(BUREAU_FEATURES.compute(bureau_df, AS_OF)) == [
        (1, AS_OF, *expected)
    ]


@pytest.mark.parametrize(
    ("records", "expected"),
    [
        pytest.param(
            [("Approved", 10), ("Approved", 30), ("Refused", None), ("Cancelled", 20)],
            (4, 2, 1, 0.5, 20.0),
            id="mixed",
        ),
        pytest.param(
            [("Refused",), ("Refused",)], (2, 0, 2, 0.0, None), id="all refused"
        ),
    ],
)
def test_previous_loan_features(spark, records, expected):
    previous_df = create_df(
        spark, "previous_application", [(1, *record) for record in records]
    )
    assert collect_sorted_rows(PREVIOUS_FEATURES.compute(previous_df, AS_OF)) == [
        (1, AS_OF, *expected)
    ]


@pytest.mark.parametrize(
    ("job", "group", "column"),
    [
        (features.application_features, APPLICATION, "amt_annuity"),
        (features.bureau_features, BUREAU, "credit_active"),
        (features.previous_loan_features, PREVIOUS, "sk_id_curr"),
    ],
)
def test_missing_column_raises_error_with_column_name(
    spark, tmp_path, job, group, column
):
    incomplete_df = create_df(spark, group.source, [(1,)]).drop(column)
    incomplete_df.write.parquet(f"{tmp_path}/{group.source}.parquet")
    with pytest.raises(MissingColumnError, match=f"{group.source} lacks .* {column}"):
        job(spark, str(tmp_path))


def test_monthly_snapshot_includes_only_earlier_records(spark):
    february = datetime(2024, 2, 1)
    june = datetime(2024, 6, 1)
    arrival_times = [february - MICROSECOND, february, datetime(2024, 5, 9)]
    bureau_df = create_df(
        spark, "bureau", [(1, "Active", 0, 1, 1, None, ts) for ts in arrival_times]
    )
    assert collect_sorted_rows(
        BUREAU_FEATURES.monthly(bureau_df), "feature_timestamp", "num_prior_loans"
    ) == [
        (february, 1),
        (datetime(2024, 3, 1), 2),
        (june, 3),
    ]


def test_point_in_time_features_exclude_records_arriving_after_application(
    spark, tmp_path
):
    applied_at = datetime(2024, 2, 1)
    reported_at = datetime(2021, 1, 1)
    arrival_times = [applied_at, applied_at + MICROSECOND]
    tables = {
        "application_train": [(1, 0, None, None, None, None, date(2024, 2, 1)), (2, 0)],
        "bureau": [(1, "Active", 0, 1, 1, reported_at, ts) for ts in arrival_times],
        "previous_application": [(1, "Approved", 1, 1, None)],
    }
    features_df = features.features_known_at_application(
        spark, write_tables(tmp_path, tables)
    )
    columns = ("sk_id_curr", "num_prior_loans", "num_previous_applications")
    assert collect_sorted_rows(features_df, *columns) == [(1, 1, None)]


def test_rule_based_score_weights_leverage_arrears_and_approvals(spark, tmp_path):
    tables = {
        "application_train": [(n, 0, 10, 10 * n, n) for n in (1, 2, 3)],
        "bureau": [(2, "Closed", 10), (3, "Active", 20), (3, "Active", 20)],
        "previous_application": [(1, "Approved")],
    }
    scores_df = features.rule_based_risk_score(spark, write_tables(tmp_path, tables))
    risk_scores = [
        score for _, score in collect_sorted_rows(scores_df, "sk_id_curr", "risk_score")
    ]
    assert risk_scores == pytest.approx(
        [-0.55 - 0.35 - 1.1, -1.1 / 2, 0.55 + 0.35 - 1.1 / 2]
    )
