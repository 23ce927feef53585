"""Tests that retrieval returns the latest snapshot at or before the as-of time, nulls included."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, expr

from riskloom.operators.as_of import (
    build_feature_set,
    get_latest_snapshots,
    with_point_in_time_features,
    with_features_until,
)
from riskloom.operators.history import compute_validity_periods
from riskloom.plans import audits, frames, retrieval
from riskloom.schemas import APPLICATION, BUREAU, FEATURES, FEATURE_GROUPS
from riskloom.sources.literals import create_applicant_id_df
from tests.comparison import collect_sorted_rows
from tests.made_up import APPLICANT_IDS, MICROSECOND, create_df

JANUARY, MARCH, JUNE, DECEMBER = (datetime(2023, month, 1) for month in (1, 3, 6, 12))


@pytest.fixture
def histories(spark):
    """Applicant 1's income becomes null in June; applicant 3 has only a bureau snapshot."""
    rows_by_group = {
        APPLICATION: [(1, JANUARY, 40.0), (1, JUNE, None), (2, MARCH, 60.0)],
        BUREAU: [(1, MARCH, 4), (3, MARCH, 5)],
    }
    return {
        group: create_df(spark, group.table, rows_by_group.get(group, []))
        for group in FEATURE_GROUPS
    }


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        (JANUARY - MICROSECOND, []),
        (JANUARY, [(1, JANUARY, 40.0)]),
        (JUNE - MICROSECOND, [(1, JANUARY, 40.0), (2, MARCH, 60.0)]),
        (JUNE, [(1, JUNE, None), (2, MARCH, 60.0)]),
        (DECEMBER, [(1, JUNE, None), (2, MARCH, 60.0)]),
    ],
)
def test_returns_latest_snapshots_as_of_timestamp(histories, as_of, expected):
    latest_df = get_latest_snapshots(histories[APPLICATION], as_of)
    assert (
        collect_sorted_rows(
            latest_df, "sk_id_curr", "feature_timestamp", "amt_income_total"
        )
        == expected
    )


@pytest.mark.parametrize(("listed", "found"), [([], []), ([2, 2, 9, None], [(2,)])])
def test_retrieval_filters_by_applicant_ids(spark, histories, listed, found):
    for applicants in (listed, create_applicant_id_df(spark, listed)):
        latest_df = get_latest_snapshots(histories[APPLICATION], DECEMBER, applicants)
        assert collect_sorted_rows(latest_df, "sk_id_curr") == found
        assert (
            collect_sorted_rows(
                build_feature_set(histories, DECEMBER, applicants), "sk_id_curr"
            )
            == found
        )


def test_feature_set_requires_only_application_snapshot(histories):
    features_df = build_feature_set(histories, DECEMBER, [1, 2, 3])
    assert features_df.columns == ["sk_id_curr", "feature_timestamp", *FEATURES]
    assert collect_sorted_rows(
        features_df, "sk_id_curr", "num_prior_loans", "num_approved"
    ) == [
        (1, 4, None),
        (2, None, None),
    ]


def test_point_in_time_join_uses_per_row_timestamps(spark, histories):
    requests = [
        (1, MARCH - MICROSECOND),
        (1, MARCH),
        (1, JUNE),
        (2, JANUARY),
        (1, None),
        (None, JUNE),
    ]
    requests_df = create_df(
        spark, "score_requests", [(n, *request) for n, request in enumerate(requests)]
    )
    features_df = with_point_in_time_features(requests_df, col("as_of"), histories)
    assert collect_sorted_rows(
        features_df, "request_id", "application_ts", "amt_income_total", "bureau_ts"
    ) == [
        (0, JANUARY, 40.0, None),
        (1, JANUARY, 40.0, MARCH),
        (2, JUNE, None, MARCH),
        (3, None, None, None),
        (4, None, None, None),
        (5, None, None, None),
    ]


def test_training_set_raises_on_future_snapshot_leakage(spark, odd_data, monkeypatch):
    def with_leaked_features(applicants, cutoff, histories):
        return with_features_until(
            applicants, cutoff + expr("INTERVAL 1 YEAR"), histories
        )

    monkeypatch.setattr(frames, "with_features_until", with_leaked_features)
    with pytest.raises(Exception, match="snapshot from after their application"):
        retrieval.training_set_at_application_date(spark, odd_data).count()


def test_every_applicant_is_either_served_or_reported_missing(spark, odd_data):
    served_df = retrieval.feature_set_for_entities(
        spark, odd_data, applicants=APPLICANT_IDS
    )
    missing_ids = collect_sorted_rows(
        audits.entities_missing_features(spark, odd_data), "sk_id_curr"
    )
    assert missing_ids
    assert sorted(collect_sorted_rows(served_df, "sk_id_curr") + missing_ids) == sorted(
        zip(APPLICANT_IDS)
    )


def test_consecutive_identical_snapshots_are_merged_across_chunks(spark, as_if_large):
    days = [JANUARY + timedelta(days=n) for n in range(100)]
    incomes = [1.0] * 5 + [None] * 90 + [1.0] * 5
    history_df = create_df(
        spark, APPLICATION.table, [(1, *snapshot) for snapshot in zip(days, incomes)]
    )
    assert collect_sorted_rows(
        compute_validity_periods(history_df), "valid_from", "valid_to", "n_snapshots"
    ) == [
        (days[0], days[5], 5),
        (days[5], days[95], 90),
        (days[95], None, 5),
    ]
