"""Tests for feature correlations with both broadcast and shuffle-based rank lookups."""

import math
import re
from itertools import combinations

import pandas as pd
import pytest

from riskloom.operators import correlation, skew
from riskloom.operators.distribution import unpivot_features

FEATURES = ["amount", "n_loans", "debt", "constant"]
COLUMNS = "sk_id_curr bigint, period string, " + ", ".join(
    f"{name} double" for name in FEATURES
)

# Synthetic applicant data.
ROWS = [
    (
        n,
        "late" if n % 3 else "early",
        math.sin(n),
        float(n % 2),
        max(0.0, n - 500.0),
        0.1,
    )
    for n in range(600)
]
EDGE_CASE_ROWS = [
    ROWS[1],
    (2, "late", 7.0, -0.0, -3.0, 0.1),
    (2, "early", -7.0, 1.0, 2.0, 0.1),
    (None, "late", 0.5, 1.0, -0.0, 0.1),
    (None, "late", 0.25, 0.0, 8.0, 0.1),
    (700, "late", None, 1.0, 0.0, None),
    (701, "late", None, None, None, None),
    (702, None, 1.0, 1.0, 1.0, 1.0),
]


def expected_correlations(rows: list[tuple]) -> dict[tuple, tuple]:
    """Compute correlations in pandas: rank and center all rows, then take the maximum per ID."""
    expected = {}
    pdf = pd.DataFrame(rows, columns=["sk_id_curr", "period", *FEATURES])
    for period, period_pdf in pdf.groupby("period"):
        centered_pdfs = [
            (values - values.mean())
            .groupby(period_pdf.sk_id_curr, dropna=False)
            .max()
            .dropna(how="all")
            for values in (period_pdf[FEATURES], period_pdf[FEATURES].rank())
        ]
        for a, b in combinations(FEATURES, 2):
            coefficients = [
                None if b == "constant" else cosine_similarity(centered[a], centered[b])
                for centered in centered_pdfs
            ]
            expected[period, a, b] = pytest.approx(
                (len(centered_pdfs[0]), *coefficients), abs=1e-12
            )
    return expected


def cosine_similarity(a: pd.Series, b: pd.Series) -> float:
    return (a * b).sum() / math.sqrt((a * a).sum() * (b * b).sum())


@pytest.mark.parametrize("limit", [0, 100, skew.DEFAULT_BROADCAST_ROWS])
def test_edge_case_correlations_are_independent_of_broadcast_limit(
    spark, configure, limit
):
    configure(
        {skew.BROADCAST_ROWS_CONF: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    applicants_df = spark.createDataFrame(ROWS + EDGE_CASE_ROWS, COLUMNS)
    actual = correlation.compute_correlations(
        applicants_df, "period", FEATURES
    ).collect()
    assert {row[:3]: row[3:] for row in actual} == expected_correlations(
        ROWS + EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_correlations(spark):
    empty_df = spark.createDataFrame([], COLUMNS)
    assert not correlation.compute_correlations(empty_df, "period", FEATURES).collect()


def test_only_rare_values_are_shuffled_and_only_for_ranks(
    spark, configure, monkeypatch, capsys
):
    configure(
        {skew.BROADCAST_ROWS_CONF: 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    shuffled_counts = {}

    def lookup_spy(df, *args, **kwargs):
        shuffled_counts.update(df.groupBy("feature").count().collect())
        return skew.lookup(df, *args, **kwargs)

    monkeypatch.setattr(correlation, "lookup", lookup_spy)
    centered_df = correlation._center_features(
        spark.createDataFrame(ROWS, COLUMNS), "period", FEATURES
    )
    # Expect every amount except each period's minimum, plus every positive debt.
    assert shuffled_counts == {
        FEATURES.index("amount"): 598,
        FEATURES.index("debt"): 99,
    }
    centered_df.explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    # One shuffle for the full applicant rows, one per join side, and one to join the ranks back.
    assert len(shuffles) == 4
    assert not re.search("pearson|hash", "".join(shuffles))


@pytest.mark.parametrize("n_rows", [1_000, 50_000])
def test_common_value_count_stays_bounded_as_input_grows(spark, configure, n_rows):
    configure({skew.BROADCAST_ROWS_CONF: 100})
    df = spark.range(n_rows).selectExpr(
        "'only' AS period", "id % 20 AS x", "id div 10 AS y"
    )
    values_df = unpivot_features(df, ["x", "y"])
    common_df, rare_df = correlation._split_by_frequency(
        values_df, "period", 2 * n_rows
    )
    assert (common_df.count(), rare_df.count()) == (20 + 1, n_rows // 10 - 1)
