"""Tests for ranking metrics on array-typed score columns."""

import pytest
from pyspark.sql.functions import collect_list, struct

from riskloom.operators.ranking import compute_ranking_metrics
from riskloom.operators.skew import HOT_KEY_ROWS_CONF
from riskloom.session import checkpoint


@pytest.mark.parametrize("range_rows", [50, 100_000])
def test_array_and_scalar_inputs_produce_same_metrics(spark, configure, range_rows):
    configure({HOT_KEY_ROWS_CONF: range_rows})
    # Scorer 0 has no positives, 1 a constant score, 2 many ties and some nulls, and 3 no ties.
    scalar_df = spark.range(2_000).selectExpr(
        "id % 4 AS scorer",
        "id % 7 AS bundle",
        "if(id % 4 = 0, 0, nullif(pmod(hash(id), 4), 3)) AS target",
        "double(CASE id % 4 WHEN 1 THEN 1 WHEN 2 THEN nullif(id % 9, 0) ELSE sin(id) END) AS score",
    )
    pairs = collect_list(struct("target", "score")).alias("pairs")
    array_df = scalar_df.groupBy("scorer", "bundle").agg(pairs)
    array_df = checkpoint(array_df.select("scorer", "pairs.target", "pairs.score"))
    actual, expected = (
        sorted(compute_ranking_metrics(df, ["scorer"]).collect())
        for df in (array_df, scalar_df)
    )
    assert len(actual) == 4 and [row[:4] for row in actual] == [
        row[:4] for row in expected
    ]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], abs=1e-12
    )
