"""Scalability tests for predicate pushdown, shuffle counts and data skew handling."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from riskloom.operators import correlation, skew
from riskloom.operators.as_of import find_skewed_applicants, with_point_in_time_features
from riskloom.operators.distribution import value_distribution
from riskloom.plans import features, retrieval, serving
from riskloom.schemas import APPLICATION
from tests.comparison import collect_sorted_rows
from tests.made_up import create_df

N_ROWS = 6_000


@pytest.fixture
def plan_of(capsys, configure):
    """Disable automatic broadcast joins and return a function that captures the physical plan."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def many_tasks(as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": 32, skew.HOT_KEY_ROWS_CONF: 500})


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END"
    return spark.range(0, N_ROWS, numPartitions=16).selectExpr(
        "id", f"{key_expr} AS sk_id_curr"
    )


def largest_task_share(df) -> float:
    """Materialize all columns of `df` and return the fraction of rows in its largest partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\) Exchange", plan))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data, plan_of):
    lookup_plan = plan_of(retrieval.applicant_snapshot_lookup(spark, small_data))
    assert "EqualTo(sk_id_curr,100002)" in lookup_plan
    as_of_plan = plan_of(retrieval.features_as_of(spark, small_data))
    assert "LessThanOrEqual(feature_timestamp" in as_of_plan
    assert "received_at" not in plan_of(features.bureau_features(spark, small_data))


def test_small_applicant_filter_is_applied_before_shuffle(spark, small_data, plan_of):
    id_list_plan = plan_of(
        serving.score_batch(spark, small_data, applicants=[100002, 100003])
    )
    assert id_list_plan.count("In(sk_id_curr, [100002,100003])") == 3
    semi_join_plan = plan_of(retrieval.feature_set_for_entities(spark, small_data))
    assert semi_join_plan.count("BroadcastHashJoin LeftSemi") == 3


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (features.application_features, 0),
        (features.bureau_features, 1),
        (retrieval.features_as_of, 1),
        (retrieval.features_per_request, 2),
        (retrieval.training_set, 4),
        (serving.score_batch, 4),
        # The three cutoff shuffles are identical, so Spark reuses a single exchange at runtime.
        (retrieval.training_set_at_application_date, 7),
    ],
)
def test_job_has_expected_shuffle_count(spark, small_data, plan_of, job, expected):
    plan = plan_of(job(spark, small_data))
    assert count_shuffles(plan) == expected
    assert not re.search(
        "SortAggregate|SinglePartition|NestedLoop|Cartesian|BatchEval", plan
    )


def test_lookup_distributes_hot_keys_and_preserves_rows(spark, many_tasks, skewed):
    lookup_df = spark.range(N_ROWS // 2).selectExpr("id AS sk_id_curr", "-id AS found")
    joined_df = skew.lookup(skewed, lookup_df, ["sk_id_curr"], "left")
    assert largest_task_share(joined_df) < 0.15
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "sk_id_curr", "left")
    )


def test_uniformly_frequent_keys_are_not_treated_as_hot(spark, configure):
    configure({skew.HOT_KEY_ROWS_CONF: 20})
    assert (
        skew.build_hot_key_condition(
            spark.range(N_ROWS).selectExpr("id % 100 AS key"), ["key"]
        )
        is None
    )


def test_requests_with_same_applicant_and_timestamp_span_partitions(
    spark, many_tasks, skewed
):
    as_of = datetime(2025, 1, 1)
    histories = {APPLICATION: create_df(spark, APPLICATION.table, [(0, as_of, 5.0)])}
    features_df = with_point_in_time_features(
        skewed, expr(f"TIMESTAMP_NTZ '{as_of}'"), histories
    )
    assert largest_task_share(features_df) < 0.15
    assert features_df.where("amt_income_total = 5").count() == N_ROWS // 3


def test_single_group_is_ranked_across_partitions(many_tasks, skewed):
    values_df = skewed.selectExpr("'only' AS scorer", "double(id) AS value")
    assert largest_task_share(value_distribution(values_df, ["scorer"])) < 0.15


@pytest.mark.parametrize("partitions", [2, 64])
def test_lookup_respects_min_tasks(spark, configure, skewed, partitions):
    configure({"spark.sql.shuffle.partitions": partitions, skew.HOT_KEY_ROWS_CONF: 500})
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = skewed.selectExpr("id", "-double(sk_id_curr) AS key")
    lookup_df = spark.range(N_ROWS // 2).selectExpr("double(-id) AS key", "id AS found")
    joined_df = skew.lookup(df, lookup_df, ["key"], "left", min_tasks=32)
    assert largest_task_share(joined_df) < 0.15
    assert collect_sorted_rows(joined_df, "id", "found") == collect_sorted_rows(
        df.join(lookup_df, "key", "left"), "id", "found"
    )


def test_correlation_parallelism_scales_with_value_count(spark, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr(correlation, "VALUES_PER_TASK", 500)
    columns = [
        "id AS sk_id_curr",
        "'only' AS period",
        "sin(id) AS x",
        "double(id % 2) AS y",
    ]
    centered_df = correlation._center_features(
        spark.range(N_ROWS).selectExpr(*columns), "period", ["x", "y"]
    )
    assert largest_task_share(centered_df) < 0.06


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_table_is_broadcast_only_within_row_limit(
    spark, plan_of, configure, skewed, limit, is_broadcast
):
    configure({skew.BROADCAST_ROWS_CONF: limit})
    joined_df = skew.lookup_small_table(
        skewed, spark.range(10).toDF("sk_id_curr"), ["sk_id_curr"]
    )
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast
    prefiltered_df = skewed.transform(skew.build_join_prefilter(spark.range(10), "id"))
    assert ("BroadcastHashJoin" in plan_of(prefiltered_df)) == is_broadcast


@pytest.mark.parametrize(("limit", "most_passes"), [(N_ROWS, 1), (500, 2)])
def test_requests_are_not_recomputed_for_skew_detection(
    spark, many_tasks, configure, skewed, limit, most_passes
):
    configure({skew.HOT_KEY_ROWS_CONF: limit})
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    histories = {
        APPLICATION: create_df(
            spark, APPLICATION.table, [(0, datetime(2025, 1, 1), 5.0)]
        )
    }
    skewed_applicants = find_skewed_applicants([skewed, *histories.values()])
    requests_df = skewed.mapInArrow(count_rows, skewed.schema)
    as_of = expr("TIMESTAMP_NTZ '2025-06-01'")
    assert (
        len(
            with_point_in_time_features(
                requests_df.distinct(), as_of, histories, skewed_applicants
            ).toArrow()
        )
        == N_ROWS
    )
    assert rows_read.value <= most_passes * N_ROWS
