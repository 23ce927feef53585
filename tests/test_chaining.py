"""Check that downstream batch and streaming jobs can read the output of upstream jobs."""

from datetime import datetime

import pytest
from riskloom.models.scoring import NoModelError
from riskloom.plans import features, retrieval, store, workflow
from riskloom.schemas import FEATURES, RAW_TABLES
from riskloom.sources.catalog import Catalog
from riskloom.streaming import features as live_features
from riskloom.streaming.ingestion import stream_ingest_files
from riskloom.streaming.monitoring import stream_drift_monitor
from tests import brute_force
from tests.comparison import assert_matches_sql, assert_same_table, collect_sorted_rows
from tests.made_up import (
    APPLICANT_IDS,
    NOW,
    create_arrow_table,
    make_edge_case_tables,
    write_tables,
)


def test_streaming_ingestion_preserves_existing_timestamps(spark, odd_data, workspace):
    workflow.store_raw_tables(spark, odd_data, workspace)
    stream_ingest_files(spark, odd_data, workspace)
    source_df = Catalog(spark, odd_data).read("bureau")
    stored_df = Catalog(spark, workspace).read_all_columns("bureau")
    assert collect_sorted_rows(
        stored_df.filter("file_name IS NULL"), *source_df.columns
    ) == collect_sorted_rows(source_df)
    backfilled_df = store.backfill_bureau_snapshots(spark, workspace, workspace)
    assert collect_sorted_rows(
        backfilled_df.filter("sk_id_curr = 1"), "num_prior_loans"
    ) == [(3,)]
    unchanged_df = backfilled_df.filter("sk_id_curr != 1")
    assert_matches_sql(unchanged_df, store.backfill_bureau_snapshots, odd_data)


def test_stream_processes_appends_and_resets_after_overwrite(
    spark, odd_data, workspace
):
    job = live_features.stream_bureau_features
    workflow.store_raw_tables(spark, odd_data, workspace)
    assert_matches_sql(job(spark, workspace, workspace), job, odd_data)
    stream_ingest_files(spark, odd_data, workspace)
    updated_df = job(spark, workspace, workspace)
    assert collect_sorted_rows(
        updated_df.filter("sk_id_curr = 1"), "num_prior_loans"
    ) == [(3,)]
    assert_matches_sql(updated_df.filter("sk_id_curr != 1"), job, odd_data)
    workflow.store_raw_tables(spark, odd_data, workspace)
    assert_matches_sql(job(spark, workspace, workspace), job, odd_data)


@pytest.mark.parametrize(
    "job", [live_features.stream_daily_bureau_snapshots, stream_drift_monitor]
)
def test_overwritten_rows_are_not_double_counted(spark, odd_data, workspace, job):
    for _ in range(2):
        workflow.store_raw_tables(spark, odd_data, workspace)
        assert_matches_sql(job(spark, workspace, workspace), job, odd_data)


def test_as_of_read_prunes_later_month_partitions(spark, odd_data, workspace):
    store.backfill_bureau_snapshots(spark, odd_data, workspace)
    data_dirs = [workspace, odd_data]
    as_of = datetime(2023, 8, 1)
    table = "features_bureau_history"
    features_df = retrieval.features_as_of(spark, data_dirs, as_of=as_of, table=table)
    for df in (features_df, retrieval.training_set(spark, data_dirs, as_of=as_of)):
        months = {
            path.split("part=")[1][:7] for path in df.inputFiles() if "part=" in path
        }
        assert max(months) == "2023-08"
    eligible_df = (
        Catalog(spark, workspace)
        .read(table)
        .filter("feature_timestamp <= '2023-08-01'")
    )
    assert features_df.count() == eligible_df.select("sk_id_curr").distinct().count()


def test_input_files_are_processed_exactly_once_after_interruption(
    spark, odd_data, workspace, stopped_at
):
    with stopped_at("bureau", 2):
        workflow.deliveries_to_scores(spark, odd_data, workspace)
    first_result = workflow.deliveries_to_scores(spark, odd_data, workspace).toArrow()
    catalog = Catalog(spark, workspace)
    source_tables = make_edge_case_tables()
    raw_rows = [
        collect_sorted_rows(catalog.read_all_columns(name)) for name in RAW_TABLES
    ]
    assert_same_table(
        workflow.deliveries_to_scores(spark, odd_data, workspace).toArrow(),
        first_result,
    )
    assert [
        collect_sorted_rows(catalog.read_all_columns(name)) for name in RAW_TABLES
    ] == raw_rows
    assert [
        len(rows) - len(source_tables[name]) for name, rows in zip(RAW_TABLES, raw_rows)
    ] == [22, 3, 1]
    assert collect_sorted_rows(
        catalog.read("online_features").dropna(), "application_ts"
    )[0] == (NOW,)

    rows_by_id = {row["sk_id_curr"]: row for row in first_result.to_pylist()}
    new_ids = {500, 501, *range(600, 620)}
    assert sorted(first_result["sk_id_curr"].to_pylist()) == sorted(
        [*APPLICANT_IDS, *new_ids]
    )
    assert {
        applicant_id for applicant_id, row in rows_by_id.items() if row["delivered"]
    } == {100_001, *new_ids}
    assert (rows_by_id[500]["target"], rows_by_id[500]["application_date"]) == (1, None)
    assert (
        rows_by_id[100_001]["amt_annuity"],
        rows_by_id[100_001]["credit_income_ratio"],
    ) == (None, 2.000005)
    nodes = [node for node in source_tables["model_trees"] if node[0] == "run-c"]
    for row in rows_by_id.values():
        inputs = {name: row[name] or 0 for name in FEATURES}
        margin = brute_force.tree_margin(
            create_arrow_table("model_trees", nodes).to_pylist(), inputs
        )
        assert row["score"] == pytest.approx(brute_force.sigmoid(margin))
        assert row["model_version"] == 3


def test_missing_model_fails_before_loading_data(spark, tmp_path, workspace):
    data_dir = write_tables(tmp_path, make_edge_case_tables() | {"stage_events": []})
    with pytest.raises(NoModelError, match="Staging"):
        workflow.load_and_score(spark, data_dir, workspace)
    assert not Catalog(spark, workspace).has("bureau")
