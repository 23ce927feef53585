"""Tests that streaming matches batch results across micro-batches, arrival orders and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from riskloom.schemas import FEATURE_GROUPS
from riskloom.sources.catalog import Catalog
from riskloom.sources.table import Table
from riskloom.streaming import features, ingestion, monitoring, serving
from tests.comparison import assert_matches_sql
from tests.made_up import HOT_APPLICANT_ID, NOW, make_edge_case_tables, write_tables

FEATURE_TABLES = [group.table for group in FEATURE_GROUPS]
SCORES_AND_OUTCOMES = ["served_scores", "application_train"]


def split_into_three_batches(streamed_tables: list[str]) -> list[dict]:
    """Randomly split `streamed_tables` into three batches; the first also has all other tables."""
    tables = make_edge_case_tables()
    shuffled = {
        name: random.Random(1).sample(tables[name], len(tables[name]))
        for name in streamed_tables
    }
    batches = [
        {name: rows[start::3] for name, rows in shuffled.items()} for start in range(3)
    ]
    return [tables | batches[0], *batches[1:]]


@pytest.mark.parametrize(
    ("job", "streamed", "table"),
    [
        (features.stream_bureau_features, ["bureau"], "live_bureau_features"),
        (features.stream_daily_bureau_snapshots, ["bureau"], "bureau_set_aside"),
        (features.stream_online_feature_view, FEATURE_TABLES, "online_features"),
        (serving.stream_score_requests, ["score_requests"], "request_scores"),
        (monitoring.stream_scores_with_outcomes, SCORES_AND_OUTCOMES, "live_confusion"),
        (monitoring.stream_scores_with_outcomes, SCORES_AND_OUTCOMES, "waiting_scores"),
    ],
)
def test_stream_recovers_from_failure_in_second_batch(
    spark, tmp_path, workspace, stopped_at, job, streamed, table
):
    first_batch, second_batch, third_batch = split_into_three_batches(streamed)
    write_tables(tmp_path, first_batch, "1")
    data_dir = write_tables(tmp_path, second_batch, "2")
    with stopped_at(table, 2):
        job(spark, data_dir, workspace, files_per_batch=1)
    write_tables(tmp_path, third_batch, "3")
    assert_matches_sql(
        job(spark, data_dir, workspace, files_per_batch=1), job, data_dir
    )


@pytest.mark.parametrize(
    "job",
    [
        features.stream_bureau_features,
        features.stream_daily_bureau_snapshots,
        ingestion.stream_ingest_files,
        serving.stream_score_requests,
        monitoring.stream_scores_with_outcomes,
    ],
)
def test_replaying_uncommitted_batch_is_idempotent(spark, odd_data, tmp_path, job):
    job(spark, odd_data, str(tmp_path))
    commit_files = list(tmp_path.glob("_checkpoints/*/commits/*"))
    assert commit_files
    for file in commit_files:
        file.unlink()
    assert_matches_sql(job(spark, odd_data, str(tmp_path)), job, odd_data)


def test_drift_monitor_preserves_bins_across_restarts(
    spark, tmp_path, odd_data, stopped_at
):
    job = monitoring.stream_drift_monitor
    workspace = str(tmp_path / "workspace")
    applications = make_edge_case_tables()["application_train"]
    delayed_rows = [row for row in applications if row[-1] and row[-1].year > 2023][::2]
    on_time_rows = [row for row in applications if row not in delayed_rows]
    data_dir = write_tables(tmp_path, {"application_train": on_time_rows}, "1")
    job(spark, data_dir, workspace)
    backdated_row = (1, 0, 3, 3, 3, 3, NOW.date().replace(year=2023))
    write_tables(tmp_path, {"application_train": [*delayed_rows, backdated_row]}, "2")
    with stopped_at("drift_monitor"):
        job(spark, data_dir, workspace)
    assert_matches_sql(job(spark, data_dir, workspace), job, odd_data)


def test_every_record_is_aggregated_or_quarantined(spark, odd_data, workspace):
    snapshots_pdf = features.stream_daily_bureau_snapshots(
        spark, odd_data, workspace
    ).toPandas()
    quarantined_pdf = Catalog(spark, workspace).read("bureau_set_aside").toPandas()
    assert set(quarantined_pdf.reason) == {"no_applicant", "no_reporting_time", "late"}
    assert snapshots_pdf.n_records.sum() + len(quarantined_pdf) == len(
        make_edge_case_tables()["bureau"]
    )


def test_empty_input_directory_ingests_no_rows(spark, tmp_path):
    assert ingestion.stream_ingest_files(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("job", "table", "record"),
    [
        (
            features.stream_daily_bureau_snapshots,
            "bureau",
            (HOT_APPLICANT_ID, "Active", 1, 1, 1, NOW, NOW),
        ),
        (
            monitoring.stream_scores_with_outcomes,
            "served_scores",
            (900_001, "tied", NOW, 0.9),
        ),
        (monitoring.stream_scores_with_outcomes, "application_train", (900_001, 1)),
        (
            serving.stream_score_requests,
            "score_requests",
            (999, HOT_APPLICANT_ID, NOW, "Staging"),
        ),
    ],
)
def test_incremental_update_does_not_rewrite_history(
    spark, tmp_path, workspace, job, table, record
):
    def list_output_files() -> set[Path]:
        files = Path(workspace).rglob("*.parquet")
        return {file for file in files if "live_confusion" not in file.parts}

    data_dir = write_tables(tmp_path, make_edge_case_tables())
    job(spark, data_dir, workspace)
    initial_files = list_output_files()
    write_tables(tmp_path, {table: [record]}, "1")
    assert_matches_sql(job(spark, data_dir, workspace), job, data_dir)
    assert (
        1
        <= sum(
            pq.read_metadata(file).num_rows
            for file in list_output_files() - initial_files
        )
        <= 5
    )
