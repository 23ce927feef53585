"""Tests for the end-to-end workflow and the CLI."""

import logging
from datetime import date

import pandas as pd
import pytest

from riskloom import cli
from riskloom.plans import exploration, lifecycle, serving, workflow
from riskloom.plans.features_sql import FRESH_FEATURES
from riskloom.plans.frames_sql import PERIODS
from riskloom.schemas import CSV_SCHEMAS, FEATURES
from riskloom.sources.catalog import Catalog
from tests import brute_force
from tests.comparison import collect_sorted_rows, run_sql
from tests.made_up import HOT_APPLICANT_ID, make_edge_case_tables


def test_csv_to_scores_workflow_resumes_after_interruption(
    spark, medium_data, tmp_path, workspace, stopped_at, caplog
):
    raw_tables = {}
    for name, schema in CSV_SCHEMAS.items():
        raw_tables[name] = pd.read_parquet(
            f"{medium_data}/{name}.parquet", dtype_backend="pyarrow"
        )
        csv_pdf = raw_tables[name][schema.names].rename(columns=str.upper)
        csv_pdf.to_csv(tmp_path / f"{name}.csv", index=False)
    tables = Catalog(spark, workspace)

    with stopped_at("training_runs"):
        workflow.run_all_stages(spark, str(tmp_path), workspace, draws=1)
    assert tables.has("entities") and not tables.has("reports/v1/drift")
    with caplog.at_level(logging.INFO, "riskloom"):
        summary = workflow.run_all_stages(
            spark, str(tmp_path), workspace, draws=1
        ).first()
    assert (
        "skipping stage store" in caplog.text
        and "skipping stage train" not in caplog.text
    )

    applications_pdf = raw_tables["application_train"]
    assert summary[:4] == (
        len(applications_pdf),
        raw_tables["bureau"].sk_id_curr.nunique(),
        raw_tables["previous_application"].sk_id_curr.nunique(),
        applications_pdf.target.count(),
    )
    assert summary.n_early + summary.n_late == applications_pdf.application_date.count()
    assert summary.n_drifted > 0 and summary.val_auc >= 0.6
    assert tables.read("training_runs").count() == 1
    assert tables.read("model_trees").where("tree_no = 0 AND node_no = 1").count() == 1

    registered_df = lifecycle.register_and_stage_model(spark, workspace, workspace)
    assert collect_sorted_rows(registered_df, "model_version", "stage", "is_new") == [
        (1, "Staging", True)
    ]
    score_counts_df = (
        serving.score_batch(spark, workspace).groupBy("model_version").count()
    )
    assert collect_sorted_rows(score_counts_df) == [(1, len(applications_pdf))]


def test_drift_report_uses_newly_built_features(spark, odd_data):
    statement = f"SELECT * FROM {PERIODS} JOIN {FRESH_FEATURES} USING (sk_id_curr)"
    applicants_pdf = run_sql(statement, odd_data).to_pandas().fillna(0)
    early_pdf, late_pdf = (
        period_pdf for _, period_pdf in applicants_pdf.groupby("period")
    )
    n_drifted = sum(
        brute_force.scaled_distance(early_pdf[feature], late_pdf[feature]) >= 0.1
        for feature in FEATURES
    )
    summary_df = workflow.run_all_stages(spark, odd_data, draws=1)
    assert collect_sorted_rows(summary_df, "n_early", "n_drifted") == [
        (len(early_pdf), n_drifted)
    ]


def test_cli_runs_parameterized_sql(spark, odd_data, tmp_path):
    statement = "SELECT count(*) FROM bureau WHERE sk_id_curr = :id"
    options = [
        "--statement",
        statement,
        "--parameters",
        f'{{"id": {HOT_APPLICANT_ID}}}',
    ]
    cli.main(
        ["run_sql", "--data", odd_data, *options, "--output", f"{tmp_path}/result"]
    )
    expected_count = sum(
        row[0] == HOT_APPLICANT_ID for row in make_edge_case_tables()["bureau"]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        (expected_count,)
    ]


def test_cli_reports_missing_table_name(spark, tmp_path):
    with pytest.raises(
        SystemExit, match="bureau_features: there is no table named bureau"
    ):
        cli.main(["bureau_features", "--data", str(tmp_path)])


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW bureau",
        "INSERT INTO bureau SELECT * FROM bureau",
        "WITH old AS (SELECT * FROM bureau) INSERT OVERWRITE bureau SELECT * FROM old",
        "FROM bureau INSERT INTO bureau SELECT *",
        "SELECT 1; DROP VIEW bureau",
    ],
)
def test_run_sql_rejects_write_statements(spark, odd_data, statement):
    with pytest.raises(exploration.NotAQueryError):
        exploration.run_sql(spark, odd_data, statement=statement)


def test_parameter_binding_prevents_sql_injection(spark, odd_data):
    statement = "SELECT DISTINCT :text FROM entities ORDER BY 1;"
    payload = "' OR 1 = 1) --"
    result_df = exploration.run_sql(
        spark, odd_data, statement=statement, parameters={"text": payload}
    )
    assert collect_sorted_rows(result_df.toDF("text")) == [(payload,)]
