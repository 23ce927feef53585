"""Tests for the model lifecycle: training, registration, promotion and scoring."""

import random
from datetime import datetime, timedelta

import pytest

from riskloom.models.forest import Forest
from riskloom.models.registry import compute_serving_periods
from riskloom.models.scoring import BROADCAST_NODES_CONF_KEY, NoModelError
from riskloom.plans import lifecycle, retrieval, serving
from riskloom.sources.catalog import Catalog
from tests import brute_force
from tests.comparison import assert_matches_sql, assert_same_table, collect_sorted_rows
from tests.made_up import (
    NOW,
    create_arrow_table,
    create_df,
    make_edge_case_tables,
    write_tables,
)

SMALL_SEARCH = {"draws": 2, "folds": 2, "grid": {"n_estimators": (2, 80)}}


def get_new_events(spark, workspace, tables=None):
    """Assert that existing events are unchanged and return (version, stage) for each new one."""
    initial_events = (tables or make_edge_case_tables())["stage_events"]
    events = collect_sorted_rows(Catalog(spark, workspace).read("stage_events"))
    assert events[: len(initial_events)] == initial_events
    return [
        (version, stage) for _, version, _, stage, _ in events[len(initial_events) :]
    ]


def make_tables_with_registry(*transitions):
    events = [
        (version, version, *transition, NOW)
        for version, transition in enumerate(transitions, 1)
    ]
    return make_edge_case_tables() | {"stage_events": events}


def test_scores_for_requested_applicants_match_reference_tree_traversal(
    spark, odd_data
):
    nodes = create_arrow_table(
        "model_trees", make_edge_case_tables()["model_trees"]
    ).to_pylist()
    production_nodes = [node for node in nodes if node["run_id"] == "run-a"]
    expected = {
        row.sk_id_curr: brute_force.sigmoid(
            brute_force.tree_margin(production_nodes, row)
        )
        for row in retrieval.training_set(spark, odd_data).collect()
    }
    scores_df = serving.score_batch(
        spark, odd_data, applicants=[*expected, 1], stage="Production"
    )
    assert dict(collect_sorted_rows(scores_df, "sk_id_curr", "score")) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("nodes", "complaint"),
    [
        ([(1, "salary", 0), (2, "leaf", 0), (3, "leaf", 0)], "feature"),
        ([(1, "amt_credit", 0), (2, "leaf", 0)], "branches"),
    ],
)
def test_forest_rejects_invalid_nodes(nodes, complaint):
    with pytest.raises(ValueError, match=complaint):
        Forest.from_nodes(
            create_arrow_table("model_trees", [("run", 0, *node) for node in nodes])
        )


def test_scoring_raises_when_stage_has_no_model(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, make_tables_with_registry(("run-a", "Production"))
    )
    for job in (
        serving.score_batch,
        serving.score_new_batch,
        lifecycle.stage_swap_sets,
    ):
        with pytest.raises(NoModelError, match="Staging"):
            job(spark, data_dir)


@pytest.mark.parametrize(
    "job",
    [
        lifecycle.register_and_stage_model,
        lifecycle.promote_to_production,
        lifecycle.stage_serving_history,
        serving.replay_request_scores,
    ],
)
def test_job_matches_sql_with_empty_registry(spark, tmp_path, job):
    data_dir = write_tables(tmp_path, make_tables_with_registry())
    assert_matches_sql(job(spark, data_dir), job, data_dir)


def test_registration_is_idempotent(spark, odd_data, workspace, stopped_at):
    with stopped_at("stage_events", 2):
        lifecycle.register_and_stage_model(spark, odd_data, workspace, run_id="run-d")
    for _ in range(2):
        registry_df = lifecycle.register_and_stage_model(
            spark, odd_data, workspace, run_id="run-d"
        )
    assert get_new_events(spark, workspace) == [(4, "None"), (4, "Staging")]
    assert_matches_sql(registry_df, lifecycle.register_and_stage_model, odd_data)


def test_registration_rejects_run_without_model(spark, odd_data):
    with pytest.raises(NoModelError, match="run-3"):
        lifecycle.register_and_stage_model(spark, odd_data, run_id="run-3")


def test_manual_stage_transition(spark, odd_data, workspace):
    registry_df = lifecycle.move_model_version(
        spark, odd_data, workspace, version=2, stage="Production"
    )
    served_versions = collect_sorted_rows(
        registry_df.filter("is_served"), "stage", "model_version"
    )
    assert served_versions == [("Production", 2), ("Staging", 3)]
    with pytest.raises(NoModelError, match="no version 9"):
        lifecycle.move_model_version(
            spark, odd_data, workspace, version=9, stage="Staging"
        )
    with pytest.raises(ValueError, match="none of the stages"):
        lifecycle.move_model_version(
            spark, odd_data, workspace, version=2, stage="Live"
        )


def test_retried_promotion_appends_one_event(spark, tmp_path, workspace, stopped_at):
    tables = make_tables_with_registry(
        ("run-a", "Production"), ("run-a", "Staging"), ("run-a", "Staging")
    )
    data_dir = write_tables(tmp_path, tables)
    with stopped_at("stage_events", 2):
        lifecycle.promote_to_production(spark, data_dir, workspace)
    for _ in range(2):
        decisions_df = lifecycle.promote_to_production(spark, data_dir, workspace)
    assert get_new_events(spark, workspace, tables) == [(3, "Production")]
    assert_matches_sql(decisions_df, lifecycle.promote_to_production, data_dir)


def test_newly_staged_version_gets_separate_promotion_decision(
    spark, odd_data, workspace
):
    lifecycle.promote_to_production(spark, odd_data, workspace)
    lifecycle.register_and_stage_model(spark, odd_data, workspace, run_id="run-d")
    lifecycle.promote_to_production(spark, odd_data, workspace)
    decisions_df = Catalog(spark, workspace).read("promotion_decisions")
    assert collect_sorted_rows(
        decisions_df.filter("stage = 'Staging'"), "model_version"
    ) == [(3,), (4,)]


def test_challenger_is_promoted_only_if_it_outperforms_champion(spark, tmp_path):
    outcomes = []
    for champion, challenger in [("run-a", "run-b"), ("run-b", "run-a")]:
        tables = make_tables_with_registry(
            (champion, "Production"), (challenger, "Staging")
        )
        decisions_df = lifecycle.promote_to_production(
            spark, write_tables(tmp_path / champion, tables)
        )
        outcomes += collect_sorted_rows(
            decisions_df.filter("stage = 'Staging'"), "roc_auc", "stage_after"
        )
    assert [stage_after for _, stage_after in sorted(outcomes)] == [
        "Staging",
        "Production",
    ]


def test_rollback_restores_previous_serving_version(spark):
    days = [datetime(2025, 1, day) for day in range(1, 5)]
    transitions = [
        (1, "Production"),
        (2, "Production"),
        (2, "Production"),
        (2, "Archived"),
    ]
    events = [
        (n, version, "run", stage, days[n])
        for n, (version, stage) in enumerate(transitions)
    ]
    periods_df = compute_serving_periods(
        create_df(spark, "stage_events", events)
    ).filter("stage = 'Production'")
    assert collect_sorted_rows(periods_df.drop("stage")) == [
        (days[0], days[1], 1),
        (days[1], days[3], 2),
        (days[3], None, 1),
    ]


def test_retrained_model_meets_minimum_validation_auc(spark, medium_data):
    assert lifecycle.retrain_on_drift(spark, medium_data).first().val_auc >= 0.6


def test_retraining_is_skipped_without_drift(spark, one_sided_data, workspace):
    result_df = lifecycle.retrain_on_drift(spark, one_sided_data, workspace)
    assert collect_sorted_rows(result_df) == [(0, False, None, None, None)]
    assert not Catalog(spark, workspace).has("stage_events")


def test_promotion_after_rollback_evaluates_current_versions(
    spark, tmp_path, workspace
):
    tables = make_tables_with_registry(
        ("run-a", "Production"), ("run-a", "Staging"), ("run-a", "Staging")
    )
    data_dir = write_tables(tmp_path, tables)
    lifecycle.promote_to_production(spark, data_dir, workspace)
    for version in (1, 3):
        lifecycle.move_model_version(
            spark, data_dir, workspace, version=version, stage="Archived"
        )
    decisions_df = lifecycle.promote_to_production(spark, data_dir, workspace)
    assert collect_sorted_rows(decisions_df, "model_version", "stage_after") == [
        (2, "Production")
    ]
    assert get_new_events(spark, workspace, tables)[-1] == (2, "Production")


def test_release_is_idempotent(spark, tmp_path, workspace):
    tables = make_tables_with_registry(
        ("run-a", "Staging"), ("run-b", "Staging"), ("run-c", "Production")
    )
    data_dir = write_tables(tmp_path, tables)
    expected = [
        (1, 1, "run-a", "Staging", NOW, False, True),
        (2, 2, "run-b", "Staging", NOW, False, False),
        (3, 3, "run-c", "Production", NOW, False, True),
        (4, 2, "run-b", "Production", NOW, True, False),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                lifecycle.release_staging_model(spark, data_dir, workspace)
            )
            == expected
        )
    manual_transition_df = lifecycle.move_model_version(
        spark, data_dir, workspace, version=2, stage="Production"
    )
    assert collect_sorted_rows(manual_transition_df) == expected


def test_release_is_noop_without_staged_version(spark, tmp_path):
    data_dir = write_tables(tmp_path, make_tables_with_registry(("run-a", "Archived")))
    events_df = lifecycle.release_staging_model(spark, data_dir)
    assert collect_sorted_rows(events_df) == [
        (1, 1, "run-a", "Archived", NOW, False, False)
    ]


def test_serving_periods_match_replay_of_random_event_log(spark):
    rng = random.Random(3)
    stages = ["Staging", "Production", "Archived"]
    days = [NOW + timedelta(days=day) for day in range(150)]
    events = [
        (event_id, rng.randrange(6), "run", rng.choice(stages), day)
        for event_id, day in enumerate(sorted(rng.choices(days, k=300)))
    ]
    periods = compute_serving_periods(
        create_df(spark, "stage_events", events)
    ).collect()
    for day in days:
        stage_by_version = {
            version: stage
            for _, version, _, stage, event_time in events
            if event_time <= day
        }
        active_periods = [
            p for p in periods if p.served_from <= day < (p.served_to or datetime.max)
        ]
        expected = {
            stage: version for version, stage in sorted(stage_by_version.items())
        }
        assert sorted((p.stage, p.model_version) for p in active_periods) == sorted(
            expected.items()
        )


def test_model_sharding_does_not_change_explanations(spark, odd_data, configure):
    expected = serving.explain_scores(spark, odd_data).toArrow()
    configure({BROADCAST_NODES_CONF_KEY: 40})
    assert_same_table(serving.explain_scores(spark, odd_data).toArrow(), expected)


@pytest.mark.parametrize(
    "job", [serving.explain_scores, serving.calibrate_model_scores]
)
def test_explanations_and_calibration_are_empty_without_applicants(
    spark, empty_data, job
):
    assert job(spark, empty_data).isEmpty()


def test_calibrated_probability_is_null_without_early_labels(spark, tmp_path):
    tables = make_edge_case_tables()
    tables["application_train"] = [
        (row[0], None, *row[2:]) for row in tables["application_train"]
    ]
    calibrated_df = serving.calibrate_model_scores(
        spark, write_tables(tmp_path, tables)
    )
    assert set(collect_sorted_rows(calibrated_df, "probability")) == {(None,)}
