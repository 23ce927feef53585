"""DuckDB SQL reference queries for the training run and model registry jobs."""

from riskloom.plans.frames_sql import (
    LATEST_RUN_WITH_MODEL,
    PERIOD_FEATURES,
    SERVING_VERSIONS,
    roc_auc,
    tree_scores_sql,
)
from riskloom.schemas import TREE_PARAMS_SCHEMA

LATEST_RUN_VS_BASELINE = """
SELECT experiment, run_id, run_status, start_time, coalesce(metrics.val_auc, 0) AS val_auc,
    coalesce(metrics.val_auc_pr, 0) AS val_auc_pr,
    coalesce(metrics.baseline_auc, 0) AS baseline_auc, val_auc - baseline_auc AS auc_gain
FROM training_runs
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id) = 1
"""

COMPARE_RUNS_BY_SETTING = " UNION ALL ".join(f"""
    SELECT '{name}' AS setting, params.{name}::DOUBLE AS setting_value, count(*) AS n_runs,
        avg(metrics.val_auc) AS mean_val_auc, max(metrics.val_auc) AS best_val_auc,
        first(run_id ORDER BY metrics.val_auc DESC, start_time DESC, run_id) AS best_run_id
    FROM training_runs
    WHERE experiment = 'credit-risk' AND run_status = 'FINISHED'
        AND metrics.val_auc IS NOT NULL AND params.{name} IS NOT NULL
    GROUP BY setting_value""" for name in TREE_PARAMS_SCHEMA.names)

STAGE_SERVING_HISTORY = """
WITH moments AS (SELECT DISTINCT changed_at AS served_from FROM stage_events),
states AS (
    SELECT served_from, model_version, arg_max(stage, event_id) AS stage
    FROM moments JOIN stage_events ON changed_at <= served_from GROUP BY ALL),
servers AS (
    SELECT stage, served_from, max(model_version) AS model_version
    FROM (SELECT served_from, unnest(['Staging', 'Production']) AS stage FROM moments)
    LEFT JOIN states USING (served_from, stage) GROUP BY ALL),
changes AS (
    SELECT * FROM servers QUALIFY model_version
        IS DISTINCT FROM lag(model_version) OVER (PARTITION BY stage ORDER BY served_from))
SELECT stage, served_from,
    lead(served_from) OVER (PARTITION BY stage ORDER BY served_from) AS served_to, model_version
FROM changes QUALIFY model_version IS NOT NULL
"""

REGISTER_AND_STAGE_MODEL = f"""
WITH candidate AS {LATEST_RUN_WITH_MODEL},
versions AS (
    SELECT model_version, arg_max(run_id, event_id) AS run_id, arg_max(stage, event_id) AS stage,
        false AS is_new
    FROM stage_events GROUP BY model_version
    UNION ALL
    SELECT (SELECT coalesce(max(model_version), 0) + 1 FROM stage_events), run_id, 'Staging', true
    FROM candidate ANTI JOIN stage_events USING (run_id))
SELECT model_version, run_id, stage, metrics.val_auc AS val_auc,
    stage IN ('Staging', 'Production')
        AND model_version = max(model_version) OVER (PARTITION BY stage) AS is_served,
    is_new
FROM versions LEFT JOIN training_runs USING (run_id)
"""

PROMOTE_TO_PRODUCTION = f"""
WITH contenders AS (
    SELECT *, stage || sk_id_curr AS entry
    FROM {PERIOD_FEATURES} JOIN {SERVING_VERSIONS} ON period = 'late' AND target IN (0, 1)),
scores AS (SELECT * FROM contenders JOIN {tree_scores_sql("contenders", "entry")} USING (entry))
SELECT stage, model_version, coalesce(n_positive + n_negative, 0) AS n_applicants, roc_auc,
    if(roc_auc = max(roc_auc) OVER (), 'Production', stage) AS stage_after
FROM {SERVING_VERSIONS} LEFT JOIN {roc_auc("scores", "stage", "score")} USING (stage)
"""

STAGE_SWAP_SETS = f"""
WITH contenders AS (
    SELECT *, stage || sk_id_curr AS entry
    FROM {PERIOD_FEATURES} JOIN {SERVING_VERSIONS} ON period = 'late'),
flags AS (
    SELECT sk_id_curr, target,
        bool_or(stage = 'Production' AND margin > 0) AS production_flags,
        bool_or(stage = 'Staging' AND margin > 0) AS staging_flags
    FROM contenders JOIN {tree_scores_sql("contenders", "entry")} USING (entry) GROUP BY ALL)
SELECT production_flags, staging_flags, count(*) AS n_applicants,
    count(*) FILTER (target IN (0, 1)) AS n_labelled,
    avg(target) FILTER (target IN (0, 1)) AS positive_rate
FROM flags GROUP BY ALL
"""
