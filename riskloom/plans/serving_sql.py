"""DuckDB SQL equivalents of the scoring jobs."""

from riskloom.plans import monitoring_sql
from riskloom.plans.frames_sql import (
    CURRENT_FEATURES,
    LATEST_RUN_WITH_MODEL,
    SERVING_VERSIONS,
    tree_scores_sql,
    as_of_join_sql,
)


def score_responses_sql(routed_requests: str) -> str:
    """Build the query for each request's scoring response, given its `model_version` and `run_id`."""
    return f"""
    WITH requests AS {as_of_join_sql(routed_requests, "as_of")},
    ready AS (SELECT * FROM requests WHERE application_ts IS NOT NULL)
    SELECT request_id, sk_id_curr, model_version,
        CASE WHEN model_version IS NULL THEN 'no_model'
            WHEN application_ts IS NULL THEN 'no_features' ELSE 'scored' END AS outcome,
        score
    FROM requests LEFT JOIN {tree_scores_sql("ready", "request_id")} USING (request_id)"""


SCORE_BATCH = f"""
WITH applicants AS (
    SELECT * FROM {CURRENT_FEATURES} SEMI JOIN application_train USING (sk_id_curr)
    JOIN {SERVING_VERSIONS} ON stage = 'Staging')
SELECT sk_id_curr, model_version, score, (margin > 0)::INT AS predicted_class
FROM applicants JOIN {tree_scores_sql("applicants", "sk_id_curr")} USING (sk_id_curr)
"""

SCORE_WITH_LOGGED_RUN = f"""
WITH applicants AS (
    SELECT *, {LATEST_RUN_WITH_MODEL} AS run_id
    FROM {CURRENT_FEATURES} SEMI JOIN application_train USING (sk_id_curr))
SELECT sk_id_curr, run_id, score, (margin > 0)::INT AS predicted_class
FROM applicants JOIN {tree_scores_sql("applicants", "sk_id_curr")} USING (sk_id_curr)
"""

SCORE_NEW_BATCH = f"""
SELECT sk_id_curr, model_version, score, count(*) OVER () AS n_scored,
    avg(score) OVER () AS mean_score,
    (SELECT count(*)::INT FROM ({monitoring_sql.DRIFT_REPORT}) WHERE drifted) AS n_drifted
FROM {monitoring_sql.STAGING_SCORES} WHERE period = 'late'
"""

REPLAY_REQUEST_SCORES = score_responses_sql("""(
    WITH once AS (SELECT DISTINCT * FROM score_requests),
    states AS (
        SELECT request_id, model_version, run_id, e.stage = r.stage AS in_stage
        FROM once r JOIN stage_events e ON changed_at <= as_of
        QUALIFY event_id = max(event_id) OVER (PARTITION BY request_id, model_version))
    SELECT * FROM once LEFT JOIN (
        SELECT request_id, max(model_version) AS model_version,
            arg_max(run_id, model_version) AS run_id
        FROM states WHERE in_stage GROUP BY request_id) USING (request_id))""")
