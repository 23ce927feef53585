"""DuckDB SQL reference queries for the feature retrieval jobs."""

from riskloom.plans.frames_sql import (
    CURRENT_FEATURES,
    ENTITIES,
    MODEL_INPUTS,
    latest_snapshot_sql,
    as_of_join_sql,
)

_REQUESTS = "(SELECT DISTINCT request_id, sk_id_curr, as_of FROM score_requests)"

APPLICANT_SNAPSHOT_LOOKUP = (
    "SELECT * FROM features_application WHERE sk_id_curr = 100002"
)

FEATURES_AS_OF = "SELECT * FROM " + latest_snapshot_sql(
    "features_application", "TIMESTAMP '2025-01-01'"
)

FEATURE_SET_FOR_ENTITIES = f"""
SELECT * FROM {CURRENT_FEATURES} SEMI JOIN score_requests USING (sk_id_curr)
"""

FEATURES_PER_REQUEST = "SELECT * FROM " + as_of_join_sql(_REQUESTS, "as_of")

TRAINING_SET = f"""
SELECT sk_id_curr, target, {MODEL_INPUTS}
FROM {ENTITIES} JOIN {CURRENT_FEATURES} USING (sk_id_curr) WHERE target IN (0, 1)
"""

TRAINING_SET_AT_APPLICATION_DATE = f"""
SELECT sk_id_curr, target, application_date,
    greatest(application_ts, bureau_ts, previous_ts) AS newest_snapshot, {MODEL_INPUTS}
FROM {as_of_join_sql(ENTITIES, "application_date::TIMESTAMP")}
WHERE target IN (0, 1) AND application_ts IS NOT NULL
"""
