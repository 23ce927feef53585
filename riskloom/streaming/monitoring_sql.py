"""DuckDB reference queries for the final output of the streaming monitors."""

from riskloom.plans import features_sql
from riskloom.plans.evaluation_sql import SCORES_WITH_OUTCOMES
from riskloom.plans.frames_sql import ENTITIES
from riskloom.plans.monitoring_sql import monthly_psi_sql
from riskloom.schemas import APPLICATION

_APPLICATIONS = f"""(
    SELECT * FROM {ENTITIES} JOIN ({features_sql.APPLICATION_FEATURES}) USING (sk_id_curr))"""

STREAM_DRIFT_MONITOR = f"""
SELECT feature, month_start, n_rows AS n_applications, psi, coalesce(psi >= 0.2, false) AS alert
FROM {monthly_psi_sql(_APPLICATIONS, APPLICATION.columns)}
"""

STREAM_SCORES_WITH_OUTCOMES = f"""
SELECT scorer, month_start,
    count(*) FILTER (score > 0.5 AND target = 1) AS true_positives,
    count(*) FILTER (score > 0.5 AND target = 0) AS false_positives,
    count(*) FILTER (score <= 0.5 AND target = 1) AS false_negatives,
    count(*) FILTER (score <= 0.5 AND target = 0) AS true_negatives,
    count(*) FILTER (target IS NULL) AS n_waiting
FROM {SCORES_WITH_OUTCOMES} GROUP BY ALL
"""
