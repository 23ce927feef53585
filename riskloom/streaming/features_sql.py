"""DuckDB reference queries for the final output of the streaming feature jobs."""

from riskloom.plans.features_sql import BUREAU_AGGREGATES
from riskloom.plans.frames_sql import FEATURE_LIST, latest_snapshot_sql

_MAX_TIMESTAMP = "'infinity'::TIMESTAMP"

STREAM_BUREAU_FEATURES = f"""
SELECT sk_id_curr, max(received_at) AS feature_timestamp, {BUREAU_AGGREGATES}
FROM bureau WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

STREAM_ONLINE_FEATURE_VIEW = f"""
SELECT sk_id_curr, a.feature_timestamp AS application_ts, b.feature_timestamp AS bureau_ts,
    p.feature_timestamp AS previous_ts, {FEATURE_LIST}
FROM {latest_snapshot_sql("features_application", _MAX_TIMESTAMP)} a
FULL JOIN {latest_snapshot_sql("features_bureau_history", _MAX_TIMESTAMP)} b USING (sk_id_curr)
FULL JOIN {latest_snapshot_sql("features_previous_loans", _MAX_TIMESTAMP)} p USING (sk_id_curr)
"""

STREAM_DAILY_BUREAU_SNAPSHOTS = """
SELECT sk_id_curr, (reported_at::DATE + 1)::TIMESTAMP AS feature_timestamp, count(*) AS n_records,
    count(*) FILTER (credit_active = 'Active') AS n_active,
    max(days_credit_overdue) AS max_days_overdue, coalesce(sum(amt_credit_sum_debt), 0) AS sum_debt
FROM bureau
WHERE sk_id_curr IS NOT NULL AND received_at <= reported_at + INTERVAL 720 HOUR
GROUP BY ALL
"""
