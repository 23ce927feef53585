"""DuckDB SQL equivalents of the feature store jobs."""

from riskloom.plans import features_sql
from riskloom.plans.features_sql import (
    BUREAU_AGGREGATES,
    FRESH_FEATURES,
    PREVIOUS_AGGREGATES,
)
from riskloom.plans.frames_sql import ENTITIES, NOW, latest_snapshot_sql
from riskloom.schemas import APPLICATION

_APPLICATION_COLUMNS = ", ".join(APPLICATION.columns)

BUILD_FEATURE_STORE = (
    f"SELECT * FROM {ENTITIES} JOIN {FRESH_FEATURES} USING (sk_id_curr)"
)

APPEND_FEATURE_SNAPSHOT = f"""
SELECT * FROM features_previous_loans
UNION ALL
SELECT * FROM ({features_sql.PREVIOUS_LOAN_FEATURES})
ANTI JOIN features_previous_loans USING (sk_id_curr, feature_timestamp)
"""


def _monthly_snapshots_sql(table: str, timestamp_col: str, aggregates: str) -> str:
    return f"""
    SELECT sk_id_curr, feature_timestamp, {aggregates}
    FROM (
        SELECT DISTINCT sk_id_curr,
            (date_trunc('month', {timestamp_col}) + INTERVAL 1 MONTH)::TIMESTAMP AS feature_timestamp
        FROM {table})
    JOIN {table} USING (sk_id_curr)
    WHERE {timestamp_col} < feature_timestamp GROUP BY sk_id_curr, feature_timestamp"""


BACKFILL_BUREAU_SNAPSHOTS = _monthly_snapshots_sql(
    "bureau", "received_at", BUREAU_AGGREGATES
)

BACKFILL_PREVIOUS_LOAN_SNAPSHOTS = _monthly_snapshots_sql(
    "previous_application", "decided_at", PREVIOUS_AGGREGATES
)

REFRESH_CHANGED_APPLICANTS = f"""
WITH stored AS {latest_snapshot_sql("features_bureau_history")},
fresh AS (
    SELECT sk_id_curr, {NOW} AS feature_timestamp, {BUREAU_AGGREGATES}
    FROM bureau
    LEFT JOIN (SELECT sk_id_curr, feature_timestamp AS built FROM stored) USING (sk_id_curr)
    WHERE sk_id_curr IS NOT NULL AND received_at <= {NOW}
    GROUP BY sk_id_curr HAVING bool_or(built IS NULL OR received_at > built))
SELECT *, true AS refreshed FROM fresh
UNION ALL
SELECT *, false FROM stored ANTI JOIN fresh USING (sk_id_curr)
"""

REPLACE_SNAPSHOT_DATE = f"""
SELECT sk_id_curr, feature_timestamp, feature_timestamp::DATE AS snapshot_date,
    {_APPLICATION_COLUMNS}
FROM (
    SELECT * FROM features_application WHERE feature_timestamp::DATE <> {NOW}::DATE
    UNION ALL {features_sql.APPLICATION_FEATURES})
"""

COMPACT_SNAPSHOT_HISTORY = f"""
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY sk_id_curr ORDER BY feature_timestamp)
        - row_number() OVER (PARTITION BY sk_id_curr, {_APPLICATION_COLUMNS}
            ORDER BY feature_timestamp) AS island
    FROM features_application)
SELECT sk_id_curr, min(feature_timestamp) AS valid_from,
    lead(min(feature_timestamp)) OVER (PARTITION BY sk_id_curr ORDER BY min(feature_timestamp))
        AS valid_to,
    count(*) AS n_snapshots, {_APPLICATION_COLUMNS}
FROM islands GROUP BY sk_id_curr, island, {_APPLICATION_COLUMNS}
"""
