"""Expected results of the feature store audits, in DuckDB SQL."""

from riskloom.plans.features_sql import FRESH_FEATURES
from riskloom.plans.frames_sql import ENTITIES, NOW, latest_snapshot_sql, as_of_join_sql
from riskloom.schemas import FEATURES, FEATURE_GROUPS

_CURRENT_SNAPSHOT_CTES = ", ".join(
    f"current_{group.name} AS {latest_snapshot_sql(group.table)}"
    for group in FEATURE_GROUPS
)

FEATURE_CATALOG = f"WITH {_CURRENT_SNAPSHOT_CTES} " + " UNION ALL ".join(
    f"""
    SELECT '{feature.name}' AS feature, {FEATURES.index(feature.name) + 1} AS feature_no,
        '{group.table}' AS feature_table, '{feature.data_type.simpleString()}' AS data_type,
        $${feature.meaning}$$ AS meaning,
        (SELECT count({feature.name}) FROM {group.table}) AS n_stored,
        count({feature.name}) AS n_applicants_with_value,
        count({feature.name}) / nullif(count(*), 0) AS coverage
    FROM {ENTITIES} LEFT JOIN current_{group.name} USING (sk_id_curr)"""
    for group in FEATURE_GROUPS
    for feature in group.features
)

FEATURE_FRESHNESS = " UNION ALL ".join(
    f"""
    SELECT '{group.table}' AS feature_table,
        count(age) AS n_with, count(*) - count(age) AS n_without,
        count(*) FILTER (age > 90) AS n_stale, avg(age) AS mean_age_days,
        median(age) AS median_age_days, max(age) AS max_age_days
    FROM (
        SELECT (epoch_us({NOW}) - epoch_us(feature_timestamp)) / 86400e6 AS age
        FROM {ENTITIES} LEFT JOIN {latest_snapshot_sql(group.table)} USING (sk_id_curr))"""
    for group in FEATURE_GROUPS
)


def _key_summary_sql(display_name: str, table: str, key_columns: list[str]) -> str:
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    distinct_keys = (
        f"SELECT 1 FROM {table} WHERE {key_not_null} GROUP BY {', '.join(key_columns)}"
    )
    return f"""
    SELECT '{display_name}' AS table_name, count(*) AS n_rows, (SELECT count(*) FROM ({distinct_keys})) AS n_keys,
        count(*) FILTER (NOT ({key_not_null})) AS n_null_key_rows,
        (SELECT count(*) FROM ({distinct_keys} HAVING count(*) > 1)) AS n_repeated_keys,
        count(*) = (SELECT count(*) FROM ({distinct_keys})) AS key_holds
    FROM {table}"""


STORE_KEY_AUDIT = " UNION ALL ".join(
    [
        _key_summary_sql("entities", "application_train", ["sk_id_curr"]),
        *(
            _key_summary_sql(g.table, g.table, ["sk_id_curr", "feature_timestamp"])
            for g in FEATURE_GROUPS
        ),
    ]
)


def _ratio_mismatch_sql(stored: str, numerator: str, denominator: str) -> str:
    expected = f"({numerator} / nullif({denominator}, 0))"
    return f"""({stored} IS NULL) <> ({expected} IS NULL)
        OR abs({stored} - {expected}) > 1e-9 * greatest(1, abs({expected}))"""


_CONSISTENCY_RULES = {
    "features_application": {
        "credit_income_ratio": _ratio_mismatch_sql(
            "credit_income_ratio", "amt_credit", "amt_income_total"
        ),
        "annuity_income_ratio": _ratio_mismatch_sql(
            "annuity_income_ratio", "amt_annuity", "amt_income_total"
        ),
    },
    "features_bureau_history": {"loan_counts": "num_active_loans > num_prior_loans"},
    "features_previous_loans": {
        "approval_rate": _ratio_mismatch_sql(
            "approval_rate", "num_approved", "num_previous_applications"
        ),
        "application_counts": "num_approved::BIGINT + num_refused > num_previous_applications",
    },
}

STORE_CONSISTENCY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS feature_table, sk_id_curr, feature_timestamp, '{rule}' AS rule_name
    FROM {table} WHERE {violation_condition}"""
    for table, rules in _CONSISTENCY_RULES.items()
    for rule, violation_condition in rules.items()
)

STORE_VS_RAW_SKEW = f"WITH {_CURRENT_SNAPSHOT_CTES}, rebuilt AS {FRESH_FEATURES} " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count(stored + fresh) AS n_both,
        count(stored) FILTER (fresh IS NULL) AS n_stored_only,
        count(fresh) FILTER (stored IS NULL) AS n_fresh_only,
        count(*) FILTER (abs(stored - fresh) > 1e-6 * greatest(1, abs(fresh))) AS n_differ,
        avg(abs(stored - fresh)) AS mean_abs_diff
    FROM (
        SELECT s.{name}::DOUBLE AS stored, r.{name}::DOUBLE AS fresh
        FROM rebuilt r LEFT JOIN current_{group.name} s USING (sk_id_curr))"""
    for group in FEATURE_GROUPS
    for name in group.columns
)

ENTITIES_MISSING_FEATURES = f"""
WITH {_CURRENT_SNAPSHOT_CTES}
SELECT sk_id_curr, target, application_date,
    if(first_snapshot IS NULL, 'never_built', 'only_later') AS reason, first_snapshot,
    sk_id_curr IN (SELECT sk_id_curr FROM current_bureau) AS has_bureau,
    sk_id_curr IN (SELECT sk_id_curr FROM current_previous) AS has_previous
FROM application_train
ANTI JOIN current_application USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr, min(feature_timestamp) AS first_snapshot
    FROM features_application GROUP BY sk_id_curr) USING (sk_id_curr)
"""

_POINT_IN_TIME_FEATURES = as_of_join_sql(ENTITIES, "application_date::TIMESTAMP")

LEAKAGE_AUDIT = (
    f"WITH {_CURRENT_SNAPSHOT_CTES}, safe AS {_POINT_IN_TIME_FEATURES} "
    + " UNION ALL ".join(
        f"""
    SELECT '{name}' AS feature, count(*) AS n_applicants,
        count(*) FILTER (feature_timestamp > application_date) AS n_after_application,
        count(*) FILTER ({group.time_column} IS NULL) AS n_no_safe_snapshot,
        count({group.time_column}) FILTER (s.{name} IS DISTINCT FROM c.{name}) AS n_value_changed
    FROM safe s JOIN current_{group.name} c USING (sk_id_curr) WHERE application_date <= {NOW}"""
        for group in FEATURE_GROUPS
        for name in group.columns
    )
)
