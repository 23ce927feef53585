"""Expected results of the exploration jobs, in DuckDB SQL."""

from riskloom.schemas import FEATURE_GROUPS, RAW_TABLES, SCHEMAS

EXPLORE_RAW_TABLES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        {len(SCHEMAS[table])} AS n_columns,
        count(*) FILTER (coalesce({column}::VARCHAR, '') = '') AS n_missing,
        floor(10000 * n_missing / nullif(n_rows, 0) + 0.5) / 100 AS missing_pct
    FROM {table}""" for table in RAW_TABLES for column in SCHEMAS[table].names)

CLASS_BALANCE = """
SELECT target, count(*) AS n_applicants,
    count(*) / sum(count(*)) OVER () AS share,
    sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS balanced_weight,
    if(target = 1, (SELECT count(*) FROM application_train WHERE target = 0) / count(*), 1)
        AS tree_weight
FROM application_train WHERE target IS NOT NULL GROUP BY target
"""

APPLICATIONS_PER_MONTH = """
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(application_date)),
        date_trunc('month', max(application_date)), INTERVAL 1 MONTH)) AS first_day
    FROM application_train)
SELECT last_day(first_day) AS month_end, count(sk_id_curr) AS n_applications,
    count(*) FILTER (target IN (0, 1)) AS n_labelled,
    avg(target) FILTER (target IN (0, 1)) AS positive_rate
FROM months LEFT JOIN application_train ON date_trunc('month', application_date) = first_day
GROUP BY first_day
"""

KEY_COVERAGE_REPORT = " UNION ALL ".join(
    f"""(
    WITH unknown AS (
        SELECT sk_id_curr FROM {table} ANTI JOIN application_train USING (sk_id_curr)),
    heaviest AS (
        SELECT sk_id_curr, count(*) AS n FROM {table} WHERE sk_id_curr IS NOT NULL
        GROUP BY sk_id_curr ORDER BY n DESC, sk_id_curr LIMIT 1)
    SELECT '{table}' AS table_name, count(*) AS n_rows,
        count(*) - count(sk_id_curr) AS n_null_id_rows,
        (SELECT count(sk_id_curr) FROM unknown) AS n_unknown_rows,
        (SELECT count(DISTINCT sk_id_curr) FROM unknown) AS n_unknown_ids,
        (SELECT count(*) FROM application_train ANTI JOIN {table} USING (sk_id_curr))
            AS n_applicants_without,
        (SELECT sk_id_curr FROM heaviest) AS top_id,
        coalesce((SELECT n FROM heaviest), 0) AS top_id_rows
    FROM {table})"""
    for table in [
        "bureau",
        "previous_application",
        *(group.table for group in FEATURE_GROUPS),
    ]
)
