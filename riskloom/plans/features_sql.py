"""Expected results of the feature computations, in DuckDB SQL."""

from riskloom.plans.frames_sql import ENTITIES, FEATURE_LIST, NOW

BUREAU_AGGREGATES = """
    count(*)::INT AS num_prior_loans,
    (count(*) FILTER (credit_active = 'Active'))::INT AS num_active_loans,
    avg(days_credit_overdue) AS avg_days_credit_overdue,
    coalesce(sum(amt_credit_sum_debt), 0) / nullif(sum(amt_credit_sum), 0)
        AS total_debt_to_credit_ratio"""

PREVIOUS_AGGREGATES = """
    count(*)::INT AS num_previous_applications,
    (count(*) FILTER (name_contract_status = 'Approved'))::INT AS num_approved,
    (count(*) FILTER (name_contract_status = 'Refused'))::INT AS num_refused,
    num_approved / num_previous_applications AS approval_rate,
    avg(amt_application) AS avg_amt_application"""

APPLICATION_FEATURES = f"""
SELECT sk_id_curr, {NOW} AS feature_timestamp,
    amt_income_total, amt_credit, amt_annuity, days_employed,
    amt_credit / nullif(amt_income_total, 0) AS credit_income_ratio,
    amt_annuity / nullif(amt_income_total, 0) AS annuity_income_ratio
FROM application_train
"""

BUREAU_FEATURES = f"""
SELECT sk_id_curr, {NOW} AS feature_timestamp, {BUREAU_AGGREGATES}
FROM bureau WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

PREVIOUS_LOAN_FEATURES = f"""
SELECT sk_id_curr, {NOW} AS feature_timestamp, {PREVIOUS_AGGREGATES}
FROM previous_application WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

FRESH_FEATURES = f"""(
    SELECT sk_id_curr, a.feature_timestamp, {FEATURE_LIST}
    FROM ({APPLICATION_FEATURES}) a
    LEFT JOIN ({BUREAU_FEATURES}) USING (sk_id_curr)
    LEFT JOIN ({PREVIOUS_LOAN_FEATURES}) USING (sk_id_curr))"""

FEATURES_KNOWN_AT_APPLICATION = f"""
SELECT * EXCLUDE (target) FROM {ENTITIES}
LEFT JOIN (
    SELECT sk_id_curr, {BUREAU_AGGREGATES} FROM bureau JOIN {ENTITIES} USING (sk_id_curr)
    WHERE received_at <= application_date GROUP BY sk_id_curr) USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr, {PREVIOUS_AGGREGATES}
    FROM previous_application JOIN {ENTITIES} USING (sk_id_curr)
    WHERE decided_at <= application_date GROUP BY sk_id_curr) USING (sk_id_curr)
WHERE application_date IS NOT NULL
"""

RULE_BASED_RISK_SCORE = f"""
WITH inputs AS (
    SELECT sk_id_curr, credit_income_ratio AS leverage, annuity_income_ratio AS burden,
        coalesce(num_active_loans, 0) AS loans, coalesce(avg_days_credit_overdue, 0) AS arrears,
        coalesce(approval_rate, 0.5) AS approvals
    FROM {FRESH_FEATURES})
SELECT sk_id_curr,
    0.55 * (leverage - avg(leverage) OVER ()) / nullif(stddev_samp(leverage) OVER (), 0)
    + 0.35 * (arrears - avg(arrears) OVER ()) / nullif(stddev_samp(arrears) OVER (), 0)
    - 1.1 * approvals
    + 1.4 * (coalesce(leverage > median(leverage) OVER (), false) <> (loans >= 2))::INT
    + 1.1 * ((arrears > 15) <> coalesce(burden > median(burden) OVER (), false))::INT AS risk_score,
    1 / (1 + exp(3.6 - risk_score)) AS probability
FROM inputs
"""
