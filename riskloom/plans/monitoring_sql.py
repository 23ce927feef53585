"""DuckDB SQL reference queries for the drift monitoring jobs."""

from riskloom.plans.frames_sql import (
    CURRENT_FEATURES,
    ENTITIES,
    FEATURE_NAMES,
    MODEL_INPUTS,
    PERIOD_FEATURES,
    PERIODS,
    SERVING_VERSIONS,
    unpivot_features_sql,
    tree_scores_sql,
)
from riskloom.schemas import FEATURES

_UNPIVOTED_FEATURES = unpivot_features_sql(PERIOD_FEATURES, "sk_id_curr, period")


def _drift_distances_sql(relation: str) -> str:
    """Build SQL for each feature's Kolmogorov-Smirnov and normalized Wasserstein distances.

    `relation` must have `feature` and `period` columns, and a value column `x`.
    """
    return f"""(
        WITH steps AS (
            SELECT *, coalesce(lead(x) OVER so_far - x, 0) AS width, abs(
                sum((period = 'early')::INT) OVER so_far * sum((period = 'late')::INT) OVER whole
                - sum((period = 'late')::INT) OVER so_far * sum((period = 'early')::INT) OVER whole
            ) AS gap
            FROM {relation}
            WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY x))
        SELECT feature,
            count(*) FILTER (period = 'early') AS n_early,
            count(*) FILTER (period = 'late') AS n_late,
            avg(x) FILTER (period = 'early') AS mean_early,
            avg(x) FILTER (period = 'late') AS mean_late,
            max(gap) / nullif(n_early * n_late, 0) AS ks,
            sum(gap * width) / nullif(n_early * n_late, 0)
                / greatest(0.001, stddev_pop(x) FILTER (period = 'early')) AS distance
        FROM steps GROUP BY feature)"""


def _decile_bins_sql(relation: str) -> str:
    """Build SQL for each feature's decile bins of `x`, as (`lower_edge`, `upper_edge`] ranges."""
    return f"""(
        WITH edges AS (
            SELECT feature, list_sort(list_distinct(
                [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)])) AS edges
            FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM {relation} GROUP BY feature))
        SELECT feature, bin_no::INT AS bin_no, edges[bin_no + 1] AS upper_edge,
            edges[nullif(bin_no, 0)] AS lower_edge
        FROM (SELECT *, unnest(range(len(edges) + 1)) AS bin_no FROM edges))"""


_IN_BIN = "coalesce(x > lower_edge, true) AND coalesce(x <= upper_edge, true)"
_BIN_SHARE = f"greatest(0.0001, avg(({_IN_BIN})::INT))"


def monthly_psi_sql(relation: str, features: list[str]) -> str:
    """Build SQL for each feature's monthly PSI from 2024 on, relative to pre-2024 applicants."""
    return f"""(
        WITH cells AS {unpivot_features_sql(relation, "application_date", features)},
        first_year AS (SELECT * FROM cells WHERE application_date < DATE '2024-01-01'),
        bins AS {_decile_bins_sql("first_year")},
        expected AS (
            SELECT feature, bin_no, {_BIN_SHARE} AS p
            FROM bins JOIN first_year USING (feature) GROUP BY ALL),
        actual AS (
            SELECT feature, date_trunc('month', application_date)::DATE AS month_start, bin_no,
                count(*) AS n_rows, avg(x) AS mean_value, {_BIN_SHARE} AS q
            FROM cells LEFT JOIN bins USING (feature)
            WHERE application_date >= DATE '2024-01-01' GROUP BY ALL)
        SELECT feature, month_start, max(n_rows) AS n_rows, max(mean_value) AS mean_value,
            sum((p - q) * ln(p / q)) AS psi
        FROM actual LEFT JOIN expected USING (feature, bin_no) GROUP BY ALL)"""


EARLY_LATE_FEATURE_FRAMES = f"""
SELECT sk_id_curr, application_date, period, split_day, {MODEL_INPUTS} FROM {PERIOD_FEATURES}
"""

DRIFT_REPORT = f"""
SELECT feature, coalesce(n_early, 0) AS n_early, coalesce(n_late, 0) AS n_late,
    mean_early, mean_late, distance, coalesce(distance >= 0.1, false) AS drifted,
    avg(drifted::INT) OVER () AS drift_share, drift_share >= 0.5 AS dataset_drift
FROM {FEATURE_NAMES} LEFT JOIN {_drift_distances_sql(_UNPIVOTED_FEATURES)} USING (feature)
"""

DRIFT_KS_TEST = f"""
SELECT feature, coalesce(n_early, 0) AS n_early, coalesce(n_late, 0) AS n_late, ks,
    CASE WHEN scaled < 0.2 THEN 1 WHEN scaled > 18 THEN 0
        ELSE 2 * list_sum(
            [pow(-1, k - 1) * exp(-2 * k * k * scaled * scaled) FOR k IN range(1, 101)])
    END AS p_value,
    coalesce(p_value < 0.05, false) AS drifted
FROM {FEATURE_NAMES} LEFT JOIN (
    SELECT *, ks * sqrt(n_early * n_late / (n_early + n_late)) AS scaled FROM {_drift_distances_sql(_UNPIVOTED_FEATURES)})
USING (feature)
"""

DATA_QUALITY_PROFILE = f"""
SELECT period, feature, count(*) AS n_rows, count(*) - count(stored) AS n_filled,
    count(DISTINCT x) AS n_distinct, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, max(x) AS max_value,
    first(x ORDER BY copies DESC, x) AS most_common, max(copies) AS most_common_count
FROM (SELECT *, count(*) OVER (PARTITION BY period, feature, x) AS copies FROM {_UNPIVOTED_FEATURES})
GROUP BY period, feature
"""

DATASET_QUALITY_SUMMARY = f"""
WITH cells AS {_UNPIVOTED_FEATURES},
applicants AS (
    SELECT period, list(x ORDER BY feature) AS inputs, count(*) - count(stored) AS n_missing
    FROM cells GROUP BY period, sk_id_curr),
constants AS (SELECT period FROM cells GROUP BY period, feature HAVING count(DISTINCT x) = 1)
SELECT period, count(*) AS n_rows, count(*) - count(DISTINCT inputs) AS n_repeated_rows,
    count(*) FILTER (n_missing > 0) AS n_incomplete_rows,
    sum(n_missing)::BIGINT AS n_missing_values, avg(n_missing / len(inputs)) AS missing_share,
    (SELECT count(*)::INT FROM constants c WHERE c.period = a.period) AS n_constant_features
FROM applicants a GROUP BY period
"""

FEATURE_CORRELATIONS = f"""
WITH ranked AS (
    SELECT *, list_position({FEATURES}, feature) AS feature_no,
        rank() OVER (PARTITION BY period, feature ORDER BY x)
            + (count(*) OVER (PARTITION BY period, feature, x) - 1) / 2 AS mean_rank
    FROM {_UNPIVOTED_FEATURES})
SELECT a.period, a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_rows,
    if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS pearson,
    if(pearson IS NOT NULL, corr(a.mean_rank, b.mean_rank), NULL) AS spearman
FROM ranked a JOIN ranked b ON a.sk_id_curr = b.sk_id_curr AND a.feature_no < b.feature_no
GROUP BY a.period, a.feature, b.feature
"""

DRIFT_PSI_BINS = f"""
WITH cells AS {_UNPIVOTED_FEATURES},
counts AS (
    SELECT feature, bin_no, upper_edge, period, count(*) FILTER ({_IN_BIN}) AS n, {_BIN_SHARE} AS share
    FROM {_decile_bins_sql("(SELECT * FROM cells WHERE period = 'early')")} JOIN cells USING (feature)
    GROUP BY ALL)
SELECT feature, bin_no, e.upper_edge, e.n AS n_early, l.n AS n_late,
    sum((e.share - l.share) * ln(e.share / l.share)) OVER (PARTITION BY feature) AS psi
FROM counts e JOIN counts l USING (feature, bin_no) WHERE e.period = 'early' AND l.period = 'late'
"""

RETRAIN_TRIGGER = f"""
SELECT feature, psi, ks,
    if(feature = 'amt_income_total', psi >= 0.1 OR ks >= 0.05, psi >= 0.2 OR ks >= 0.1) AS breached,
    bool_or(breached) OVER () AS retrain
FROM ({DRIFT_PSI_BINS}) JOIN {_drift_distances_sql(_UNPIVOTED_FEATURES)} USING (feature) WHERE bin_no = 0
"""

_DATED_FEATURES = (
    f"(SELECT * FROM {ENTITIES} JOIN {CURRENT_FEATURES} USING (sk_id_curr))"
)

MONTHLY_FEATURE_DRIFT = f"""
SELECT feature, month_start, n_rows AS n_applicants, mean_value, psi
FROM {monthly_psi_sql(_DATED_FEATURES, FEATURES)}
"""

STATUS_MIX_DRIFT = " UNION ALL ".join(
    f"""(
    WITH counts AS (
        SELECT count(*) FILTER (period = 'early') AS a, count(*) FILTER (period = 'late') AS b
        FROM {table} JOIN {PERIODS} USING (sk_id_curr) GROUP BY {column}),
    shares AS (
        SELECT a, b, nullif(sum(a) OVER (), 0) AS all_a, nullif(sum(b) OVER (), 0) AS all_b,
            a / all_a AS p, b / all_b AS q, (a + b) / (all_a + all_b) AS pooled
        FROM counts)
    SELECT '{column}' AS column_name, coalesce(sum(a), 0)::BIGINT AS n_early,
        coalesce(sum(b), 0)::BIGINT AS n_late, count(*) AS n_categories,
        sum((all_a * pow(p - pooled, 2) + all_b * pow(q - pooled, 2)) / pooled) AS chi_square,
        sqrt(abs(sum(if(p = 0, 0, p * ln(2 * p / (p + q)))
            + if(q = 0, 0, q * ln(2 * q / (p + q))))) / 2) AS js_distance,
        coalesce(js_distance >= 0.1, false) AS drifted
    FROM shares)"""
    for table, column in [
        ("bureau", "credit_active"),
        ("previous_application", "name_contract_status"),
    ]
)

STAGING_SCORES = f"""(
    WITH applicants AS (
        SELECT * FROM {PERIOD_FEATURES} JOIN {SERVING_VERSIONS} ON stage = 'Staging')
    SELECT sk_id_curr, period, model_version, score
    FROM applicants JOIN {tree_scores_sql("applicants", "sk_id_curr")} USING (sk_id_curr))"""

MODEL_SCORE_DRIFT = f"""
WITH scores AS (SELECT *, 'score' AS feature, score AS x FROM {STAGING_SCORES})
SELECT period, model_version, count(*) AS n_scored, avg(score) AS mean_score,
    median(score) AS median_score, avg((score > 0.5)::INT) AS flagged_share,
    (SELECT distance FROM {_drift_distances_sql("scores")}) AS distance
FROM scores GROUP BY period, model_version
"""
