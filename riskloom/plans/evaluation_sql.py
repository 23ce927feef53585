"""Expected results of the evaluation jobs, in DuckDB SQL."""

from riskloom.plans import retrieval_sql
from riskloom.plans.frames_sql import (
    ENTITIES,
    FEATURE_NAMES,
    unpivot_features_sql,
    roc_auc,
)

SCORES_WITH_OUTCOMES = f"""(
    SELECT scorer, date_trunc('month', scored_at)::DATE AS month_start, score,
        if(target IN (0, 1), target, NULL) AS target
    FROM served_scores LEFT JOIN {ENTITIES} USING (sk_id_curr) WHERE score IS NOT NULL)"""

_LABELLED_SCORES = f"(SELECT * FROM {SCORES_WITH_OUTCOMES} WHERE target IS NOT NULL)"

ROC_AUC_BY_SCORER = "SELECT * FROM " + roc_auc(_LABELLED_SCORES, "scorer", "score")

AVERAGE_PRECISION_BY_SCORER = f"""
SELECT scorer, count(*) AS n_rows, avg(target) AS positive_rate,
    avg(precision_rate) FILTER (target = 1) AS average_precision
FROM (
    SELECT *, avg(target) OVER (PARTITION BY scorer ORDER BY score DESC) AS precision_rate
    FROM {_LABELLED_SCORES})
GROUP BY scorer
"""

ROC_AND_PRECISION_CURVES = f"""
SELECT DISTINCT scorer, score AS cutoff,
    (sum(target) OVER flagged)::BIGINT AS true_positives,
    (sum(1 - target) OVER flagged)::BIGINT AS false_positives,
    true_positives / (true_positives + false_positives) AS precision_rate,
    true_positives / nullif(sum(target) OVER whole, 0) AS recall_rate,
    false_positives / nullif(sum(1 - target) OVER whole, 0) AS false_positive_rate
FROM {_LABELLED_SCORES}
WINDOW whole AS (PARTITION BY scorer), flagged AS (PARTITION BY scorer ORDER BY score DESC)
"""

SCORE_DECILE_REPORT = f"""
SELECT scorer, decile, count(*) AS n_rows, min(score) AS min_score, max(score) AS max_score,
    avg(score) AS mean_score, avg(target) AS positive_rate,
    sum(sum(target)) OVER (PARTITION BY scorer ORDER BY decile)
        / nullif(sum(sum(target)) OVER (PARTITION BY scorer), 0) AS captured_share
FROM (
    SELECT *, (1 + 10 * (rank() OVER (PARTITION BY scorer ORDER BY score DESC) - 1)
        // count(*) OVER (PARTITION BY scorer))::INT AS decile
    FROM {_LABELLED_SCORES})
GROUP BY scorer, decile
"""

MONTHLY_SCORER_PERFORMANCE = f"""
SELECT scorer, month_start, count(*) AS n_scored, avg(score) AS mean_score,
    count(target) AS n_labelled, avg(target) AS positive_rate, roc_auc
FROM {SCORES_WITH_OUTCOMES}
LEFT JOIN {roc_auc(_LABELLED_SCORES, "scorer, month_start", "score")} USING (scorer, month_start)
GROUP BY scorer, month_start, roc_auc
"""

FEATURE_AUC_SCREEN = f"""
WITH cells AS {unpivot_features_sql(f"({retrieval_sql.TRAINING_SET})", "target")}
SELECT feature,
    count(*) FILTER (target = 1) AS n_positive, count(*) FILTER (target = 0) AS n_negative,
    avg(x) FILTER (target = 1) AS mean_positive, avg(x) FILTER (target = 0) AS mean_negative,
    roc_auc
FROM {FEATURE_NAMES}
LEFT JOIN cells USING (feature)
LEFT JOIN {roc_auc("cells", "feature", "x")} USING (feature)
GROUP BY feature, roc_auc
"""
