"""DuckDB SQL fragments shared by several job queries, assuming the default parameters."""

from riskloom.schemas import APPLICATION, BUREAU, FEATURES, FEATURE_GROUPS, PREVIOUS

NOW = "TIMESTAMP '2026-01-01'"

FEATURE_LIST = ", ".join(FEATURES)
MODEL_INPUTS = ", ".join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in FEATURES)
FEATURE_NAMES = f"(SELECT unnest({FEATURES}) AS feature)"


def latest_snapshot_sql(table: str, as_of: str = NOW) -> str:
    return f"""(
        SELECT * FROM {table} WHERE feature_timestamp <= {as_of}
        QUALIFY feature_timestamp = max(feature_timestamp) OVER (PARTITION BY sk_id_curr))"""


def as_of_join_sql(relation: str, as_of: str) -> str:
    """Build SQL joining `relation` to the latest snapshots at each row's `as_of`.

    Rows with a null `as_of` match no snapshot.
    """
    timestamp_columns = ", ".join(
        f"{g.name}.feature_timestamp AS {g.time_column}" for g in FEATURE_GROUPS
    )
    joins = " ".join(
        f"""ASOF LEFT JOIN {g.table} {g.name} ON probe.sk_id_curr = {g.name}.sk_id_curr
            AND coalesce({as_of}, '-infinity'::TIMESTAMP) >= {g.name}.feature_timestamp"""
        for g in FEATURE_GROUPS
    )
    return f"(SELECT probe.*, {timestamp_columns}, {FEATURE_LIST} FROM {relation} probe {joins})"


def unpivot_features_sql(
    relation: str, id_columns: str, features: list[str] = FEATURES
) -> str:
    """Build SQL that unpivots `features` to long format, with the value in `x` (0 if null)."""
    value_columns = ", ".join(f"{name}::DOUBLE" for name in features)
    return f"""(
        SELECT *, coalesce(stored, 0) AS x
        FROM (
            SELECT {id_columns}, unnest({features}) AS feature, unnest([{value_columns}]) AS stored
            FROM {relation}))"""


def roc_auc(relation: str, group_columns: str, score_column: str) -> str:
    """Build SQL for ROC AUC, using the Mann-Whitney statistic from the positives' mean ranks."""
    return f"""(
        SELECT {group_columns}, sum(target)::BIGINT AS n_positive, sum(1 - target)::BIGINT AS n_negative,
            (sum(target * mean_rank) - n_positive * (n_positive + 1) / 2)
                / nullif(n_positive * n_negative, 0) AS roc_auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_columns} ORDER BY {score_column})
                + (count(*) OVER (PARTITION BY {group_columns}, {score_column}) - 1) / 2 AS mean_rank
            FROM {relation} WHERE target IN (0, 1))
        GROUP BY {group_columns})"""


def tree_scores_sql(relation: str, key: str) -> str:
    """Build SQL computing `margin` and `score` per `key`, using each row's `run_id` model."""
    feature_cases = " ".join(f"WHEN '{name}' THEN r.{name}" for name in FEATURES)
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT r.{key}, run_id, tree_no, node_no
            FROM {relation} r JOIN model_trees USING (run_id) WHERE node_no = 1
            UNION ALL
            SELECT w.{key}, w.run_id, w.tree_no,
                2 * w.node_no + (coalesce(CASE t.feature {feature_cases} END, 0) >= t.node_value)::INT
            FROM walk w JOIN model_trees t USING (run_id, tree_no, node_no)
            JOIN {relation} r ON r.{key} = w.{key}
            WHERE t.feature <> 'leaf')
        SELECT {key}, sum(node_value ORDER BY tree_no) AS margin, 1 / (1 + exp(-margin)) AS score
        FROM walk JOIN model_trees USING (run_id, tree_no, node_no)
        WHERE feature = 'leaf' GROUP BY {key})"""


CURRENT_FEATURES = f"""(
    SELECT sk_id_curr, a.feature_timestamp, {FEATURE_LIST}
    FROM {latest_snapshot_sql(APPLICATION.table)} a
    LEFT JOIN {latest_snapshot_sql(BUREAU.table)} USING (sk_id_curr)
    LEFT JOIN {latest_snapshot_sql(PREVIOUS.table)} USING (sk_id_curr))"""

ENTITIES = "(SELECT sk_id_curr, target, application_date FROM application_train)"

PERIODS = f"""(
    SELECT *, quantile_cont(application_date - DATE '1970-01-01', 0.7) OVER () AS split_day,
        if(application_date - DATE '1970-01-01' <= split_day, 'early', 'late') AS period
    FROM {ENTITIES} WHERE application_date IS NOT NULL)"""

PERIOD_FEATURES = (
    f"(SELECT * FROM {PERIODS} JOIN {CURRENT_FEATURES} USING (sk_id_curr))"
)

LATEST_RUN_WITH_MODEL = """(
    SELECT run_id FROM training_runs SEMI JOIN model_trees USING (run_id)
    WHERE run_status = 'FINISHED' AND experiment = 'credit-risk'
    ORDER BY start_time DESC, run_id LIMIT 1)"""

SERVING_VERSIONS = """(
    SELECT stage, model_version, run_id
    FROM (
        SELECT * FROM stage_events
        QUALIFY event_id = max(event_id) OVER (PARTITION BY model_version))
    WHERE stage IN ('Staging', 'Production')
    QUALIFY model_version = max(model_version) OVER (PARTITION BY stage))"""
