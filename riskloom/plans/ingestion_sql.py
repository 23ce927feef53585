"""Expected results of the ingestion jobs, in DuckDB SQL."""

from riskloom.schemas import CSV_SCHEMAS

_COLUMN_TYPES = {
    f.name: f.dataType.simpleString() for schema in CSV_SCHEMAS.values() for f in schema
}
_TYPE_PATTERNS = {
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def _safe_cast_sql(name: str, data_type: str) -> str:
    text_column = f"{name}_text"
    if data_type == "string":
        return f"nullif({text_column}, '')"
    value = f"try_cast({text_column} AS {data_type})"
    pattern = _TYPE_PATTERNS.get(data_type, "-?[0-9]+")
    in_range = {"double": f"isfinite({value})", "date": f"year({value}) > 0"}.get(
        data_type, "true"
    )
    return f"CASE WHEN regexp_full_match({text_column}, '{pattern}') AND {in_range} THEN {value} END"


_EXPECTED_HEADER_CASES = " ".join(
    f"WHEN '{name}' THEN {schema.names}" for name, schema in CSV_SCHEMAS.items()
)
_TEXT_COLUMNS = ", ".join(
    f"if('{name}' IN expected, fields[list_position(names, '{name}')], NULL) AS {name}_text"
    for name in _COLUMN_TYPES
)
_TYPED_COLUMNS = ", ".join(
    f"{_safe_cast_sql(name, data_type)} AS {name}"
    for name, data_type in _COLUMN_TYPES.items()
)
_HAS_INVALID_VALUE = " OR ".join(
    f"({name}_text <> '' AND {name} IS NULL)" for name in _COLUMN_TYPES
)

VALIDATED_LINES = f"""(
    WITH headers AS (
        SELECT file_name, CASE source_table {_EXPECTED_HEADER_CASES} END AS expected,
            string_split(translate(line_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'), ',') AS names
        FROM csv_lines WHERE line_no = 1),
    split AS (
        SELECT *, string_split(line_text, ',') AS fields,
            coalesce(list_sort([name FOR name IN names IF name IN expected]) = list_sort(expected),
                false) AS header_valid
        FROM csv_lines LEFT JOIN headers USING (file_name)),
    typed AS (SELECT *, {_TYPED_COLUMNS} FROM (SELECT *, {_TEXT_COLUMNS} FROM split))
    SELECT *, CASE
        WHEN line_no <= 1 OR line_text = '' THEN 'not_data'
        WHEN NOT header_valid THEN 'bad_header'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN sk_id_curr_text = '' OR target_text = '' THEN 'missing_value'
        WHEN {_HAS_INVALID_VALUE} THEN 'bad_value'
        ELSE 'sound' END AS reason
    FROM typed)"""

_DELIVERED_APPLICATIONS = f"""(
    SELECT * FROM {VALIDATED_LINES} WHERE reason = 'sound' AND source_table = 'application_train')"""

INGEST_RAW_FILES = f"""
SELECT source_table, file_name, {", ".join(_COLUMN_TYPES)} FROM {VALIDATED_LINES} WHERE reason = 'sound'
"""

QUARANTINE_BAD_LINES = f"""
SELECT file_name, line_no, source_table, line_text, reason
FROM {VALIDATED_LINES} WHERE reason NOT IN ('sound', 'not_data')
"""

CHECK_ENTITY_KEYS = f"""
SELECT * FROM (
    SELECT sk_id_curr, count(*) AS n_lines, count(DISTINCT file_name) AS n_files,
        count(DISTINCT ({", ".join(CSV_SCHEMAS["application_train"].names)})) AS n_variants,
        sk_id_curr IN (SELECT sk_id_curr FROM application_train) AS already_stored
    FROM {_DELIVERED_APPLICATIONS} GROUP BY sk_id_curr)
WHERE n_lines > 1 OR already_stored
"""

UPSERT_ENTITIES = f"""
WITH winners AS (
    SELECT sk_id_curr, target, application_date FROM {_DELIVERED_APPLICATIONS}
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY file_name DESC, line_no DESC) = 1)
SELECT w.*, CASE
    WHEN a.sk_id_curr IS NULL THEN 'inserted'
    WHEN w.target IS DISTINCT FROM a.target
        OR w.application_date IS DISTINCT FROM a.application_date THEN 'updated'
    ELSE 'unchanged' END AS merge_result
FROM winners w LEFT JOIN application_train a ON a.sk_id_curr = w.sk_id_curr
UNION ALL
SELECT sk_id_curr, target, application_date, 'unchanged'
FROM application_train ANTI JOIN winners USING (sk_id_curr)
"""

EXPORT_RAW_CSV = """
SELECT sk_id_curr, nullif(credit_active, '') AS credit_active, days_credit_overdue,
    amt_credit_sum, amt_credit_sum_debt
FROM bureau
"""
