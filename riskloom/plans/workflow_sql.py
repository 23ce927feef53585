"""DuckDB SQL equivalent of the workflow's ingest stage."""

from riskloom.schemas import RAW_TABLES

STORE_RAW_TABLES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows FROM {table}"
    for table in RAW_TABLES
)
