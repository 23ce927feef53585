"""DuckDB reference query for the final output of streaming ingestion."""

from riskloom.plans.ingestion_sql import VALIDATED_LINES

STREAM_INGEST_FILES = f"""
SELECT file_name, source_table, bool_or(header_valid) AS header_valid,
    count(*) FILTER (reason = 'sound') AS n_loaded,
    count(*) FILTER (reason NOT IN ('sound', 'not_data')) AS n_rejected,
    count(DISTINCT sk_id_curr) FILTER (reason = 'sound') AS n_applicants,
    coalesce(sum(if(source_table = 'bureau', amt_credit_sum, amt_credit))
        FILTER (reason = 'sound'), 0) AS credit_total
FROM {VALIDATED_LINES} GROUP BY file_name, source_table
"""
