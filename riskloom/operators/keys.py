"""Unique key validation. Parquet doesn't enforce key constraints, so writers check them first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

MAX_ERROR_EXAMPLES = 5


class KeyViolationError(ValueError):
    """Raised when rows to be written have a null or duplicate key."""


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null or are duplicated, each with its count in `n_rows`."""
    return _count_rows_per_key(df, key_cols).filter(
        f"n_rows > 1 OR {_null_key_predicate(key_cols)}"
    )


def summarize_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row with null and duplicate key counts, and whether the key constraint holds."""
    has_null = _null_key_predicate(key_cols)
    return _count_rows_per_key(df, key_cols).selectExpr(
        "coalesce(sum(n_rows), 0) AS n_rows",
        f"count_if(NOT {has_null}) AS n_keys",
        f"coalesce(sum(n_rows) FILTER (WHERE {has_null}), 0) AS n_null_key_rows",
        f"count_if(n_rows > 1 AND NOT {has_null}) AS n_repeated_keys",
        f"count_if(n_rows > 1 OR {has_null}) = 0 AS key_holds",
    )


def require_unique_key(
    df: DataFrame, key_cols: Sequence[str], dataset_name: str
) -> None:
    examples = (
        find_key_violations(df, key_cols).orderBy(*key_cols).take(MAX_ERROR_EXAMPLES)
    )
    if examples:
        examples_text = "; ".join(str(row.asDict()) for row in examples)
        raise KeyViolationError(
            f"{dataset_name} has null or repeated keys, such as {examples_text}"
        )


def _count_rows_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*key_cols).agg(count("*").alias("n_rows"))


def _null_key_predicate(key_cols: Sequence[str]) -> str:
    return f"({' OR '.join(f'{name} IS NULL' for name in key_cols)})"
