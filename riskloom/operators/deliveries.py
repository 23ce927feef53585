"""Validation and parsing of delivered CSV lines, where column order can vary by file."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    max_by,
    size,
    split,
    struct,
    when,
)

from riskloom.functions.arithmetic import holds
from riskloom.functions.csv_fields import ascii_lower, parse_field
from riskloom.functions.times import timestamp_literal
from riskloom.operators.skew import lookup_small_table
from riskloom.schemas import APPLICANT_ID_COL, CSV_SCHEMAS, SCHEMAS, TIMESTAMP

# Data types of the CSV columns across all sources.
COLUMN_TYPES = {
    field.name: field.dataType for schema in CSV_SCHEMAS.values() for field in schema
}

# The columns that must not be empty in the sources that have them.
REQUIRED_COLUMNS = (APPLICANT_ID_COL, "target")

FILE_KEY = ["file_name", "source_table"]
LINEAGE_COLUMNS = ["file_name", "line_no"]

# Validation statuses of lines that aren't rejected. Headers and empty lines are `NOT_DATA`.
SOUND, NOT_DATA = "sound", "not_data"


def validate_lines(lines_df: DataFrame, source: str | None = None) -> DataFrame:
    """Add typed values and a validation status (`verdict`), optionally filtering to one `source`.

    Each line is validated independently against its file's header, so a file of any size can be
    processed in parallel. Only rejected lines keep their raw text.
    """
    column_types = COLUMN_TYPES
    if source:
        lines_df = lines_df.filter(col("source_table") == source)
        column_types = {field.name: field.dataType for field in CSV_SCHEMAS[source]}
    raw_fields = {
        f"{name}_text": get("fields", f"{name}_position") for name in column_types
    }
    parsed_fields = {
        name: parse_field(col(f"{name}_text"), data_type)
        for name, data_type in column_types.items()
    }
    # The generator blocks predicate pushdown. Without it, a filter on `verdict` would be
    # rewritten to split and parse the line again for every column.
    status = explode(array(_validation_status(column_types)))
    return (
        lookup_small_table(
            lines_df, _parse_headers(lines_df, column_types), FILE_KEY, "left"
        )
        .withColumn("fields", split("line_text", ","))
        .withColumns(raw_fields)
        .withColumns({**parsed_fields, "header_valid": holds(col("header_valid"))})
        .select(
            *SCHEMAS["csv_lines"].names,
            "header_valid",
            status.alias("verdict"),
            *column_types,
        )
        .withColumn("line_text", when(is_rejected(), col("line_text")))
    )


def is_valid() -> Column:
    return col("verdict") == SOUND


def is_rejected() -> Column:
    return ~col("verdict").isin(SOUND, NOT_DATA)


def get_valid_lines(validated_df: DataFrame, source: str) -> DataFrame:
    """Return the valid lines of `source` with their typed values and lineage columns."""
    valid_df = validated_df.filter(is_valid() & (col("source_table") == source))
    return valid_df.select(*CSV_SCHEMAS[source].names, *LINEAGE_COLUMNS)


def to_raw_rows(
    validated_df: DataFrame, source: str, received_at: datetime
) -> DataFrame:
    """Convert the output of `get_valid_lines` to raw table rows with a `received_at` timestamp.

    Delivered files contain no timestamps. The table's other timestamp columns are also set to
    `received_at`, their latest possible value, so these rows never leak into earlier features.
    """
    timestamp_cols = [
        field.name for field in SCHEMAS[source] if field.dataType == TIMESTAMP
    ]
    timestamp_exprs = dict.fromkeys(
        [*timestamp_cols, "received_at"], timestamp_literal(received_at)
    )
    return get_valid_lines(validated_df, source).withColumns(timestamp_exprs)


def apply_corrections(applications_df: DataFrame) -> DataFrame:
    """Replace each applicant's rows with their last line from their last file.

    Rows without file lineage are kept unchanged unless a delivered row supersedes them.
    """
    if not set(LINEAGE_COLUMNS) <= set(applications_df.columns):
        return applications_df
    delivered_by_applicant = applications_df.filter("file_name IS NOT NULL").groupBy(
        APPLICANT_ID_COL
    )
    latest_df = delivered_by_applicant.agg(
        max_by(struct("*"), struct(*LINEAGE_COLUMNS)).alias("last")
    )
    unchanged_df = applications_df.filter("file_name IS NULL").join(
        latest_df, APPLICANT_ID_COL, "left_anti"
    )
    return latest_df.select("last.*").unionByName(unchanged_df)


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the data lines that failed validation, each with its rejection `reason`."""
    rejected_df = validated_df.filter(is_rejected()).withColumnRenamed(
        "verdict", "reason"
    )
    return rejected_df.select(*SCHEMAS["quarantine"].names)


def _validation_status(columns: Collection[str]) -> Column:
    missing_value_checks = [
        col(f"{name}_text") == "" for name in REQUIRED_COLUMNS if name in columns
    ]
    parse_error_checks = [
        expr(f"{name}_text != '' AND {name} IS NULL") for name in columns
    ]
    return (
        when((col("line_no") <= 1) | (col("line_text") == ""), NOT_DATA)
        .when(~col("header_valid"), "bad_header")
        .when(size("fields") != col("n_fields"), "field_count")
        .when(reduce(or_, missing_value_checks), "missing_value")
        .when(reduce(or_, parse_error_checks), "bad_value")
        .otherwise(SOUND)
    )


def _parse_headers(lines_df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return the header validity and column positions of each file that has a first line.

    Positions are zero-based, and null for columns that are not in the source's schema.
    """
    expected_columns = coalesce(
        *(
            when(col("source_table") == source, lit(schema.names))
            for source, schema in CSV_SCHEMAS.items()
        )
    )
    headers_df = lines_df.filter(col("line_no") == 1).select(
        *FILE_KEY,
        split(ascii_lower(col("line_text")), ",").alias("names"),
        expected_columns.alias("expected"),
    )
    header_valid_sql = (
        "forall(expected, wanted -> size(filter(names, name -> name = wanted)) = 1)"
    )
    return headers_df.selectExpr(
        *FILE_KEY,
        "size(names) AS n_fields",
        f"{header_valid_sql} AS header_valid",
        *(
            f"if(array_contains(expected, '{name}'), int(array_position(names, '{name}')) - 1,"
            f" NULL) AS {name}_position"
            for name in columns
        ),
    )
