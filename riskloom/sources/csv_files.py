"""CSV I/O: strict typed reads, lossless exports, and line-level reads for validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    replace,
    substring,
    url_decode,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructType

from riskloom.functions.csv_fields import null_if_missing, parse_integer
from riskloom.operators.skew import lookup_small_table
from riskloom.schemas import (
    DOUBLE,
    RAW_TABLES,
    SCHEMAS,
    STRING,
    quoted_col,
    build_struct,
)
from riskloom.session import checkpoint
from riskloom.sources.files import Files

# RFC 4180 quoting, preserving leading and trailing whitespace in fields.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files aren't splittable across tasks, so cap the size of each exported file.
ROWS_PER_EXPORT_FILE = 2_000_000


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read well-formed CSV files that share a header, casting columns to `schema` by name.

    Undeclared columns are read as strings. Common missing-value markers, such as `NA` and `NaN`,
    become null, and integers may end in `.0`. A type mismatch, an infinite value or a mismatched
    header fails the job; use `read_lines` for files that may contain malformed lines.
    """
    declared_types = {field.name: field.dataType for field in schema}
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    raw_df = _build_strict_reader(
        spark, build_struct(**dict.fromkeys(header, STRING))
    ).csv(path)
    return raw_df.select(
        *(
            _cast_or_fail(name, declared_types.get(name.lower(), STRING))
            for name in header
        )
    )


def write_export(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory of CSV files, each with an uppercase header."""
    (
        df.toDF(*(name.upper() for name in df.columns))
        .write.options(**CSV_OPTIONS, lineSep="\n", emptyValue="")
        .option("maxRecordsPerFile", ROWS_PER_EXPORT_FILE)
        .csv(path)
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_export`. Lossless, except that empty strings become null."""
    return (
        _build_strict_reader(spark, schema)
        .options(multiLine="true", lineSep="\n")
        .csv(path)
    )


def find_input_patterns(files: Files, root: str) -> list[str]:
    """Return the raw table globs (`<table>.csv`, `<table>/*.csv`) that match at least one file."""
    patterns = [
        f"{root}/{table}{suffix}"
        for table in RAW_TABLES
        for suffix in (".csv", "/*.csv")
    ]
    return [pattern for pattern in patterns if files.last_name(pattern)]


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the input CSV files under `root` as one row per line."""
    files = Files(spark)
    patterns = find_input_patterns(files, root)
    if not patterns:
        raise FileNotFoundError(f"{root} holds no CSV files of {', '.join(RAW_TABLES)}")
    return add_line_numbers(
        _add_file_metadata(spark.read.text(patterns), files.qualified(root))
    )


def stream_lines(
    spark: SparkSession, root: str, files_per_batch: int | None
) -> DataFrame:
    """Stream lines from new `<table>/*.csv` files. Apply `add_line_numbers` to each micro-batch."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    text_df = reader.text(f"{root}/{{{','.join(RAW_TABLES)}}}/*.csv")
    return _add_file_metadata(text_df, Files(spark).qualified(root))


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add per-file line numbers without shuffling a whole file into a single task.

    Each task reads its split in order, so a line's number is its position within the split plus
    the line count of the file's preceding splits.
    """
    split_key = ["file_name", "split_start"]
    indexed_df = checkpoint(lines_df.withColumn("place", monotonically_increasing_id()))
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = (
        indexed_df.groupBy(*split_key)
        .agg(count("*").alias("n_lines"), F.max("place").alias("last_place"))
        .select(*split_key, (cumulative_lines - col("last_place")).alias("shift"))
    )
    return (
        lookup_small_table(indexed_df, offsets_df, split_key)
        .withColumn("line_no", col("place") + col("shift"))
        .withColumn("source_table", regexp_extract("file_name", r"^\w+", 0))
        .select(*SCHEMAS["csv_lines"].names)
    )


def _add_file_metadata(text_df: DataFrame, root: str) -> DataFrame:
    """Return each line with its file path relative to `root` and its split's byte offset."""
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return text_df.select(
        substring(path, len(root) + 2, length(path)).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def _cast_or_fail(name: str, data_type: DataType) -> Column:
    raw_value = null_if_missing(quoted_col(name))
    value = raw_value.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        value = coalesce(value, parse_integer(raw_value, data_type))
    elif data_type == DOUBLE:
        value = when(F.abs(value) < float("inf"), value)
    error_message = concat(
        lit(f"{name} has a value that is no {data_type.simpleString()}: "), raw_value
    )
    return coalesce(
        value, when(raw_value.isNotNull(), raise_error(error_message))
    ).alias(name)


def _build_strict_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    return spark.read.schema(schema).options(
        **CSV_OPTIONS, mode="FAILFAST", enforceSchema="false"
    )
