"""Small DataFrames built from driver-side rows, such as the feature list or a new log entry."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.schemas import APPLICANT_ID_COL, BIGINT, conform_to_schema, build_struct

# A short list of applicant IDs, or a DataFrame of any size with an `sk_id_curr` column.
Applicants = list[int] | DataFrame


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from `rows`, filling missing fields with null.

    Using Arrow produces a relation of known size and avoids starting a Python worker.
    """
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def create_applicant_id_df(spark: SparkSession, applicants: Applicants) -> DataFrame:
    schema = build_struct(**{APPLICANT_ID_COL: BIGINT})
    if isinstance(applicants, DataFrame):
        return conform_to_schema(applicants, schema, "the list of applicants")
    return create_local_df(
        spark, [{APPLICANT_ID_COL: applicant_id} for applicant_id in applicants], schema
    )
