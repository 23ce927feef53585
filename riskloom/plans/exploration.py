"""Jobs that profile and explore the raw tables."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    last_day,
    lit,
    when,
)
from pyspark.sql.types import StructField

from riskloom.defaults import AS_OF
from riskloom.functions.arithmetic import coalesce_zero, percentage, safe_divide
from riskloom.functions.times import month_start
from riskloom.operators.ranking import is_labelled
from riskloom.operators.reports import (
    aggregate_rows,
    union_by_name,
    with_overall_aggregates,
)
from riskloom.schemas import (
    APPLICANT_ID_COL,
    APPLICATION,
    BUREAU,
    FEATURE_GROUPS,
    PREVIOUS,
    RAW_TABLES,
    STRING,
)
from riskloom.session import run_concurrently
from riskloom.sources.catalog import Catalog, Folders

log = logging.getLogger(__name__)

YEARLY_COVERAGE = """
WITH application AS (
    SELECT sk_id_curr, max_by(credit_income_ratio, feature_timestamp) AS credit_income_ratio
    FROM features_application
    WHERE feature_timestamp <= CAST(:as_of AS TIMESTAMP_NTZ)
    GROUP BY sk_id_curr
), bureau_history AS (
    SELECT DISTINCT sk_id_curr
    FROM features_bureau_history
    WHERE feature_timestamp <= CAST(:as_of AS TIMESTAMP_NTZ)
), previous_loans AS (
    SELECT DISTINCT sk_id_curr
    FROM features_previous_loans
    WHERE feature_timestamp <= CAST(:as_of AS TIMESTAMP_NTZ)
)
SELECT year(application_date) AS application_year,
    count(*) AS n_applicants,
    count_if(target = 1) AS n_defaults,
    count(application.sk_id_curr) AS n_with_application,
    count(bureau_history.sk_id_curr) AS n_with_bureau,
    count(previous_loans.sk_id_curr) AS n_with_previous,
    avg(credit_income_ratio) AS mean_credit_income_ratio
FROM entities
LEFT JOIN application ON application.sk_id_curr = entities.sk_id_curr
LEFT JOIN bureau_history ON bureau_history.sk_id_curr = entities.sk_id_curr
LEFT JOIN previous_loans ON previous_loans.sk_id_curr = entities.sk_id_curr
WHERE application_date IS NOT NULL
GROUP BY application_year
"""


class NotAQueryError(ValueError):
    """Raised when a SQL statement is malformed or is not a read-only query."""


def explore_raw_tables(spark: SparkSession, data: Folders) -> DataFrame:
    """Report each raw table's shape and the percentage of missing values per column.

    Empty strings count as missing, since CSV can't distinguish them from null. Also logs the target
    distribution and the monthly application counts.
    """
    class_counts, monthly_counts = run_concurrently(
        spark,
        [
            lambda: class_balance(spark, data).collect(),
            lambda: applications_per_month(spark, data).collect(),
        ],
    )
    for row in sorted(class_counts):
        log.info(
            "target %d: %d applicants, share %.4f",
            row.target,
            row.n_applicants,
            row.share,
        )
    for row in sorted(monthly_counts):
        log.info("month ending %s: %d applications", row.month_end, row.n_applications)
    tables = Catalog(spark, data)
    missing_counts = union_by_name(
        _count_missing_values(name, tables.read_all_columns(name))
        for name in RAW_TABLES
    )
    return missing_counts.withColumn(
        "missing_pct", percentage(col("n_missing"), col("n_rows"))
    )


def class_balance(spark: SparkSession, data: Folders) -> DataFrame:
    """Report the target distribution and the class weights that the two models derive from it.

    Defaults are rare, so both models upweight them. `balanced_weight`, for the baseline, gives each
    class the same total weight. `tree_weight` is negatives / positives for a default, otherwise 1.
    """
    target = col("target")
    class_size = col("n_applicants")
    class_counts = (
        Catalog(spark, data)
        .entities()
        .filter(target.isNotNull())
        .groupBy(target)
        .agg(count("*").alias("n_applicants"))
    )
    counts_with_totals = with_overall_aggregates(
        class_counts,
        n_all=F.sum(class_size),
        n_classes=count("*"),
        n_negative=coalesce_zero(F.sum(when(target == 0, class_size))),
    )
    return counts_with_totals.select(
        target,
        class_size,
        (class_size / col("n_all")).alias("share"),
        (col("n_all") / (col("n_classes") * class_size)).alias("balanced_weight"),
        when(target == 1, col("n_negative") / class_size)
        .otherwise(1.0)
        .alias("tree_weight"),
    )


def applications_per_month(spark: SparkSession, data: Folders) -> DataFrame:
    """Compute the application count and default rate per month, including empty months.

    Gaps in the source data therefore appear as zero counts. Each month is identified by its last
    day. Applications with a null date are excluded.
    """
    counts = (
        Catalog(spark, data)
        .entities()
        .filter(col("application_date").isNotNull())
        .groupBy(month_start("application_date").alias("month"))
        .agg(
            count("*").alias("n_applications"),
            count_if(is_labelled()).alias("n_labelled"),
            count_if(col("target") == 1).alias("n_positive"),
        )
    )
    calendar = counts.selectExpr(
        "sequence(min(month), max(month), INTERVAL 1 MONTH) AS months"
    )
    return (
        calendar.select(explode("months").alias("month"))
        .join(counts, "month", "left")
        .select(
            last_day("month").alias("month_end"),
            coalesce_zero("n_applications").alias("n_applications"),
            coalesce_zero("n_labelled").alias("n_labelled"),
            safe_divide("n_positive", "n_labelled").alias("positive_rate"),
        )
    )


def key_coverage_report(spark: SparkSession, data: Folders) -> DataFrame:
    """Report join key coverage between the applicants and each history and feature table.

    Counts null IDs, unknown IDs and applicants without rows, and reports the most frequent ID. All
    tables are counted per ID in a single aggregation, which avoids a skewed join on that hot key.
    """
    tables = Catalog(spark, data)
    child_tables = [
        BUREAU.source,
        PREVIOUS.source,
        *(group.table for group in FEATURE_GROUPS),
    ]
    table_names = [APPLICATION.source, *child_tables]
    rows_per_id = (
        union_by_name(
            tables.read(name).select(APPLICANT_ID_COL, lit(name).alias("source"))
            for name in table_names
        )
        .groupBy(APPLICANT_ID_COL)
        .agg(*(expr(f"count_if(source = '{name}') AS {name}") for name in table_names))
    )
    return aggregate_rows(
        rows_per_id,
        "table_name",
        {name: _build_coverage_aggregates(name) for name in child_tables},
    )


def run_sql(
    spark: SparkSession,
    data: Folders,
    *,
    statement: str,
    parameters: dict | None = None,
) -> DataFrame:
    """Run a Spark SQL query over the tables, binding `parameters` to markers such as `:id`.

    Parameters are bound as values and never parsed as SQL. Non-query statements are rejected.
    """
    Catalog(spark, data).create_views()
    try:
        # Only queries are valid inside parentheses, so commands fail to parse before they can run.
        return spark.sql(f"(\n{statement.rstrip().rstrip(';')}\n)", parameters)
    except ParseException as error:
        raise NotAQueryError(f"this isn't a single read-only query: {error}") from error


def yearly_store_coverage(
    spark: SparkSession, data: Folders, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the applicants covered by each feature table per application year, using `run_sql`."""
    parameters = {"as_of": as_of.isoformat()}
    return run_sql(spark, data, statement=YEARLY_COVERAGE, parameters=parameters)


def _count_missing_values(table_name: str, rows: DataFrame) -> DataFrame:
    def build_aggregates(field: StructField) -> dict[str, str]:
        value = (
            f"nullif(`{field.name}`, '')"
            if field.dataType == STRING
            else f"`{field.name}`"
        )
        return {"n_rows": "count(*)", "n_missing": f"count(*) - count({value})"}

    column_counts = aggregate_rows(
        rows, "column_name", {f.name: build_aggregates(f) for f in rows.schema}
    )
    return column_counts.select(
        lit(table_name).alias("table_name"),
        "column_name",
        "n_rows",
        lit(len(rows.columns)).alias("n_columns"),
        "n_missing",
    )


def _build_coverage_aggregates(table: str) -> dict[str, str]:
    is_unknown = f"{APPLICANT_ID_COL} IS NOT NULL AND {APPLICATION.source} = 0"
    is_present = f"{APPLICANT_ID_COL} IS NOT NULL AND {table} > 0"
    top_key = f"min(struct(-{table} AS rarity, {APPLICANT_ID_COL})) FILTER (WHERE {is_present})"
    return {
        "n_rows": f"coalesce(sum({table}), 0)",
        "n_null_id_rows": f"coalesce(sum({table}) FILTER (WHERE {APPLICANT_ID_COL} IS NULL), 0)",
        "n_unknown_rows": f"coalesce(sum({table}) FILTER (WHERE {is_unknown}), 0)",
        "n_unknown_ids": f"count_if({table} > 0 AND {is_unknown})",
        "n_applicants_without": f"count_if({table} = 0 AND {APPLICATION.source} > 0)",
        "top_id": f"({top_key}).{APPLICANT_ID_COL}",
        "top_id_rows": f"coalesce(-({top_key}).rarity, 0)",
    }
