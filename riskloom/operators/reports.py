"""Helpers for aggregating and reshaping small report DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, collect_list, expr, inline, lit, struct

from riskloom.schemas import FEATURES, STRING, build_struct
from riskloom.sources.literals import create_local_df


def alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Alias each column or SQL expression with its key in `columns`."""
    return [
        expr(f"{column} AS {name}") if isinstance(column, str) else column.alias(name)
        for name, column in columns.items()
    ]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_rows(
    df: DataFrame,
    label_col: str,
    aggs_by_label: Mapping[str, Mapping[str, Column | str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute one row of aggregates per label in a single pass, with the label in `label_col`.

    Without `by`, every label produces a row even if `df` is empty.
    """
    structs = [
        struct(lit(label).alias(label_col), *alias_columns(aggs))
        for label, aggs in aggs_by_label.items()
    ]
    aggregated_df = df.groupBy(*by).agg(array(*structs).alias("entries"))
    return aggregated_df.select(*by, inline("entries"))


def with_overall_aggregates(report: DataFrame, **aggs: Column) -> DataFrame:
    """Add aggregates computed over the whole `report` to each of its rows.

    Use only for reports whose row count is independent of data size, such as one row per feature.
    """
    aggregated_df = report.agg(
        collect_list(struct(*report.columns)).alias("rows"), *alias_columns(aggs)
    )
    return aggregated_df.select(inline("rows"), *aggs)


def fill_missing_rows(
    report: DataFrame, label_col: str, labels: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return `report` with a row for each of `labels`, filling missing `count_cols` with 0."""
    label_rows = [{label_col: label} for label in labels]
    labels_df = create_local_df(
        report.sparkSession, label_rows, build_struct(**{label_col: STRING})
    )
    return labels_df.join(report, label_col, "left").fillna(0, list(count_cols))


def fill_missing_feature_rows(report: DataFrame, *count_cols: str) -> DataFrame:
    return fill_missing_rows(report, "feature", FEATURES, count_cols)
