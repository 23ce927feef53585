"""Exact empirical distributions, the basis of all quantiles, ranking metrics and drift tests.

`compute_distribution` aggregates to one row per group and distinct value, so ties add no cost,
and computes cumulative counts. These are computed in chunks, so no group has to fit into one
task. Every statistic is then an ordinary aggregate over the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    lag,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    when,
)

from riskloom.functions.arithmetic import coalesce_zero, safe_divide
from riskloom.operators.chunks import (
    CHUNK,
    with_cross_chunk_aggregates,
    chunk_all_keys,
    chunk_window,
)
from riskloom.operators.reports import alias_columns

VALUE = "value"
PREVIOUS_VALUE = "previous_value"


@dataclass(frozen=True)
class Sample:
    """One of the samples in a distribution, such as the early period or defaulted applicants.

    Properties are row-level column expressions on the distribution. Methods are aggregates over
    a group of its rows: `df.groupBy("feature").agg(early.mean(), late.quantile(0.5))`.
    """

    name: str

    @property
    def at(self) -> Column:
        """The number of sample rows equal to this value."""
        return col(self.name)

    @property
    def up_to(self) -> Column:
        """The cumulative count of sample rows at or below this value."""
        return col(f"{self.name}_up_to")

    @property
    def below(self) -> Column:
        return self.up_to - self.at

    @property
    def total(self) -> Column:
        """The total number of sample rows in the group."""
        return col(f"{self.name}_total")

    @property
    def at_least(self) -> Column:
        return self.total - self.below

    @property
    def mean_rank(self) -> Column:
        """The one-based average rank of the rows tied at this value."""
        return self.below + (self.at + 1) / 2

    @property
    def offset(self) -> Column:
        """This value minus the sample mean."""
        return col(VALUE) - safe_divide(f"{self.name}_sum", self.total)

    def size(self) -> Column:
        return F.sum(self.at)

    def distinct_values(self) -> Column:
        return count_if(self.at > 0)

    def smallest(self) -> Column:
        return F.min(when(self.at > 0, col(VALUE)))

    def greatest(self) -> Column:
        return F.max(when(self.at > 0, col(VALUE)))

    def mean(self) -> Column:
        return safe_divide(F.sum(self.at * col(VALUE)), self.size())

    def deviation(self, lost_degrees: int = 0) -> Column:
        """Return the standard deviation: population by default, sample with `lost_degrees=1`."""
        centered_value = self.offset
        sum_of_squares = when(
            self.distinct_values() > 1, F.sum(self.at * centered_value * centered_value)
        )
        degrees_of_freedom = when(
            self.size() > lost_degrees, self.size() - lost_degrees
        )
        return sqrt(coalesce_zero(sum_of_squares) / degrees_of_freedom)

    def quantile(self, q: float) -> Column:
        """Return the quantile, linearly interpolated at zero-based position `q * (n - 1)`."""
        position = q * (self.total - 1)
        lower, upper = (
            F.min(when((self.at > 0) & (self.up_to > rank), col(VALUE)))
            for rank in (floor(position), ceil(position))
        )
        return lower + (upper - lower) * F.max(position - floor(position))

    def mode(self) -> Column:
        """Return the most frequent value, choosing the smallest on a tie."""
        return F.min(when(self.at == col(f"{self.name}_most"), col(VALUE)))


ALL = Sample("n_rows")


def compute_distribution(
    df: DataFrame,
    by: Sequence[str],
    samples: dict[Sample, Column],
    extra_counts: dict[str, Column] | None = None,
) -> DataFrame:
    """Compute each sample's distribution of `value`, grouped by the non-null columns `by`.

    `samples` maps each sample to the condition that selects its rows. `extra_counts` holds
    additional conditions that are only counted per value. Null values are excluded.
    """
    conditions = {
        **{sample.name: condition for sample, condition in samples.items()},
        **(extra_counts or {}),
    }
    counts_df = (
        df.filter(col(VALUE).isNotNull())
        .groupBy(*by, VALUE)
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    earlier_aggs = {f"{sample.name}_up_to": (F.sum, sample.at) for sample in samples}
    overall_aggs = {}
    for sample in samples:
        overall_aggs[f"{sample.name}_total"] = (F.sum, sample.at)
        overall_aggs[f"{sample.name}_sum"] = (F.sum, sample.at * col(VALUE))
        overall_aggs[f"{sample.name}_most"] = (F.max, sample.at)
    chunked_df = with_cross_chunk_aggregates(
        chunk_all_keys(counts_df, by, [VALUE]),
        by,
        earlier=earlier_aggs | {PREVIOUS_VALUE: (F.max, col(VALUE))},
        overall=overall_aggs,
    )
    value_window = chunk_window(by, [VALUE])
    running_window = value_window.rowsBetween(Window.unboundedPreceding, 0)
    cumulative_counts = {
        name: coalesce_zero(name) + F.sum(count).over(running_window)
        for name, (_, count) in earlier_aggs.items()
    }
    previous_value = coalesce(lag(VALUE).over(value_window), PREVIOUS_VALUE)
    return chunked_df.withColumns(
        {**cumulative_counts, PREVIOUS_VALUE: previous_value}
    ).drop(CHUNK)


def value_distribution(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the distribution of `value` for a single sample, `ALL`."""
    return compute_distribution(df, by, {ALL: lit(True)})


def column_distributions(
    df: DataFrame, columns: Sequence[str], samples: dict[Sample, Column] | None = None
) -> DataFrame:
    """Compute the distribution of each of the numeric `columns`, with its name in `feature`."""
    values_df = unpivot_features(df, columns)
    return with_feature_names(
        compute_distribution(values_df, ["feature"], samples or {ALL: lit(True)}),
        columns,
    )


def unpivot_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot `columns` into rows of `feature` (the column index) and `value`.

    Indices are cheaper than names to hash, shuffle and sort. `with_feature_names` restores names.
    """
    exploded = posexplode(array(*columns).cast("array<double>"))
    passthrough_cols = [
        name for name in df.columns if name not in (*columns, "feature", VALUE)
    ]
    return df.select(*passthrough_cols, exploded.alias("feature", VALUE))


def with_feature_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumn("feature", lit(list(columns))[col("feature")])


def approximate_distribution(
    df: DataFrame, by: Sequence[str], samples: dict[Sample, Column], max_error: float
) -> DataFrame:
    """Approximate `compute_distribution` in a single pass that shuffles only quantile sketches.

    Each sample is represented by evenly spaced quantiles whose CDF is within `max_error` of the
    exact CDF. Half of the error comes from the spacing and half from the sketch's deterministic
    rank guarantee. `<sample>_rows` holds the exact sample size.
    """
    if not 0 < max_error < 1:
        raise ValueError(f"a sketch's error must lie between 0 and 1, not {max_error}")
    n_quantiles = math.ceil(1 / max_error)
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    sample_sizes = {
        f"{sample.name}_rows": count_if(condition)
        for sample, condition in samples.items()
    }
    quantiles = {
        sample.name: percentile_approx(
            when(condition, col(VALUE)), probabilities, 2 * n_quantiles
        )
        for sample, condition in samples.items()
    }
    sketches_df = (
        df.filter(col(VALUE).isNotNull())
        .groupBy(*by)
        .agg(*alias_columns(sample_sizes | quantiles))
    )
    group_cols = [*by, *sample_sizes]
    stack_args = ", ".join(f"'{name}', {name}" for name in quantiles)
    # Unlike `unpivot`, `stack` preserves partitioning, so the steps below need no further shuffle.
    counts_df = (
        sketches_df.selectExpr(
            *group_cols, f"stack({len(samples)}, {stack_args}) AS (sample, quantiles)"
        )
        .select(*group_cols, "sample", explode("quantiles").alias(VALUE))
        .groupBy(*group_cols, VALUE)
        .agg(*(count_if(col("sample") == s.name).alias(s.name) for s in samples))
    )
    # Each group now has a bounded number of rows, so the window needs no chunking.
    group_window = Window.partitionBy(*by)
    return counts_df.select(
        "*",
        *alias_columns(
            {
                f"{s.name}_up_to": F.sum(s.at).over(group_window.orderBy(VALUE))
                for s in samples
            }
        ),
        *alias_columns(
            {f"{s.name}_total": F.sum(s.at).over(group_window) for s in samples}
        ),
    )


def kolmogorov_smirnov(a: Sample, b: Sample) -> Column:
    """Return the maximum absolute difference between two CDFs, or null if a sample is empty."""
    return F.max(_abs_proportion_difference(a.up_to, a.total, b.up_to, b.total))


def wasserstein(a: Sample, b: Sample) -> Column:
    """Return the area between two CDFs, or null if a sample is empty."""
    width = coalesce_zero(col(VALUE) - col(PREVIOUS_VALUE))
    return F.sum(width * _abs_proportion_difference(a.below, a.total, b.below, b.total))


def _abs_proportion_difference(
    count_a: Column, total_a: Column, count_b: Column, total_b: Column
) -> Column:
    # Divide only once so that a difference such as 3/10 - 2/10 exactly equals a threshold of 0.1.
    total_a = total_a.cast("double")
    total_b = total_b.cast("double")
    return safe_divide(F.abs(count_a * total_b - count_b * total_a), total_a * total_b)
