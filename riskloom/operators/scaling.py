"""Z-score standardisation that is fitted on one DataFrame and applied to others."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from riskloom.functions.arithmetic import double_literal


def summary(columns: Sequence[str]) -> str:
    """Build the SQL aggregate for fitting a scaler, which can share a pass with other aggregates."""
    stat_exprs = (
        f"array(min({c}), max({c}), avg({c}), stddev_pop({c})) AS {c}" for c in columns
    )
    return f"struct({', '.join(stat_exprs)})"


@dataclass(frozen=True)
class Scaler:
    """Stores each column's mean and population standard deviation (1 if the deviation is 0)."""

    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler | None:
        """Fit a scaler on the non-null `columns` of `df`, or return None if `df` is empty."""
        return cls.from_summary(df.selectExpr(summary(columns)).first()[0])

    @classmethod
    def from_summary(cls, stats: Row) -> Scaler | None:
        if stats[0][0] is None:
            return None
        # The computed mean of a constant column can have rounding error, so use the value itself.
        return cls(
            {
                name: (
                    (min_value, 1.0)
                    if min_value == max_value
                    else (mean, stddev or 1.0)
                )
                for name, (min_value, max_value, mean, stddev) in stats.asDict().items()
            }
        )

    def scaled(self) -> list[Column]:
        """Return the standardised columns, aliased to their original names."""
        return [
            expr(
                f"({name} - {double_literal(mean)}) / {double_literal(stddev)} AS {name}"
            )
            for name, (mean, stddev) in self.moments.items()
        ]
