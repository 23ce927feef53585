"""Split applicants by application date into early and late periods for comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile, unix_date, when

PERIOD = "period"
EARLY, LATE = "early", "late"


def split_day(applicants: DataFrame, quantile: float) -> float | None:
    """Return the interpolated application date quantile in epoch days, or None without dates.

    The aggregation buffer holds one counter per calendar day, regardless of the applicant count.
    """
    if not 0 <= quantile <= 1:
        raise ValueError(f"the split quantile must lie between 0 and 1, not {quantile}")
    (epoch_day,) = applicants.agg(
        percentile(unix_date("application_date"), quantile)
    ).first()
    # Round so that floating-point error can't move a whole-day split to just before that day.
    return None if epoch_day is None else round(epoch_day, 6)


def with_period(applicants: DataFrame, quantile: float) -> DataFrame:
    """Add `period` and `split_day` columns, dropping applicants with a null application date."""
    cutoff = lit(split_day(applicants, quantile)).cast("double")
    period = when(unix_date("application_date") <= cutoff, EARLY).otherwise(LATE)
    dated_df = applicants.filter(col("application_date").isNotNull())
    return dated_df.withColumns({PERIOD: period, "split_day": cutoff})


def is_early() -> Column:
    return col(PERIOD) == EARLY


def is_late() -> Column:
    return col(PERIOD) == LATE
