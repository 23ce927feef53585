"""A fixed scoring rule over leverage, arrears, active loans and approval history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from riskloom.functions.arithmetic import holds, safe_divide, sigmoid
from riskloom.operators.distribution import ALL, column_distributions
from riskloom.schemas import APPLICANT_ID_COL
from riskloom.session import checkpoint

# The rule's coefficients and thresholds.
LEVERAGE_WEIGHT = 0.55
ARREARS_WEIGHT = 0.35
APPROVAL_WEIGHT = -1.1
LEVERAGE_OR_LOANS_WEIGHT = 1.4
ARREARS_OR_BURDEN_WEIGHT = 1.1
INTERCEPT = -3.6
ACTIVE_LOANS_THRESHOLD = 2
OVERDUE_DAYS_THRESHOLD = 15

# Values imputed for applicants without a history.
NO_HISTORY_DEFAULTS = {
    "num_active_loans": 0,
    "avg_days_credit_overdue": 0.0,
    "approval_rate": 0.5,
}

LEVERAGE = "credit_income_ratio"
BURDEN = "annuity_income_ratio"
ARREARS = "avg_days_credit_overdue"


def compute_rule_scores(features: DataFrame) -> DataFrame:
    """Compute each applicant's `risk_score` and default `probability` relative to all input rows.

    Both are null if leverage is null, or if leverage or arrears has zero variance.
    """
    input_df = checkpoint(
        features.select(
            APPLICANT_ID_COL, LEVERAGE, BURDEN, *NO_HISTORY_DEFAULTS
        ).fillna(NO_HISTORY_DEFAULTS)
    )
    stats = _compute_summary_stats(input_df)

    def get_stat(column: str, stat_name: str) -> Column:
        return lit(stats.get(column, {}).get(stat_name)).cast("double")

    def z_score(column: str) -> Column:
        return safe_divide(
            col(column) - get_stat(column, "mean"), get_stat(column, "deviation")
        )

    def is_above_median(column: str) -> Column:
        return holds(col(column) > get_stat(column, "median"))

    leverage_xor_loans = is_above_median(LEVERAGE) != (
        col("num_active_loans") >= ACTIVE_LOANS_THRESHOLD
    )
    arrears_xor_burden = (col(ARREARS) > OVERDUE_DAYS_THRESHOLD) != is_above_median(
        BURDEN
    )
    risk_score = (
        LEVERAGE_WEIGHT * z_score(LEVERAGE)
        + ARREARS_WEIGHT * z_score(ARREARS)
        + APPROVAL_WEIGHT * col("approval_rate")
        + LEVERAGE_OR_LOANS_WEIGHT * leverage_xor_loans.cast("int")
        + ARREARS_OR_BURDEN_WEIGHT * arrears_xor_burden.cast("int")
    )
    return input_df.select(
        APPLICANT_ID_COL,
        risk_score.alias("risk_score"),
        sigmoid(INTERCEPT + risk_score).alias("probability"),
    )


def _compute_summary_stats(input_df: DataFrame) -> dict[str, dict[str, float]]:
    """Return the mean, sample standard deviation and exact median of each input with values."""
    summary = (
        column_distributions(input_df, [LEVERAGE, BURDEN, ARREARS])
        .groupBy("feature")
        .agg(
            ALL.mean().alias("mean"),
            ALL.deviation(lost_degrees=1).alias("deviation"),
            ALL.quantile(0.5).alias("median"),
        )
    )
    return {row.feature: row.asDict() for row in summary.collect()}
