"""Compute the three feature groups from raw tables.

History features are split into additive aggregates, which can be merged across tasks, months or
micro-batches, and the formulas that derive features from them. This lets batch builds, backfills
and streaming jobs share one definition.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_if

from riskloom.defaults import AS_OF
from riskloom.functions.arithmetic import coalesce_zero, safe_divide
from riskloom.functions.times import start_of_day, month_start, timestamp_literal
from riskloom.operators.skew import lookup
from riskloom.schemas import (
    APPLICANT_ID_COL,
    APPLICATION,
    BUREAU,
    FEATURE_GROUPS,
    PREVIOUS,
    SNAPSHOT_TIME_COL,
    FeatureGroup,
    conform_to_schema,
    require_columns,
)

# Status values counted by the features. The raw values must match exactly.
ACTIVE = "Active"
APPROVED = "Approved"
REFUSED = "Refused"


@dataclass(frozen=True)
class HistoryFeatureSpec:
    """Defines how to aggregate each applicant's raw records into a feature group.

    `totals` are additive aggregates of `inputs`, from which `formulas` derive the other features.
    `known_at` names the column holding the time a record became available to the lender.
    """

    group: FeatureGroup
    inputs: tuple[str, ...]
    known_at: str
    totals: Callable[[], dict[str, Column]]
    formulas: Callable[[], dict[str, Column]]

    def add_up(
        self, records: DataFrame, *group_cols: Column, **extra_aggs: Column
    ) -> DataFrame:
        """Compute the totals and `extra_aggs` by applicant and `group_cols`, dropping null IDs."""
        require_columns(records, (APPLICANT_ID_COL, *self.inputs), self.group.source)
        aggregates = {**self.totals(), **extra_aggs}
        return (
            records.filter(col(APPLICANT_ID_COL).isNotNull())
            .groupBy(APPLICANT_ID_COL, *group_cols)
            .agg(*(column.alias(name) for name, column in aggregates.items()))
        )

    def snapshots(self, totals: DataFrame, snapshot_time: Column) -> DataFrame:
        """Derive snapshots from `totals` and conform them to the group's schema."""
        snapshots_df = totals.withColumns(
            {**self.formulas(), SNAPSHOT_TIME_COL: snapshot_time}
        )
        return conform_to_schema(snapshots_df, self.group.schema, self.group.table)

    def compute(self, records: DataFrame, as_of: datetime) -> DataFrame:
        """Build one snapshot with timestamp `as_of` for each applicant with records."""
        return self.snapshots(self.add_up(records), timestamp_literal(as_of))

    def known_by(self, records: DataFrame, cutoffs: DataFrame) -> DataFrame:
        """Compute point-in-time features from the records known by each applicant's `cutoff`."""
        require_columns(
            records, (APPLICANT_ID_COL, self.known_at, *self.inputs), self.group.source
        )
        input_df = records.select(APPLICANT_ID_COL, self.known_at, *self.inputs)
        known_df = lookup(input_df, cutoffs, [APPLICANT_ID_COL]).filter(
            col(self.known_at) <= col("cutoff")
        )
        totals = self.add_up(known_df, cutoff=F.max("cutoff"))
        return self.snapshots(totals, col("cutoff"))

    def monthly(self, records: DataFrame) -> DataFrame:
        """Build a cumulative snapshot per applicant after each month with new records."""
        require_columns(records, [self.known_at], self.group.source)
        next_month_start = start_of_day(
            add_months(month_start(self.known_at), 1)
        ).alias("month_over")
        totals = self.add_up(
            records.filter(col(self.known_at).isNotNull()), next_month_start
        )
        # Aggregation leaves at most one row per applicant and month, even for hot keys.
        cumulative_window = Window.partitionBy(APPLICANT_ID_COL).orderBy("month_over")
        running_totals = totals.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in self.totals()}
        )
        return self.snapshots(running_totals, col("month_over"))


BUREAU_FEATURES = HistoryFeatureSpec(
    BUREAU,
    inputs=(
        "credit_active",
        "days_credit_overdue",
        "amt_credit_sum",
        "amt_credit_sum_debt",
    ),
    known_at="received_at",
    totals=lambda: {
        "num_prior_loans": count("*"),
        "num_active_loans": count_if(col("credit_active") == ACTIVE),
        "overdue_days": F.sum("days_credit_overdue"),
        "overdue_reports": count("days_credit_overdue"),
        "debt": F.sum("amt_credit_sum_debt"),
        "credit": F.sum("amt_credit_sum"),
    },
    formulas=lambda: {
        "avg_days_credit_overdue": safe_divide("overdue_days", "overdue_reports"),
        "total_debt_to_credit_ratio": safe_divide(coalesce_zero("debt"), "credit"),
    },
)

PREVIOUS_FEATURES = HistoryFeatureSpec(
    PREVIOUS,
    inputs=("name_contract_status", "amt_application"),
    known_at="decided_at",
    totals=lambda: {
        "num_previous_applications": count("*"),
        "num_approved": count_if(col("name_contract_status") == APPROVED),
        "num_refused": count_if(col("name_contract_status") == REFUSED),
        "amount": F.sum("amt_application"),
        "amounts_given": count("amt_application"),
    },
    formulas=lambda: {
        "approval_rate": safe_divide("num_approved", "num_previous_applications"),
        "avg_amt_application": safe_divide("amount", "amounts_given"),
    },
)


def income_ratios() -> dict[str, Column]:
    return {
        "credit_income_ratio": safe_divide("amt_credit", "amt_income_total"),
        "annuity_income_ratio": safe_divide("amt_annuity", "amt_income_total"),
    }


def build_application_snapshots(applications: DataFrame, as_of: datetime) -> DataFrame:
    """Build one snapshot with timestamp `as_of` for each application."""
    ratios = income_ratios()
    passthrough_cols = [name for name in APPLICATION.columns if name not in ratios]
    require_columns(
        applications, (APPLICANT_ID_COL, *passthrough_cols), APPLICATION.source
    )
    snapshots_df = applications.withColumns(
        {**ratios, SNAPSHOT_TIME_COL: timestamp_literal(as_of)}
    )
    return conform_to_schema(snapshots_df, APPLICATION.schema, APPLICATION.table)


def build_group_snapshots(
    group: FeatureGroup, raw_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Build a group's snapshots with timestamp `as_of` from all rows of its raw table."""
    if group == APPLICATION:
        return build_application_snapshots(raw_df, as_of)
    return {BUREAU: BUREAU_FEATURES, PREVIOUS: PREVIOUS_FEATURES}[group].compute(
        raw_df, as_of
    )


def build_all_snapshots(
    read_raw_table: Callable[[str], DataFrame], as_of: datetime
) -> dict[FeatureGroup, DataFrame]:
    """Build snapshots for every group, loading each source by name with `read_raw_table`."""
    return {
        group: build_group_snapshots(group, read_raw_table(group.source), as_of)
        for group in FEATURE_GROUPS
    }


def compute_features_from_raw(read_raw_table: Callable[[str], DataFrame]) -> DataFrame:
    """Compute the 15 features per application from all raw rows; null where a source has none."""
    group_dfs = (
        snapshots.drop(SNAPSHOT_TIME_COL)
        for snapshots in build_all_snapshots(read_raw_table, AS_OF).values()
    )
    return reduce(lambda acc, df: acc.join(df, APPLICANT_ID_COL, "left"), group_dfs)
