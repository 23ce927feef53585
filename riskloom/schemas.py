"""Declared schemas for all tables and definitions of the 15 features."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

APPLICANT_ID_COL = "sk_id_curr"
SNAPSHOT_TIME_COL = "feature_timestamp"
SNAPSHOT_KEY = (APPLICANT_ID_COL, SNAPSHOT_TIME_COL)

BIGINT = LongType()
INT = IntegerType()
SMALLINT = ShortType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def build_struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def quoted_col(name: str) -> Column:
    """Return a quoted column reference for an external name that may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Fail fast with `MissingColumnError` if `df` is missing any of `columns` (case-insensitive)."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in columns if name.lower() not in existing_columns]
    if missing_columns:
        raise MissingColumnError(
            f"{source_name} lacks required column(s): {', '.join(missing_columns)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select the columns of `schema` by name, not by position, and cast them to its types."""
    require_columns(df, schema.names, source_name)
    actual_types = {field.name: field.dataType for field in df.schema}
    if df.columns == schema.names and all(
        actual_types[f.name] == f.dataType for f in schema
    ):
        return df
    return df.select(
        *(
            (
                field.name
                if actual_types.get(field.name) == field.dataType
                else col(field.name).cast(field.dataType).alias(field.name)
            )
            for field in schema
        )
    )


@dataclass(frozen=True)
class Feature:
    name: str
    data_type: DataType
    meaning: str


@dataclass(frozen=True)
class FeatureGroup:
    """Features computed from one raw table and stored together as snapshots."""

    name: str
    table: str
    source: str
    features: tuple[Feature, ...]

    @property
    def columns(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def time_column(self) -> str:
        """The name of this group's snapshot timestamp column when several groups are joined."""
        return f"{self.name}_ts"

    @property
    def schema(self) -> StructType:
        return StructType(
            build_struct(sk_id_curr=BIGINT, feature_timestamp=TIMESTAMP).fields
            + [
                StructField(
                    feature.name, feature.data_type, True, {"comment": feature.meaning}
                )
                for feature in self.features
            ]
        )


APPLICATION = FeatureGroup(
    "application",
    "features_application",
    "application_train",
    (
        Feature("amt_income_total", DOUBLE, "Yearly income that the applicant states."),
        Feature("amt_credit", DOUBLE, "Size of the loan asked for."),
        Feature(
            "amt_annuity", DOUBLE, "Instalment that is due in each repayment period."
        ),
        Feature(
            "days_employed",
            INT,
            "Start of the present job, in negative days from applying.",
        ),
        Feature(
            "credit_income_ratio",
            DOUBLE,
            "Loan size in yearly incomes; null without income.",
        ),
        Feature(
            "annuity_income_ratio",
            DOUBLE,
            "Instalment over income; null without income.",
        ),
    ),
)
BUREAU = FeatureGroup(
    "bureau",
    "features_bureau_history",
    "bureau",
    (
        Feature("num_prior_loans", INT, "How many loans other lenders have reported."),
        Feature(
            "num_active_loans", INT, "How many of the reported loans are still open."
        ),
        Feature(
            "avg_days_credit_overdue",
            DOUBLE,
            "Average arrears of those loans, in days.",
        ),
        Feature(
            "total_debt_to_credit_ratio",
            DOUBLE,
            "Share of the reported credit still owed.",
        ),
    ),
)
PREVIOUS = FeatureGroup(
    "previous",
    "features_previous_loans",
    "previous_application",
    (
        Feature(
            "num_previous_applications",
            INT,
            "How often the applicant applied here before.",
        ),
        Feature(
            "num_approved", INT, "How many of the earlier applications were granted."
        ),
        Feature(
            "num_refused", INT, "How many of the earlier applications were turned down."
        ),
        Feature(
            "approval_rate",
            DOUBLE,
            "Share of the earlier applications that were granted.",
        ),
        Feature(
            "avg_amt_application",
            DOUBLE,
            "Average sum asked for in earlier applications.",
        ),
    ),
)
FEATURE_GROUPS = (APPLICATION, BUREAU, PREVIOUS)


def get_feature_group(table: str) -> FeatureGroup:
    """Return the feature group stored in `table`."""
    groups = {group.table: group for group in FEATURE_GROUPS}
    if table not in groups:
        raise ValueError(f"{table!r} is none of the feature tables {', '.join(groups)}")
    return groups[table]


# Model input columns, in order.
FEATURES = [name for group in FEATURE_GROUPS for name in group.columns]

# Sentinel `feature` value for the leaf nodes of stored trees.
LEAF = "leaf"

# Schemas of the delivered CSV files, by raw table.
CSV_SCHEMAS = {
    "application_train": build_struct(
        sk_id_curr=BIGINT,
        target=SMALLINT,
        amt_income_total=DOUBLE,
        amt_credit=DOUBLE,
        amt_annuity=DOUBLE,
        days_employed=INT,
        application_date=DATE,
    ),
    "bureau": build_struct(
        sk_id_curr=BIGINT,
        credit_active=STRING,
        days_credit_overdue=DOUBLE,
        amt_credit_sum=DOUBLE,
        amt_credit_sum_debt=DOUBLE,
    ),
    "previous_application": build_struct(
        sk_id_curr=BIGINT,
        name_contract_status=STRING,
        amt_application=DOUBLE,
        amt_credit=DOUBLE,
    ),
}
RAW_TABLES = tuple(CSV_SCHEMAS)

TREE_PARAMS_SCHEMA = build_struct(
    max_depth=INT,
    learning_rate=DOUBLE,
    n_estimators=INT,
    subsample=DOUBLE,
    colsample_bytree=DOUBLE,
    min_child_weight=INT,
)
RUN_METRICS_SCHEMA = build_struct(
    val_auc=DOUBLE, val_auc_pr=DOUBLE, baseline_auc=DOUBLE
)


def _build_raw_schema(name: str, **timestamp_columns: DataType) -> StructType:
    return StructType(
        CSV_SCHEMAS[name].fields + build_struct(**timestamp_columns).fields
    )


SCHEMAS = {
    "application_train": _build_raw_schema("application_train"),
    "bureau": _build_raw_schema("bureau", reported_at=TIMESTAMP, received_at=TIMESTAMP),
    "previous_application": _build_raw_schema(
        "previous_application", decided_at=TIMESTAMP
    ),
    "csv_lines": build_struct(
        file_name=STRING, line_no=BIGINT, source_table=STRING, line_text=STRING
    ),
    "quarantine": build_struct(
        file_name=STRING,
        line_no=BIGINT,
        source_table=STRING,
        line_text=STRING,
        reason=STRING,
    ),
    "entities": build_struct(sk_id_curr=BIGINT, target=SMALLINT, application_date=DATE),
    **{group.table: group.schema for group in FEATURE_GROUPS},
    "bureau_daily": build_struct(
        sk_id_curr=BIGINT,
        feature_timestamp=TIMESTAMP,
        n_records=BIGINT,
        n_active=BIGINT,
        max_days_overdue=DOUBLE,
        sum_debt=DOUBLE,
    ),
    "score_requests": build_struct(
        request_id=BIGINT, sk_id_curr=BIGINT, as_of=TIMESTAMP, stage=STRING
    ),
    "request_scores": build_struct(
        request_id=BIGINT,
        sk_id_curr=BIGINT,
        model_version=BIGINT,
        outcome=STRING,
        score=DOUBLE,
    ),
    "served_scores": build_struct(
        sk_id_curr=BIGINT, scorer=STRING, scored_at=TIMESTAMP, score=DOUBLE
    ),
    "training_runs": build_struct(
        run_id=STRING,
        experiment=STRING,
        run_name=STRING,
        run_status=STRING,
        start_time=TIMESTAMP,
        params=TREE_PARAMS_SCHEMA,
        metrics=RUN_METRICS_SCHEMA,
        remark=STRING,
    ),
    "stage_events": build_struct(
        event_id=BIGINT,
        model_version=BIGINT,
        run_id=STRING,
        stage=STRING,
        changed_at=TIMESTAMP,
    ),
    "model_trees": build_struct(
        run_id=STRING, tree_no=BIGINT, node_no=BIGINT, feature=STRING, node_value=DOUBLE
    ),
}
