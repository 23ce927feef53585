"""Small synthetic test tables that cover a wide range of edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.models.scoring import BROADCAST_NODES_CONF_KEY
from riskloom.operators.skew import BROADCAST_ROWS_CONF, HOT_KEY_ROWS_CONF
from riskloom.schemas import FEATURES, FEATURE_GROUPS, INT, SCHEMAS, FeatureGroup

Tables = dict[str, list[tuple]]

# Force small inputs through the large-data code paths: hot-key splits, chunking and no broadcasts.
LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS_CONF: 20,
    BROADCAST_ROWS_CONF: 0,
    BROADCAST_NODES_CONF_KEY: 60,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 4,
}

HOT_APPLICANT_ID = 100_000
APPLICANT_IDS = [HOT_APPLICANT_ID, -7, 2**40, *range(100_001, 100_078)]
UNKNOWN_APPLICANT_IDS = [900_001, 900_002]

NOW = datetime(2026, 1, 1)
MICROSECOND = timedelta(microseconds=1)

# Timestamps at and around the jobs' time boundaries. The last one falls in a New York DST gap.
BOUNDARY_TIMESTAMPS = [
    NOW,
    NOW - MICROSECOND,
    NOW + MICROSECOND,
    NOW + timedelta(hours=13),
    NOW + timedelta(days=9),
    NOW - timedelta(days=90),
    datetime(2025, 1, 1),
    datetime(2025, 1, 1) + MICROSECOND,
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
]

# Deliberately malformed CSV input files.
INPUT_FILES = {
    "application_train/1.csv": [
        "SK_ID_CURR,TARGET,AMT_INCOME_TOTAL,AMT_CREDIT,AMT_ANNUITY,DAYS_EMPLOYED,APPLICATION_DATE",
        "100001,1,1e5,200000.5,,-300,2024-02-29",
        "500,0,1000,2000,100,-1,2025-01-01",
        "0500,0,1e3,2000.0,100,-01,2025-01-01",
        "",
        "501,0,-0.0,2000,100,-1,",
        "501,0,0,2000,100,-1,",
        "502,,1000,2000,100,-1,2025-01-01",
        ",0,1000,2000,100,x,2025-01-01",
        "503,40000,1000,2000,100,-1,2025-01-01",
        "504,0,1e999,2000,100,-1,2025-01-01",
        "505,0,1000,2000,100,-1,2025-02-29",
        "506,0,1000,2000,100,-1,2025-1-1",
        "507,0, 1000,2000,100,-1,2025-01-01",
        "508,0,1000",
        "SK_ID_CURR,TARGET,AMT_INCOME_TOTAL,AMT_CREDIT,AMT_ANNUITY,DAYS_EMPLOYED,APPLICATION_DATE",
    ],
    "application_train/2.csv": [
        "application_date,note,target,sk_id_curr,amt_credit,amt_annuity,days_employed,"
        "Amt_Income_Total",
        ",corrected,1,500,2000,100,-1,1000",
        "2025-03-01,new,0,99999999999999999999,1,1,1,1",
        *(f"2025-03-01,new,0,{600 + n % 20},1,1,1,1" for n in range(30)),
    ],
    "bureau/1.csv": [
        "sk_id_curr,credit_active,days_credit_overdue,amt_credit_sum,amt_credit_sum_debt,target",
        '1," Active ,0,10.5,-3,x',
        "1,Äctive,,,,",
        "1,Äctive,,,,",
        "2,,NaN,1,1,",
        "3,Closed,1.,1,1,",
        "4,Closed,1,1,1,,",
        "٥,Closed,1,1,1,",
    ],
    "bureau/2.csv": [
        "sk_id_curr,credit_active,days_credit_overdue,amt_credit_sum",
        "1,Active,0,1",
    ],
    "bureau/3.csv": [""],
    "previous_application/1.csv": [
        "SK_ID_CURR,NAME_CONTRACT_STATUS,AMT_APPLICATION,AMT_CREDIT",
        "7,Approved,100,90",
        "+8,Approved,100,90",
    ],
    "previous_application/2.csv": [
        "sk_id_curr,name_contract_status,amt_application,amt_credit,AMT_CREDIT",
        "7,Approved,100,90,90",
    ],
}

# Registry events as (version, run ID, stage, timestamp). Covers tied timestamps, a repeated
# stage transition, two versions in one stage, a rollback and an out-of-order timestamp.
REGISTRY_LOG = [
    (1, "run-a", "None", datetime(2023, 2, 1)),
    (1, "run-a", "Staging", datetime(2023, 2, 1)),
    (1, "run-a", "Production", datetime(2023, 6, 1)),
    (2, "run-b", "Staging", datetime(2024, 1, 1)),
    (2, "run-b", "Staging", datetime(2024, 2, 1)),
    (2, "run-b", "Production", datetime(2024, 6, 1)),
    (2, "run-b", "Archived", datetime(2025, 1, 1)),
    (3, "run-c", "None", datetime(2025, 4, 1)),
    (3, "run-c", "Staging", datetime(2025, 3, 1)),
]


def create_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, table_name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of `table_name`, padding short rows with nulls."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(base_dir: Path, tables: Tables, file_stem: str = "0") -> str:
    """Write one Parquet file to each table's directory under `base_dir`."""
    for name, rows in tables.items():
        (base_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(name, rows),
            base_dir / f"{name}.parquet" / f"{file_stem}.parquet",
        )
    return str(base_dir)


def write_input_files(
    base_dir: Path, file_names: Sequence[str] = tuple(INPUT_FILES)
) -> str:
    for name in file_names:
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(
            "\n".join(INPUT_FILES[name]) + "\n", encoding="utf-8"
        )
    return str(base_dir)


def make_edge_case_tables() -> Tables:
    """Build tables with nulls, ties, outliers, duplicates and a hot key on a third of the rows."""
    generator = _RandomDataGenerator(7)
    requests = [
        (
            request_id,
            generator.any_id(),
            generator.or_null(generator.moment()),
            generator.stage(),
        )
        for request_id in range(200)
    ]
    bureau = [generator.bureau_record() for _ in range(300)]
    previous = [generator.previous_application() for _ in range(150)]
    scores = [generator.served_score() for _ in range(300)] + [
        (100_001, "rare", NOW, 0.9)
    ]
    return {
        "application_train": [
            generator.application(applicant_id) for applicant_id in APPLICANT_IDS
        ],
        "bureau": bureau + bureau[:20],
        "previous_application": previous + previous[:10],
        "csv_lines": [
            *(
                (file_name, line_no, file_name.split("/")[0], line)
                for file_name, lines in INPUT_FILES.items()
                for line_no, line in enumerate(lines, 1)
            ),
            ("bureau/without_first_line.csv", 2, "bureau", "1,Active,0,1,1"),
        ],
        **{group.table: generator.snapshots(group) for group in FEATURE_GROUPS},
        "score_requests": requests + requests[:30],
        "served_scores": scores + scores[:20],
        "training_runs": [
            *(generator.run(f"run-{n}") for n in range(40)),
            (
                "run-c",
                "credit-risk",
                None,
                "FINISHED",
                datetime(2025, 2, 1),
                None,
                (0.7, 0.2, 0.6),
            ),
            (
                "run-d",
                "credit-risk",
                None,
                "FINISHED",
                datetime(2025, 9, 1),
                None,
                None,
            ),
        ],
        "stage_events": [
            (event_no, *event) for event_no, event in enumerate(REGISTRY_LOG, 1)
        ],
        "model_trees": [
            (f"run-{suffix}", tree_no, *node)
            for suffix in "abcd"
            for tree_no in range(8)
            for node in generator.tree()
        ],
    }


def make_single_class_tables() -> Tables:
    """Build tables with a single class and a single application date, so no late period exists."""
    tables = make_edge_case_tables()
    applications = [
        (row[0], 0, *row[2:-1], date(2024, 5, 5)) for row in tables["application_train"]
    ]
    return tables | {"application_train": applications}


def make_empty_tables() -> Tables:
    """Build a dataset in which only the model tables have rows."""
    model_tables = ("training_runs", "stage_events", "model_trees")
    return {
        name: rows if name in model_tables else []
        for name, rows in make_edge_case_tables().items()
    }


class _RandomDataGenerator(random.Random):
    def or_null(self, value):
        return None if self.random() < 0.1 else value

    def any_id(self) -> int | None:
        return (
            HOT_APPLICANT_ID
            if self.random() < 1 / 3
            else self.or_null(self.choice(APPLICANT_IDS + UNKNOWN_APPLICANT_IDS))
        )

    def day(self) -> date:
        return date(
            self.randint(2023, 2025),
            self.choice([1, 2, 7, 12]),
            self.choice([1, 15, 28]),
        )

    def moment(self) -> datetime:
        if self.random() < 0.3:
            return self.choice(BOUNDARY_TIMESTAMPS)
        return datetime.fromordinal(self.day().toordinal()) + timedelta(
            hours=self.choice([0, 9])
        )

    def amount(self) -> float | None:
        if self.random() < 0.02:
            return 1e9
        return self.choice(
            [None, 0.0, -2.0, 1.0, 1.0, 50.0, *(self.randint(1, 800) / 8,) * 4]
        )

    def stage(self) -> str | None:
        return self.choice(
            [*["Production", "Staging"] * 4, "staging", "Archived", "", None]
        )

    def application(self, applicant_id: int) -> tuple:
        target = self.choice([0, 0, 0, 1, 1, None])
        days_employed = self.choice([-10, -500, 99_999, None])
        amounts = (self.amount() for _ in range(3))
        return applicant_id, target, *amounts, days_employed, self.or_null(self.day())

    def bureau_record(self) -> tuple:
        invalid_statuses = [
            "active",
            " Active ",
            "Аctive",
            "",
            None,
            'says "paid",\r\nor not \\',
            "#\t",
        ]
        status = self.choice([*["Active", "Closed"] * 4, *invalid_statuses])
        reported_at = self.moment()
        month = timedelta(days=30)
        delay = self.choice(
            [timedelta(0), -timedelta(days=1), month, month + MICROSECOND]
        )
        amounts = (self.amount() for _ in range(3))
        return (
            self.any_id(),
            status,
            *amounts,
            self.or_null(reported_at),
            reported_at + delay,
        )

    def previous_application(self) -> tuple:
        status = self.choice(
            ["Approved", "Approved", "Refused", "Canceled", "approved", "", None]
        )
        return (
            self.any_id(),
            status,
            self.amount(),
            self.amount(),
            self.or_null(self.moment()),
        )

    def served_score(self) -> tuple:
        scorer = self.choice(["smooth", "Smooth", "tied"])
        score = (
            self.choice([0.25, 0.5, 0.75])
            if scorer == "tied"
            else self.uniform(-0.2, 1.2)
        )
        return self.any_id(), scorer, self.moment(), self.or_null(score)

    def snapshots(self, group: FeatureGroup) -> list[tuple]:
        keys = {(self.any_id() or 100_002, self.moment()) for _ in range(330)}
        rows, values = [], None
        for key in sorted(keys):
            if values is None or self.random() < 0.6:
                values = [
                    (
                        self.or_null(self.randint(0, 3))
                        if feature.data_type == INT
                        else self.amount()
                    )
                    for feature in group.features
                ]
            rows.append((*key, *values))
        return self.sample(rows, len(rows))

    def run(self, run_id: str) -> tuple:
        experiment = self.choice(["credit-risk", "credit-risk", "Credit-Risk"])
        status = self.choice(["FINISHED", "FINISHED", "FAILED"])
        start_time = self.choice(BOUNDARY_TIMESTAMPS[:3])
        params = self.or_null((self.or_null(self.randint(3, 4)), 0.1, 200, 1.0, 1.0, 1))
        metrics = self.or_null(
            (self.or_null(self.choice([0.6, 0.7])), 0.2, self.or_null(0.65))
        )
        return run_id, experiment, None, status, start_time, params, metrics

    def tree(self, node_no: int = 1) -> Iterator[tuple]:
        """Yield the nodes of an unbalanced tree whose split thresholds equal feature values."""
        if node_no >= 16 or self.random() < 0.25:
            yield node_no, "leaf", self.uniform(-1, 1)
        else:
            yield node_no, self.choice(FEATURES), self.choice([0.0, 1.0, 2.0, 50.0])
            yield from self.tree(2 * node_no)
            yield from self.tree(2 * node_no + 1)
