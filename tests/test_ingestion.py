"""Tests for CSV parsing and ingestion. Malformed fields and lines are synthetic."""

import csv
from datetime import date

import pytest
from pyspark.sql.functions import col, explode, lit

from riskloom.functions.csv_fields import parse_field
from riskloom.plans import features, workflow
from riskloom.schemas import BIGINT, DATE, DOUBLE, SMALLINT, STRING
from riskloom.sources import csv_files
from riskloom.sources.catalog import Catalog
from tests.comparison import collect_sorted_rows
from tests.made_up import make_edge_case_tables, write_tables


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (SMALLINT, {"-32768": -32768, "007": 7}, ["32768", "1.0", "+1", "1 ", "1\n"]),
        (
            BIGINT,
            {"9223372036854775807": 2**63 - 1},
            ["9223372036854775808", "-", "１"],
        ),
        (
            DOUBLE,
            {"-1.5E+2": -150.0, "1e-999": 0.0},
            ["1e999", "NaN", ".5", "1d", "0x1"],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-02", "2024-02-01T00"],
        ),
        (STRING, {' "a" ': ' "a" '}, [""]),
    ],
)
def test_parse_field_accepts_only_strictly_valid_values(
    spark, data_type, fitting, unfit
):
    raw_df = spark.range(1).select(explode(lit([*fitting, *unfit])).alias("text"))
    parsed_df = raw_df.select("text", parse_field(col("text"), data_type))
    assert dict(parsed_df.collect()) == fitting | dict.fromkeys(unfit)


def test_read_lines_preserves_line_numbers_across_partitions(
    spark, tmp_path, configure
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 0}
    )
    (tmp_path / "bureau.csv").write_text("".join(f"{n}\r\n" for n in range(1, 1001)))
    lines_df = csv_files.read_lines(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df) == [
        ("bureau.csv", n, "bureau", str(n)) for n in range(1, 1001)
    ]


def test_clean_csv_casts_columns_by_name_and_rejects_invalid_values(spark, tmp_path):
    csv_path = tmp_path / "previous_application.csv"
    catalog = Catalog(spark, str(tmp_path))
    csv_path.write_text("AMT_CREDIT,EXTRA,SK_ID_CURR\n1.5,x,7\n")
    assert collect_sorted_rows(catalog.read("previous_application")) == [(7, 1.5)]
    for line, type_name in [
        ("1,x,seven", "bigint"),
        ("1,x,7.5", "bigint"),
        ("inf,x,7", "double"),
    ]:
        csv_path.write_text(f"AMT_CREDIT,EXTRA,SK_ID_CURR\n{line}\n")
        with pytest.raises(Exception, match=f"is no {type_name}"):
            catalog.read("previous_application").collect()


def test_clean_csv_supports_dataframe_export_conventions(spark, tmp_path, workspace):
    csv_by_table = {
        "application_train": "SK_ID_CURR,DAYS_EMPLOYED,Town.Name\n1,-100.0,Ulm\n2,NA,null\n",
        "previous_application": "SK_ID_CURR\n1\n",
        "bureau": "SK_ID_CURR,CREDIT_ACTIVE,DAYS_CREDIT_OVERDUE,AMT_CREDIT_SUM,AMT_CREDIT_SUM_DEBT"
        "\n1,Active,4,100,25\n1,Closed,NaN,nan,N/A\n",
    }
    for name, text in csv_by_table.items():
        (tmp_path / f"{name}.csv").write_text(text)
    features_df = features.bureau_features(spark, str(tmp_path))
    assert collect_sorted_rows(
        features_df, "avg_days_credit_overdue", "total_debt_to_credit_ratio"
    ) == [(4, 0.25)]
    workflow.store_raw_tables(spark, str(tmp_path), workspace)
    stored_df = Catalog(spark, workspace).read_all_columns("application_train")
    assert stored_df.dtypes[1:] == [("days_employed", "int"), ("Town.Name", "string")]
    assert sorted(map(tuple, stored_df.collect())) == [
        (1, -100, "Ulm"),
        (2, None, None),
    ]
