"""Tests for atomic table writes, column resolution by name, and snapshot isolation."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from riskloom.schemas import APPLICATION, MissingColumnError
from riskloom.session import get_shared_dir
from riskloom.sources import table as table_module
from riskloom.sources.catalog import Catalog, Workspace
from riskloom.sources.table import IdempotencyKey, Table
from tests.comparison import collect_sorted_rows
from tests.made_up import create_df


@pytest.fixture
def tables(spark, odd_data, workspace):
    return Workspace(spark, odd_data, workspace)


def entities(spark, *ids, target=0):
    return create_df(
        spark, "entities", [(applicant_id, target) for applicant_id in ids]
    )


def test_save_resolves_columns_by_name_and_casts_to_schema(spark, tables):
    raw_df = spark.sql(
        "SELECT '2024-05-06' AS APPLICATION_DATE, 'x' AS extra, 1 AS TARGET"
    )
    with pytest.raises(MissingColumnError, match="sk_id_curr"):
        tables.save("entities", raw_df)
    saved_df = tables.save("entities", raw_df.selectExpr("*", "'7' AS SK_ID_CURR"))
    assert [dtype for _, dtype in saved_df.dtypes] == ["bigint", "smallint", "date"]
    assert collect_sorted_rows(saved_df) == [(7, 1, date(2024, 5, 6))]


def test_failed_write_preserves_existing_rows(spark, tables):
    table = tables.table("entities")
    table.replace(entities(spark, 1))
    failing_df = entities(spark, *range(8)).where(
        "if(sk_id_curr < 7, true, raise_error('bad row'))"
    )
    with pytest.raises(Exception, match="bad row"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read(), "sk_id_curr") == [(1,)]


def test_reader_keeps_its_snapshot_after_overwrite(spark, tables):
    old_df = tables.save("entities", entities(spark, 1))
    new_df = tables.save("entities", entities(spark, 2))
    assert (
        collect_sorted_rows(old_df, "sk_id_curr"),
        collect_sorted_rows(new_df, "sk_id_curr"),
    ) == ([(1,)], [(2,)])
    (unused_dir,) = tables.table("entities").unused_folders()
    assert all(unused_dir in file for file in old_df.inputFiles())


def test_append_skips_duplicate_idempotency_key(spark, tables):
    table = tables.table("entities")
    keys = [
        IdempotencyKey("loader", 0),
        IdempotencyKey("loader", 1),
        IdempotencyKey("loader", 1),
        IdempotencyKey("other", 0),
    ]
    for applicant_id, key in enumerate(keys):
        table.append(entities(spark, applicant_id), key)
    assert collect_sorted_rows(table.read(), "sk_id_curr") == [(0,), (1,), (3,)]
    table.replace(table.read())
    assert len(table.version().folders) == 1 and all(map(table.includes, keys))


def test_upserts_replace_whole_rows_and_trigger_compaction(spark, tables, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_UNMERGED_UPSERTS", 2)
    table = tables.table("entities")
    for ids, target in [((1, 2, 3), 0), ((2, 3), 1), ((3, 4), None)]:
        table.upsert(entities(spark, *ids, target=target), ["sk_id_curr"])
    assert collect_sorted_rows(table.read(), "sk_id_curr", "target") == [
        (1, 0),
        (2, 1),
        (3, None),
        (4, None),
    ]
    assert len(table.version().folders) == 2
    with pytest.raises(ValueError, match="only be replaced or upserted"):
        table.append(entities(spark, 1))


def test_snapshots_are_partitioned_by_month_and_sorted_by_applicant(spark, tables):
    snapshots = [
        (applicant_id, datetime(2024, 1 + applicant_id % 2, 5))
        for applicant_id in (5, 2, 1, 4, 3)
    ]
    saved_df = tables.save(
        APPLICATION.table, create_df(spark, APPLICATION.table, snapshots)
    )
    files = [Path(file.removeprefix("file:")) for file in saved_df.inputFiles()]
    ids_by_partition = {
        file.parent.name: list(pd.read_parquet(file).sk_id_curr) for file in files
    }
    assert ids_by_partition == {"part=2024-01": [2, 4], "part=2024-02": [1, 3, 5]}


def test_rewrite_fails_on_concurrent_commit(spark, tables):
    table = tables.table(APPLICATION.table)
    snapshot_df = create_df(spark, APPLICATION.table, [(1, datetime(2024, 1, 1))])

    def simulate_concurrent_append(df):
        table.append(snapshot_df)
        return df

    with pytest.raises(FileExistsError):
        table.rewrite(["2024-01"], simulate_concurrent_append)
    assert table.read().count() == 1


def test_workspace_shadows_source_table_without_modifying_it(spark, tables, odd_data):
    files_before = sorted(Path(odd_data).rglob("*"))
    tables.save(APPLICATION.table, create_df(spark, APPLICATION.table, []))
    assert tables.read(APPLICATION.table).isEmpty()
    assert not tables.origin.read(APPLICATION.table).isEmpty()
    assert sorted(Path(odd_data).rglob("*")) == files_before


def test_missing_table_error_includes_table_name(spark, odd_data):
    with pytest.raises(FileNotFoundError, match="no table named loans"):
        Catalog(spark, odd_data).read("loans")


def test_workspace_defaults_to_shared_dir(spark, odd_data):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert Workspace(spark, odd_data, None).path("entities").startswith(shared_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_has_no_local_fallback_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_append_merges_schemas_and_rejects_type_mismatch(spark, workspace):
    table = Table(spark, workspace)
    table.replace(spark.sql("SELECT 1 AS id, 'a' AS old"))
    table.append(spark.sql("SELECT 2 AS id, 'b' AS new"))
    with pytest.raises(ValueError, match="stores id as int"):
        table.append(spark.sql("SELECT 'three' AS id"))
    assert collect_sorted_rows(table.read()) == [(1, "a", None), (2, None, "b")]
    assert not table.unused_folders()
