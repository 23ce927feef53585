"""Versioned Parquet tables with atomic commits, so a failed job never exposes a partial write.

Each change is written to a new directory, then committed by a numbered manifest file that lists
the table's current directories. Nothing is overwritten or deleted, so readers get snapshot
isolation. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import LongType, StructField, StructType

from riskloom.schemas import conform_to_schema
from riskloom.sources.files import Files
from riskloom.sources.literals import create_local_df

PART = "part"
WRITTEN_IN = "_written_in_version"

# Upserts are merged on read; a partition is compacted once it accumulates this many.
MAX_UNMERGED_UPSERTS = 16


class IdempotencyKey(NamedTuple):
    """Identifies a write so that a table can detect and skip retries."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table version. `folders` maps each data directory to its partition.

    All commits after version `rewritten_in` have been append-only.
    """

    number: int = 0
    schema: dict | None = None
    folders: dict[str, str | None] = field(default_factory=dict)
    upsert_key: list[str] = field(default_factory=list)
    steps: dict[str, int] = field(default_factory=dict)
    rewritten_in: int = 0

    def includes(self, idempotency_key: IdempotencyKey | None) -> bool:
        return (
            idempotency_key is not None
            and self.steps.get(idempotency_key.writer, -1) >= idempotency_key.number
        )

    def folders_of(self, partitions: Collection[str] | None) -> list[str]:
        """Return the directories that may contain rows of `partitions`, or all of them if None."""
        return [
            data_dir
            for data_dir, partition in self.folders.items()
            if partitions is None or partition is None or partition in partitions
        ]


def find_latest_version_file(files: Files, table_path: str) -> str | None:
    name = files.last_name(f"{table_path}/_versions/*.json")
    return name and f"{table_path}/_versions/{name}"


class Table:
    """A versioned Parquet table stored at `path`.

    Input columns are matched to `schema` by name and cast before writing. If `part`, a string
    column, is given, the table is partitioned by its value. Files in each partition are sorted
    by `order`, which enables data skipping for selective filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        part: Column | None = None,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.part, self.order = part, order
        self._files = Files(spark)

    def version(self) -> TableVersion:
        version_file = find_latest_version_file(self._files, self.path)
        return (
            TableVersion(**json.loads(self._files.read_text(version_file)))
            if version_file
            else TableVersion()
        )

    def exists(self) -> bool:
        return find_latest_version_file(self._files, self.path) is not None

    def includes(self, idempotency_key: IdempotencyKey) -> bool:
        return self.version().includes(idempotency_key)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to directories that may hold `partitions`.

        A table that has never been written reads as empty if it has a declared schema.
        """
        version = self.version()
        schema = StructType.fromJson(version.schema) if version.schema else self.schema
        if schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        paths = [
            f"{self.path}/{data_dir}" for data_dir in version.folders_of(partitions)
        ]
        if not paths:
            return create_local_df(self.spark, [], schema)
        key = version.upsert_key
        if not key or len(version.folders) == len(set(version.folders.values())):
            return self.spark.read.schema(schema).parquet(*paths)
        versioned_schema = StructType([*schema, StructField(WRITTEN_IN, LongType())])
        value_cols = [name for name in schema.names if name not in key]
        return (
            self.spark.read.schema(versioned_schema)
            .parquet(*paths)
            .groupBy(*key)
            .agg(*(max_by(name, WRITTEN_IN).alias(name) for name in value_cols))
            .select(*schema.names)
        )

    def replace(
        self, rows: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Overwrite the table with `rows`, unless `idempotency_key` is already committed."""
        before = self.version()
        self._change(before, rows, before.folders, idempotency_key)

    def append(
        self, rows: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Append `rows`, unless `idempotency_key` is already committed.

        Schemas are merged: existing columns are kept, and columns missing from the old or new rows
        read as null. Changing a column's type is rejected.
        """
        self._change(self.version(), rows, [], idempotency_key)

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        idempotency_key: IdempotencyKey | None = None,
    ) -> None:
        """Rewrite the directories of `partitions` with `transform`, leaving the rest unchanged."""
        before = self.version()
        self._change(
            before,
            transform(self.read(partitions)),
            before.folders_of(partitions),
            idempotency_key,
        )

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        idempotency_key: IdempotencyKey | None = None,
    ) -> None:
        """Upsert `rows` by `key`. The input must have one row per key.

        Only changed rows are written, so the cost scales with batch size rather than table size.
        """
        before = self.version()
        # Rows not written by an upsert must be rewritten once to add the version column.
        compaction_threshold = MAX_UNMERGED_UPSERTS if before.upsert_key else 1
        to_compact = [
            partition
            for partition, n in Counter(before.folders.values()).items()
            if n >= compaction_threshold
        ]
        if to_compact:
            self._change(
                before,
                self.read(to_compact),
                before.folders_of(to_compact),
                upsert_key=key,
            )
            before = self.version()
        self._change(before, rows, [], idempotency_key, key)

    def unused_folders(self) -> list[str]:
        """List directories left by older versions or failed jobs, for use by a retention policy."""
        active_dirs = {data_dir.split("/")[0] for data_dir in self.version().folders}
        names = self._files.names(f"{self.path}/data-*")
        return [f"{self.path}/{name}" for name in names if name not in active_dirs]

    def parts_of(self, rows: DataFrame) -> list[str] | None:
        """Return the distinct partition values of `rows`, or None if the table is unpartitioned."""
        if self.part is None:
            return None
        return [
            partition for (partition,) in rows.select(self.part).distinct().collect()
        ]

    def grouped_by_part(self, rows: DataFrame) -> DataFrame:
        """Rebalance `rows` so that small partitions get one file and large ones get several."""
        if self.part is None:
            return rows
        return rows.withColumn(PART, self.part).hint("rebalance", PART).drop(PART)

    def _change(
        self,
        before: TableVersion,
        rows: DataFrame,
        superseded_dirs: Collection[str],
        idempotency_key: IdempotencyKey | None = None,
        upsert_key: Sequence[str] = (),
    ) -> None:
        """Write `rows` and commit a new version in which they replace `superseded_dirs`."""
        if before.includes(idempotency_key):
            return
        retained_dirs = {
            name: partition
            for name, partition in before.folders.items()
            if name not in superseded_dirs
        }
        if retained_dirs and before.upsert_key != list(upsert_key):
            raise ValueError(
                f"{self.path} can only be replaced or upserted by {before.upsert_key}"
            )
        if self.schema is not None:
            rows = conform_to_schema(rows, self.schema, f"input of {self.path}")
        schema = (self.schema or rows.schema).toNullable()
        if retained_dirs:
            schema = self._widened(StructType.fromJson(before.schema), schema)
        is_append_only = len(retained_dirs) == len(before.folders) and not upsert_key
        if upsert_key:
            rows = rows.withColumn(WRITTEN_IN, lit(before.number + 1).cast("bigint"))
        self._publish(
            replace(
                before,
                schema=schema.jsonValue(),
                folders=retained_dirs | self._write(rows),
                upsert_key=list(upsert_key),
                steps=before.steps
                | (
                    {idempotency_key.writer: idempotency_key.number}
                    if idempotency_key
                    else {}
                ),
                rewritten_in=(
                    before.rewritten_in if is_append_only else before.number + 1
                ),
            )
        )

    def _widened(self, stored_schema: StructType, new_schema: StructType) -> StructType:
        stored_types = {
            column.name.lower(): column.dataType for column in stored_schema
        }
        for column in new_schema:
            if (
                expected_type := stored_types.get(column.name.lower(), column.dataType)
            ) != column.dataType:
                raise ValueError(
                    f"{self.path} stores {column.name} as {expected_type.simpleString()}"
                )
        return StructType(
            [
                *stored_schema,
                *(
                    column
                    for column in new_schema
                    if column.name.lower() not in stored_types
                ),
            ]
        )

    def _write(self, rows: DataFrame) -> dict[str, str | None]:
        data_dir = _generate_data_dir_name()
        path = f"{self.path}/{data_dir}"
        if self.part is None:
            rows.write.parquet(path)
            return {data_dir: None}
        sorted_df = rows.withColumn(PART, self.part).sortWithinPartitions(
            PART, *self.order
        )
        sorted_df.write.parquet(path, partitionBy=PART)
        names = self._files.names(f"{path}/{PART}=*")
        return {f"{data_dir}/{name}": name.removeprefix(f"{PART}=") for name in names}

    def _publish(self, pending_version: TableVersion) -> None:
        version = replace(pending_version, number=pending_version.number + 1)
        path = f"{self.path}/_versions/{version.number:012d}.json"
        self._files.publish_text(path, json.dumps(asdict(version)))


def _generate_data_dir_name() -> str:
    return f"data-{uuid.uuid4().hex}"
