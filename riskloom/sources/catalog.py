"""Directory-based table catalogs for job inputs and output workspaces."""

from __future__ import annotations

import hashlib
import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from riskloom.functions.times import month_label
from riskloom.operators.deliveries import apply_corrections
from riskloom.schemas import (
    APPLICANT_ID_COL,
    APPLICATION,
    FEATURE_GROUPS,
    RAW_TABLES,
    SCHEMAS,
    SNAPSHOT_TIME_COL,
    FeatureGroup,
    conform_to_schema,
)
from riskloom.session import get_shared_dir
from riskloom.sources import csv_files
from riskloom.sources.files import Files
from riskloom.sources.literals import create_local_df
from riskloom.sources.table import Table, find_latest_version_file

log = logging.getLogger(__name__)

# A single directory, or a list of directories searched in order.
Folders = str | list[str]

# Snapshot histories are partitioned by month so that writes touch only the affected partitions.
MONTH_PARTITIONED_TABLES = {*(group.table for group in FEATURE_GROUPS), "bureau_daily"}


class Catalog:
    """Resolves and reads tables by name from one or more directories.

    A table `name` resolves to the first match among: a `Table` in `name/`, Parquet data in
    `name.parquet`, or CSV with a header in `name.csv`. One job's workspace can therefore be
    used as the next job's input.
    """

    def __init__(self, spark: SparkSession, folders: Folders):
        search_paths = folders if isinstance(folders, list) else [folders]
        self.spark = spark
        self.folders = [str(folder).rstrip("/") for folder in search_paths]
        self.files = Files(spark)
        self._followed: dict[str, int] = {}

    def has(self, name: str) -> bool:
        return self._find(name) is not None

    def read(self, name: str) -> DataFrame:
        """Read a table. If it has a declared schema, select and cast only the declared columns."""
        df = self.read_all_columns(name)
        return _select_declared_columns(df, name) if name in SCHEMAS else df

    def read_all_columns(self, name: str) -> DataFrame:
        """Read a table including undeclared columns, keeping each application's latest correction."""
        path = self._locate(name)
        if path.endswith(".csv"):
            return csv_files.read_csv(self.spark, path, SCHEMAS.get(name, StructType()))
        if not path.endswith(".parquet"):
            df = Table(self.spark, path).read()
            return apply_corrections(df) if name == APPLICATION.source else df
        if name in RAW_TABLES or name not in SCHEMAS:
            # Raw tables are external inputs. An explicit schema would mask missing columns as nulls.
            return self.spark.read.parquet(path)
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def read_raw(self, name: str) -> DataFrame:
        """Read all columns of a raw table, normalizing the names and types of declared columns."""
        df = self.read_all_columns(name)
        declared_types = {f.name: f.dataType for f in SCHEMAS[name]}
        columns_to_cast = [
            column.lower() for column in df.columns if column.lower() in declared_types
        ]
        return df.withColumns(
            {
                column: col(column).cast(declared_types[column])
                for column in columns_to_cast
            }
        )

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table (e.g. the run log), or return an empty DataFrame if it doesn't exist yet."""
        return (
            self.read(name)
            if self.has(name)
            else create_local_df(self.spark, [], SCHEMAS[name])
        )

    def entities(self) -> DataFrame:
        """Read the entity table, falling back to the source applications if it isn't built yet."""
        name = "entities" if self.has("entities") else "application_train"
        return conform_to_schema(self.read(name), SCHEMAS["entities"], name)

    def history(self, name: str, until: datetime | None = None) -> DataFrame:
        """Read a snapshot table. If it is partitioned by month, prune partitions after `until`."""
        path = self._locate(name)
        if until is None or path.endswith((".csv", ".parquet")):
            return self.read(name)
        table = Table(self.spark, path)
        last_month = until.isoformat()[:7]
        months = filter(None, table.version().folders.values())
        return table.read({month for month in months if month <= last_month})

    def histories(self, until: datetime | None = None) -> dict[FeatureGroup, DataFrame]:
        """Return the snapshot history of each feature group."""
        return {group: self.history(group.table, until) for group in FEATURE_GROUPS}

    def create_views(self) -> None:
        """Register each existing declared table as a Spark SQL temporary view of the same name."""
        for name in filter(self.has, SCHEMAS):
            self.read(name).createOrReplaceTempView(name)
        if self.has(APPLICATION.source):
            self.entities().createOrReplaceTempView("entities")

    def delivered_lines(self) -> DataFrame:
        """Read delivered CSV lines from the `csv_lines` table, falling back to the CSV files."""
        if self.has("csv_lines"):
            return self.read("csv_lines")
        return csv_files.read_lines(self.spark, self.inbox())

    def inbox(self) -> str:
        """Return the first directory with delivered CSV files, falling back to the last directory."""
        folders_with_csv = (
            folder
            for folder in self.folders
            if csv_files.find_input_patterns(self.files, folder)
        )
        return next(folders_with_csv, self.folders[-1])

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream the files that arrive in `name.parquet` or are committed to the `Table` `name`."""
        path = self._locate(name)
        if path.endswith(".csv"):
            raise ValueError(f"{path} can't be streamed; store it as a table first")
        if path.endswith(".parquet"):
            base_dir, _, child_names = path.rpartition("/")
        else:
            version = Table(self.spark, path).version()
            self._followed[self.files.qualified(path)] = version.rewritten_in
            base_dir = path
            child_names = ",".join(version.folders) or "nothing"
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A glob pattern lets the path match a single file as well as one or more directories.
        return reader.parquet(f"{base_dir}/{{{child_names}}}")

    def stream_epoch(self) -> str:
        """Return a fingerprint that changes when a streamed table is rewritten, but not on append."""
        state = repr(sorted(self._followed.items())).encode()
        return hashlib.sha256(state).hexdigest()[:12] if self._followed else ""

    def _locate(self, name: str) -> str:
        path = self._find(name)
        if path is None:
            raise FileNotFoundError(
                f"there is no table named {name} in {', '.join(self.folders)}"
            )
        return path

    def _find(self, name: str) -> str | None:
        for folder in self.folders:
            if find_latest_version_file(self.files, f"{folder}/{name}"):
                return f"{folder}/{name}"
            for suffix in (".parquet", ".csv"):
                if self.files.exists(f"{folder}/{name}{suffix}"):
                    return f"{folder}/{name}{suffix}"
        return None


class Workspace(Catalog):
    """A catalog that overlays a job's output directory on its read-only input directories.

    Workspace tables shadow input tables of the same name. If `path` is None, the workspace is a
    new subdirectory of the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, data: Folders, path: str | None):
        if path is None:
            path = f"{get_shared_dir(spark).rstrip('/')}/riskloom-{uuid.uuid4().hex}"
            log.info("writing to the new workspace %s", path)
        self.origin = Catalog(spark, data)
        super().__init__(spark, [path, *self.origin.folders])

    def path(self, name: str) -> str:
        return f"{self.folders[0]}/{name}"

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Return the workspace table `name`, using its declared schema unless `schema` is given.

        Raw tables are external inputs, so no schema is enforced on them.
        """
        path = self.path(name)
        schema = schema or SCHEMAS.get(name)
        if name in RAW_TABLES:
            return Table(self.spark, path)
        if name in MONTH_PARTITIONED_TABLES:
            return Table(
                self.spark,
                path,
                schema,
                month_label(SNAPSHOT_TIME_COL),
                [APPLICANT_ID_COL],
            )
        return Table(self.spark, path, schema)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read back the written rows."""
        table = self.table(name)
        table.replace(table.grouped_by_part(df))
        return table.read()

    def continued(self, name: str) -> Table:
        """Return the workspace table `name`, seeded on first use from the input table, if any."""
        table = self.table(name)
        if not table.exists() and self.origin.has(name):
            table.replace(table.grouped_by_part(self.origin.read(name)))
        return table


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns present in `df`; each job validates those it requires."""
    existing_columns = {column.lower() for column in df.columns}
    return conform_to_schema(
        df, StructType([f for f in SCHEMAS[name] if f.name in existing_columns]), name
    )
