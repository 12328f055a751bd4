"""Published Parquet tables, registered in the Spark catalog and written so reruns are idempotent.

All table changes go through Spark statements; this module never modifies data files directly.
"""

import atexit
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marginflow.functions.periods import PeriodRange
from marginflow.functions.text import sql_literal
from marginflow.operators.quality import assert_unique
from marginflow.settings import default_setting
from marginflow.sources import files
from marginflow.sources.schemas import LONG
from marginflow.sources.scratch import COMPRESSION, scratch_path

ENVIRONMENTS = ("dev", "test", "prod")

# A task that writes more partitions than this sorts its remaining rows and may spill to disk.
# Spark packs up to 32 small files into one task, and each may hold a different period.
_MAX_WRITERS_SETTING = ("spark.sql.maxConcurrentOutputFileWriters", "64")


class MissingTableError(LookupError):
    """Raised when a job requires a table that has not been published."""


@dataclass(frozen=True)
class TableSpec:
    """A table definition. If `key` is set, overwrites with duplicate keys are rejected.

    `labels` are low-cardinality columns whose values recur throughout every file.
    """

    name: str
    comment: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    column_comments: Mapping[str, str] = field(default_factory=dict, repr=False)
    labels: tuple[str, ...] = ()

    def commented_fields(self) -> list[StructField]:
        """Return the schema fields with column comments attached as metadata."""
        return [
            (
                StructField(
                    f.name,
                    f.dataType,
                    metadata={"comment": self.column_comments[f.name]},
                )
                if f.name in self.column_comments
                else f
            )
            for f in self.schema
        ]


class Warehouse:
    """A catalog database whose tables are stored under one directory."""

    def __init__(self, spark: SparkSession, database: str, folder: str):
        if not (database.isascii() and database.isidentifier()):
            raise ValueError(f"{database!r} is not a valid database name")
        self.spark = spark
        self.database = database
        self._creating = Lock()
        self.folder = files.qualify_path(spark, str(folder))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_literal(self.folder)}"
        )
        db_location = unquote(spark.catalog.getDatabase(database).locationUri)
        if files.qualify_path(spark, db_location) != self.folder:
            raise ValueError(
                f"database {database} lies in {db_location}, not in {self.folder}"
            )

    @classmethod
    def of_environment(
        cls, spark: SparkSession, root: str, environment: str
    ) -> "Warehouse":
        """Return the `dev`, `test` or `prod` warehouse. Each has its own database and directory."""
        if environment not in ENVIRONMENTS:
            raise ValueError(
                f"unknown environment {environment!r}; choose from {ENVIRONMENTS}"
            )
        return cls(spark, f"marginflow_{environment}", f"{root}/{environment}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse for a trial run. It lasts until the process exits."""
        database = f"marginflow_trial_{uuid4().hex[:12]}"

        @atexit.register
        def drop_database() -> None:
            if SparkSession.getActiveSession() is spark:
                spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")

        return cls(spark, database, scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> "Table":
        """Return the table for `spec`, creating it if it does not exist."""
        name = f"{self.database}.{spec.name}"
        location = f"{self.folder}/{spec.name}"
        # Other threads must not see the table until its existing partitions have been recovered.
        with self._creating:
            if not self.spark.catalog.tableExists(name):
                self._create(spec, name, location)
        return Table(self.spark, name, spec)

    def existing_table(self, spec: TableSpec) -> "Table | VersionedTable":
        """Return a table an upstream job must have written. Unpartitioned tables are versioned."""
        physical_spec = spec if spec.partition_by else _versioned_spec(spec)
        if not files.exists(self.spark, f"{self.folder}/{physical_spec.name}"):
            raise MissingTableError(
                f"{self.database} has no {spec.name} yet; run its job first"
            )
        return (
            self.table(spec)
            if spec.partition_by
            else self.versioned_table(spec).with_view()
        )

    def versioned_table(self, spec: TableSpec) -> "VersionedTable":
        """Return the versioned table for `spec`, for data that is fully replaced on each write."""
        return VersionedTable(self, spec, self.table(_versioned_spec(spec)))

    def link(self, name: str, schema: StructType, path: str) -> str:
        """Register an external Parquet table for views to read, and return its qualified name."""
        name = f"{self.database}.{name}"
        location = sql_literal(files.qualify_path(self.spark, path))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) "
            f"USING parquet LOCATION {location}"
        )
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        return name

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a named view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {query}")

    def read(self, name: str) -> DataFrame:
        """Refresh and read a table or view by name."""
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        return self.spark.table(f"{self.database}.{name}")

    def progress_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored alongside the tables it writes."""
        return f"{self.folder}/_progress/{stream_name}"

    def _create(self, spec: TableSpec, name: str, location: str) -> None:
        """Create the table, recovering any data left by a session with no persistent metastore."""
        location_existed = files.exists(self.spark, location)
        files.make_folder(self.spark, location)
        fields = spec.commented_fields()
        if (
            location_existed
            and self.spark.read.schema(spec.schema).parquet(location).inputFiles()
        ):
            file_schema = self.spark.read.parquet(location, mergeSchema=True).schema
            fields += [
                column for column in file_schema if column.name not in spec.schema.names
            ]
        partition_ddl = (
            f"PARTITIONED BY ({', '.join(spec.partition_by)})"
            if spec.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({StructType(fields).toDDL()}) USING parquet "
            f"OPTIONS ({_storage_options(spec)}) {partition_ddl} "
            f"COMMENT {sql_literal(spec.comment)} LOCATION {sql_literal(location)}"
        )
        if location_existed and spec.partition_by:
            self.spark.catalog.recoverPartitions(name)


class Table:
    """A warehouse table with schema evolution.

    Writes match columns by name. Columns missing from the input are filled with null; new input
    columns are added to the table and read as null in existing rows.
    """

    def __init__(self, spark: SparkSession, name: str, spec: TableSpec):
        self.spark = spark
        self.name = name
        self.spec = spec

    def read(self, **partition: str | int) -> DataFrame:
        """Read the current rows of the table or the given partition, declared columns first."""
        self.spark.catalog.refreshTable(self.name)
        rows = self.spark.table(self.name)
        for column, value in partition.items():
            rows = rows.filter(F.col(column) == value)
        spec_cols = self.spec.schema.names
        return rows.selectExpr(
            *spec_cols, *(f"`{c}`" for c in rows.columns if c not in spec_cols)
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._conform(rows).write.insertInto(self.name)

    def overwrite(self, rows: DataFrame, **partition: str | int) -> None:
        """Overwrite only the partitions that receive rows (dynamic partition overwrite).

        Partition values may be passed as keyword arguments instead of columns. Spark stages new
        partitions and moves them into place on commit, so `rows` may read from this table.
        """
        if not self.spec.partition_by:
            raise ValueError(
                f"a failed overwrite would empty {self.name}; use a versioned table"
            )
        with self._unique(rows):
            self._replace(rows, partition)

    def replace_partitions(
        self, rows: DataFrame, column: str, stale_values: Collection[str | int]
    ) -> None:
        """Overwrite partitions, then clear those in `stale_values` that received no new rows."""
        with self._unique(rows):
            self._replace_and_clear(rows, {}, column, stale_values)

    def replace_periods(
        self,
        rows: DataFrame,
        periods: PeriodRange,
        regroup: bool = True,
        **partition: str,
    ) -> None:
        """Replace all data in `periods` with `rows`, leaving other periods unchanged.

        Periods in the range that receive no rows are cleared. A duplicate key or an out-of-range
        row fails the write before any data changes. Unless `regroup` is False, rows are first
        rebalanced by period to produce fewer, larger files; a large period spans many tasks.
        """
        stale_periods = [
            p for p in self.partitions("fisc_per", **partition) if p in periods
        ]
        with self._unique(rows):
            validated_df = rows.withColumn("fisc_per", _validate_period(periods))
            if regroup and not periods.is_single:
                validated_df = validated_df.hint("rebalance", "fisc_per")
            self._replace_and_clear(validated_df, partition, "fisc_per", stale_periods)

    def partitions(self, column: str, **partition: str | int) -> set[str]:
        """Return the values of a partition column that are registered in the catalog."""
        clause = _partition_clause(partition)
        listing = self.spark.sql(f"SHOW PARTITIONS {self.name} {clause}").collect()
        return {
            dict(part.split("=") for part in row[0].split("/"))[column]
            for row in listing
        }

    def add_partition(self, **partition: str | int) -> None:
        """Register a partition in the catalog, even if it has no rows."""
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS {_partition_clause(partition)}"
        )

    def clear(self, **partition: str | int) -> None:
        """Delete a partition's rows and drop it from the catalog."""
        clause = _partition_clause(partition)
        columns = self.spark.table(self.name).columns
        null_exprs = ", ".join("NULL" for column in columns if column not in partition)
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {clause} SELECT {null_exprs} WHERE false"
        )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clause}")

    @contextmanager
    def _unique(self, rows: DataFrame) -> Iterator[None]:
        """Validate key uniqueness, persisting `rows` so the write does not recompute them."""
        if not self.spec.key:
            yield
            return
        rows.persist()
        try:
            assert_unique(rows, self.spec.key, self.name)
            yield
        finally:
            rows.unpersist()

    def _replace_and_clear(
        self,
        rows: DataFrame,
        partition: Mapping[str, str],
        column: str,
        stale_values: Collection,
    ) -> None:
        if not stale_values:
            self._replace(rows, partition)
            return
        observation = Observation()
        self._replace(
            rows.observe(observation, F.collect_set(column).alias(column)), partition
        )
        for value in set(stale_values).difference(observation.get[column]):
            self.clear(**{column: value}, **partition)

    def _replace(self, rows: DataFrame, partition: Mapping[str, str | int]) -> None:
        rows = rows.withColumns(
            {column: F.lit(value) for column, value in partition.items()}
        )
        with default_setting(rows.sparkSession, *_MAX_WRITERS_SETTING):
            self._conform(rows).write.insertInto(self.name, overwrite=True)

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Reorder and cast columns to match the table schema."""
        input_cols = set(rows.columns)
        cast_exprs = (
            f"CAST({f'`{f.name}`' if f.name in input_cols else 'NULL'} AS {f.dataType.simpleString()})"
            for f in self._columns_for(rows)
        )
        return rows.selectExpr(*cast_exprs)

    def _columns_for(self, rows: DataFrame) -> StructType:
        """Add any new columns in `rows` to the table and return the resulting schema."""
        schema = self.spark.table(self.name).schema
        new_cols = StructType(
            [f for f in rows.schema if f.name not in schema.names]
        ).toNullable()
        if not new_cols.fields:
            return schema
        self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({new_cols.toDDL()})")
        return self.spark.table(self.name).schema


class VersionedTable:
    """A table that is fully replaced on each write, possibly with rows derived from itself.

    An in-place overwrite would lose the only copy if the job failed midway. Instead, each snapshot
    is written to its own partition, and a view with the table's name is switched to it once the
    write completes. The previous version is retained so that a step can be retried.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec, versions_table: Table):
        self.name = f"{warehouse.database}.{spec.name}"
        self._warehouse = warehouse
        self._spec = spec
        self._versions = versions_table

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version (default: latest). The result is empty if it does not exist."""
        version = max(self._stored(), default=-1) if version is None else version
        return self._versions.read(version=version).drop("version")

    def write(self, rows: DataFrame, version: int | None = None) -> None:
        """Write the next snapshot. Pass `version` to make retries idempotent."""
        existing_versions = self._stored()
        version = max(existing_versions, default=-1) + 1 if version is None else version
        self._versions.overwrite(rows, version=version)
        self._versions.add_partition(version=version)
        self._show(version)
        for expired_version in (v for v in existing_versions if v < version - 1):
            self._versions.clear(version=expired_version)

    def with_view(self) -> "VersionedTable":
        """Recreate the view if it was lost when the writing session ended, and return `self`."""
        if not self._warehouse.spark.catalog.tableExists(self.name):
            self._show(max(self._stored(), default=-1))
        return self

    def _show(self, version: int) -> None:
        self._warehouse.publish_view(
            self._spec.name,
            f"SELECT * EXCEPT (version) FROM {self._versions.name} WHERE version = {version}",
        )

    def _stored(self) -> list[int]:
        return [int(version) for version in self._versions.partitions("version")]


def _versioned_spec(spec: TableSpec) -> TableSpec:
    schema = StructType([*spec.schema, StructField("version", LONG)])
    return replace(
        spec, name=f"{spec.name}_versions", schema=schema, partition_by=("version",)
    )


def _storage_options(spec: TableSpec) -> str:
    """Build table options, disabling Parquet features that slow writes without helping reads.

    Allocated amounts have too many distinct values for dictionary encoding. Amounts and labels span
    a similar range in every file, so their min/max statistics would allow almost no data skipping.
    """
    amount_cols = [f.name for f in spec.schema if isinstance(f.dataType, DoubleType)]
    dictionary_cols = [name for name in spec.schema.names if name not in amount_cols]
    options = {"partitionOverwriteMode": "dynamic", "compression": COMPRESSION}
    options["parquet.size.statistics.enabled"] = "false"
    for name in (*amount_cols, *spec.labels):
        options[f"parquet.column.statistics.enabled#{name}"] = "false"
    if amount_cols:
        options["parquet.enable.dictionary"] = "false"
        options |= {
            f"parquet.enable.dictionary#{name}": "true" for name in dictionary_cols
        }
    return ", ".join(
        f"{sql_literal(key)} {sql_literal(value)}" for key, value in options.items()
    )


def _partition_clause(partition: Mapping[str, str | int]) -> str:
    parts = ", ".join(
        f"{column} = {sql_literal(value)}" for column, value in partition.items()
    )
    return f"PARTITION ({parts})" if parts else ""


def _validate_period(periods: PeriodRange) -> Column:
    message = F.format_string(
        f"period %s is outside {periods.start}-{periods.end}", "fisc_per"
    )
    return F.when(periods.condition(), F.col("fisc_per")).otherwise(
        F.raise_error(message)
    )
