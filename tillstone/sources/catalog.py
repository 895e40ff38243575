"""Output schemas: Parquet tables in the Spark catalog, protected against partial writes by interrupted jobs.

Each table alternates between a blue and a green folder. New data is written to the inactive one and the
catalog is then pointed at it, so a job can read the table it overwrites, and a failed job changes nothing.
A JSON metadata file stored with the data lets a session without a metastore re-register the table.
"""

import json
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstone.sources.files import write_and_read
from tillstone.sources.folders import Folder
from tillstone.sources.scratch import make_scratch_path, make_unique_name
from tillstone.sources.tables import Table

BLUE_GREEN_SUFFIXES = (".blue", ".green")
METADATA_FILE = "_table.json"
BATCH_COLUMN = "batch"
STAGING_SUFFIX = "__draft"


@dataclass(frozen=True)
class _TableMetadata:
    """Metadata written alongside a table's data once the write is complete."""

    version: int
    columns: dict
    partition_by: str | None
    properties: dict[str, object]

    def folder(self, table: str) -> str:
        return table + BLUE_GREEN_SUFFIXES[self.version % 2]

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.columns).toNullable()


class Schema:
    """A catalog schema, created if missing. Each table supports only one writer at a time."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        location_clause = (
            ""
            if location is None
            else f" LOCATION {_quote_sql_string(Folder(spark, location).uri)}"
        )
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS IDENTIFIER({_quote_sql_string(name)}){location_clause}"
        )
        self.folder = Folder(
            spark, location or spark.catalog.getDatabase(name).locationUri
        ).create()
        for table in {
            name.rpartition(".")[0]
            for name in self.folder.names()
            if name.endswith(BLUE_GREEN_SUFFIXES)
        }:
            if (metadata := self._describe(table)) and self._is_unpublished(
                table, metadata
            ):
                self._publish(table, metadata)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Schema":
        """Create an empty schema in the shared scratch space, without registering anything in the catalog."""
        return _UnregisteredSchema(
            spark, make_unique_name(label), make_scratch_path(spark, label)
        )

    def starting_from(self, folder: str, *tables: Table) -> "Schema":
        """Seed any missing tables from the data in ``folder``, using copy-on-write."""
        for table in tables:
            if not self.has(table.name):
                self._register(
                    table.name, table.ddl, Folder(self.spark, table.path(folder)).uri
                )
        return self

    def tables(self) -> list[str]:
        """Return the names of the schema's tables."""
        rows = self.spark.sql(
            f"SHOW TABLES IN IDENTIFIER({_quote_sql_string(self.name)})"
        ).collect()
        return sorted(
            row.tableName
            for row in rows
            if not (row.isTemporary or row.tableName.endswith(STAGING_SUFFIX))
        )

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.name}.{table}")

    def read(self, table: str) -> DataFrame:
        """Read the table's current version, with its columns in the order they were written."""
        metadata = self._describe(table)
        if metadata is None:
            return self._read_foreign(table)
        return self._scan(metadata.folder(table), metadata)

    def properties(self, table: str) -> dict[str, object]:
        """Return the table properties that ``replace`` committed with the data."""
        metadata = self._describe(table)
        return metadata.properties if metadata else {}

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        properties: Mapping[str, object] | None = None,
    ) -> None:
        """Overwrite the table's data and columns with ``df``, which may be derived from the table itself."""
        old_metadata = self._describe(table)
        new_metadata = _TableMetadata(
            old_metadata.version + 1 if old_metadata else 0,
            df.schema.jsonValue(),
            partition_by,
            dict(properties or {}),
        )
        self._write(df, new_metadata.folder(table), partition_by)
        self._commit(table, new_metadata, old_metadata)

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the table, creating the table if it is missing."""
        metadata = self._describe(table)
        if metadata is None:
            self.replace(
                table, self.read(table).unionByName(df) if self.has(table) else df
            )
        else:
            self._write_into(table, metadata, df, "append")

    def append_batch(self, table: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as partition ``batch_id`` and read it back. Writing the same batch again overwrites it."""
        old_metadata = self._describe(table)
        metadata = old_metadata or _TableMetadata(
            0,
            df.selectExpr("*", f"0L AS {BATCH_COLUMN}").schema.jsonValue(),
            BATCH_COLUMN,
            {},
        )
        saved_df = write_and_read(
            df,
            self.folder.path(f"{metadata.folder(table)}/{BATCH_COLUMN}={batch_id}"),
            self.spark,
        )
        if old_metadata:
            self._alter(
                table, f"ADD IF NOT EXISTS PARTITION ({BATCH_COLUMN} = {batch_id})"
            )
        else:
            self._commit(table, metadata)
        return saved_df

    def replace_partitions(
        self,
        table: str,
        transform: Callable[[DataFrame], DataFrame],
        properties: Mapping[str, object] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``transform(current data)``, and update any given properties.

        The new partitions are fully staged before any existing one is modified. If a job is interrupted
        during the overwrite, ``settle`` completes it, so no rows are lost.
        """
        self.settle(table)
        old_metadata = self._describe(table)
        self._write(
            transform(self.read(table)).to(old_metadata.struct),
            f"_staging/{table}.partitions",
            old_metadata.partition_by,
        )
        new_metadata = replace(
            old_metadata, properties={**old_metadata.properties, **(properties or {})}
        )
        self.folder.write_text(
            f"_staging/{table}.state", json.dumps(asdict(new_metadata))
        )
        self.settle(table)

    def settle(self, table: str) -> None:
        """Commit any pending partitions and properties staged by ``replace_partitions``."""
        staged = self._description_in(f"_staging/{table}.state")
        current = self._describe(table)
        if staged and (current is None or current.version <= staged.version):
            self._write_into(
                table,
                staged,
                self._scan(f"_staging/{table}.partitions", staged),
                "overwrite",
            )
            self.folder.write_text(
                f"{staged.folder(table)}/{METADATA_FILE}", json.dumps(asdict(staged))
            )
            self.folder.write_text(f"_staging/{table}.state")

    def partition_column(self, table: str) -> str | None:
        """Return the partition column set by ``replace``, or None if there is none."""
        metadata = self._describe(table)
        return metadata and metadata.partition_by

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the staging area, overwriting anything previously staged under ``name``."""
        return write_and_read(df, self.folder.path(f"_staging/{name}"), self.spark)

    def _describe(self, table: str) -> _TableMetadata | None:
        """Return the metadata of the latest committed version, or None if this class never wrote the table."""
        committed = filter(
            None,
            (
                self._description_in(f"{table}{suffix}/{METADATA_FILE}")
                for suffix in BLUE_GREEN_SUFFIXES
            ),
        )
        return max(committed, key=lambda metadata: metadata.version, default=None)

    def _description_in(self, path: str) -> _TableMetadata | None:
        """Parse a metadata file, returning None if it is missing, empty or partially written."""
        with suppress(json.JSONDecodeError):
            return _TableMetadata(**json.loads(self.folder.read_text(path) or ""))
        return None

    def _write(self, df: DataFrame, folder: str, partition_by: str | None) -> None:
        df.write.parquet(
            self.folder.path(folder), mode="overwrite", partitionBy=partition_by
        )

    def _scan(self, folder: str, metadata: _TableMetadata) -> DataFrame:
        df = self.spark.read.schema(metadata.struct).parquet(self.folder.path(folder))
        return df.selectExpr(*metadata.struct.names) if metadata.partition_by else df

    def _write_into(
        self, table: str, metadata: _TableMetadata, df: DataFrame, mode: str
    ) -> None:
        location = self.folder.path(metadata.folder(table))
        writer = df.to(metadata.struct).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(location, mode=mode, partitionBy=metadata.partition_by)
        self._refresh(table, metadata.partition_by)

    def _read_foreign(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.name}.{table}")

    def _alter(self, table: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._identifier(table)} {clause}")

    def _refresh(self, table: str, partition_by: str | None) -> None:
        if partition_by:
            self.spark.catalog.recoverPartitions(f"{self.name}.{table}")
        else:
            self.spark.catalog.refreshTable(f"{self.name}.{table}")

    def _commit(
        self,
        table: str,
        new_metadata: _TableMetadata,
        old_metadata: _TableMetadata | None = None,
    ) -> None:
        """Commit the new version by writing its metadata file, and point the catalog at it."""
        self.folder.write_text(
            f"{new_metadata.folder(table)}/{METADATA_FILE}",
            json.dumps(asdict(new_metadata)),
        )
        self._publish(table, new_metadata, old_metadata)

    def _is_unpublished(self, table: str, latest_metadata: _TableMetadata) -> bool:
        """Return whether the catalog entry is missing, or an interrupted job left it on the previous version."""
        if not self.has(table):
            return True
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._identifier(table)}"
        ).collect()
        location = {row.col_name: row.data_type for row in details}.get("Location", "")
        return location.endswith(
            "/"
            + replace(latest_metadata, version=latest_metadata.version - 1).folder(
                table
            )
        )

    def _publish(
        self,
        table: str,
        new_metadata: _TableMetadata,
        old_metadata: _TableMetadata | None = None,
    ) -> None:
        location = self.folder.path(new_metadata.folder(table))
        only_location_changed = (
            old_metadata
            and old_metadata.struct == new_metadata.struct
            and not (old_metadata.partition_by or new_metadata.partition_by)
        )
        if only_location_changed and self.has(table):
            self._alter(table, f"SET LOCATION {_quote_sql_string(location)}")
        else:
            self._register(
                table, new_metadata.struct.toDDL(), location, new_metadata.partition_by
            )

    def _register(
        self,
        table: str,
        columns_ddl: str,
        location: str,
        partition_by: str | None = None,
    ) -> None:
        """Register a table under a staging name, then rename it, so readers see it only after partition recovery."""
        target_name = self._identifier(table)
        staging_name = self._identifier(table + STAGING_SUFFIX)
        partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {staging_name}")
        self.spark.sql(
            f"CREATE TABLE {staging_name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {_quote_sql_string(location)}"
        )
        self._refresh(table + STAGING_SUFFIX, partition_by)
        self.spark.sql(f"DROP TABLE IF EXISTS {target_name}")
        self.spark.sql(f"ALTER TABLE {staging_name} RENAME TO {target_name}")

    def _identifier(self, table: str) -> str:
        return f"IDENTIFIER({_quote_sql_string(f'{self.name}.{table}')})"


class _UnregisteredSchema(Schema):
    """A schema that tracks its tables in memory instead of in the Spark catalog."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.folder = Folder(spark, location).create()
        self._tables: dict[str, tuple[str, str]] = {}

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def has(self, table: str) -> bool:
        return table in self._tables

    def _read_foreign(self, table: str) -> DataFrame:
        columns_ddl, location = self._tables[table]
        return self.spark.read.schema(columns_ddl).parquet(location)

    def _register(
        self,
        table: str,
        columns_ddl: str,
        location: str,
        partition_by: str | None = None,
    ) -> None:
        self._tables[table] = columns_ddl, location

    def _alter(self, table: str, clause: str) -> None:
        """No-op: there is no catalog entry to alter."""

    def _refresh(self, table: str, partition_by: str | None) -> None:
        """No-op: there is no catalog entry to refresh."""


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
