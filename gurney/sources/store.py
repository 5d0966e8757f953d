"""A versioned table store with atomic multi-table commits.

Plain Parquet and CSV folders cannot be replaced atomically, let alone three of them together. A
job therefore writes to new subfolders and then publishes a small JSON manifest listing the folders
of each table. Nothing is overwritten or deleted: readers see either the old or the new snapshot,
and an interrupted job leaves only orphaned folders that no version references.

A folder that contains only ``<table>.parquet`` is also a valid store, with no versions yet.
"""

import json
import logging
import re
import uuid
from collections.abc import Collection, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gurney.schemas import METADATA_SCHEMAS, SCHEMAS
from gurney.sources import csv_files, files

log = logging.getLogger(__name__)

# Partition name for rows written without a partition expression.
UNPARTITIONED = ""


class _TableMetadata(NamedTuple):
    format: str
    schema: dict
    parts: dict[str, list[str]]


class Store:
    """A snapshot of a folder's tables at the latest version when opened, plus unpublished changes.

    ``marks`` holds commit metadata published with the tables, such as the last applied batch id,
    which lets a restarted job skip completed work. A store supports only one writer at a time. A
    job fails if it detects that another has published in the meantime, but this check is not a
    lock: it cannot detect two jobs publishing simultaneously.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = files.qualify_path(spark, str(folder))
        self.reload()

    def reload(self) -> None:
        """Load the latest version, discarding any unpublished changes."""
        names = files.list_names(self.spark, f"{self.folder}/_versions")
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self.version = max(versions, default=0)
        manifest = {"tables": {}, "marks": {}}
        if self.version:
            manifest = json.loads(
                files.read_text(self.spark, self._version_file(self.version))
            )
        self._tables = {
            name: _TableMetadata(**table) for name, table in manifest["tables"].items()
        }
        self.marks: dict[str, Any] = manifest["marks"]
        self._new_marks: dict[str, Any] = {}

    def names(self) -> list[str]:
        """List the tables that have been written or copied to this store."""
        return list(self._tables)

    def has(self, name: str) -> bool:
        return self._find(name) is not None

    def format(self, name: str) -> str:
        """Return a table's storage format, ``parquet`` or ``csv``."""
        return self._table(name).format

    def parts(self, name: str) -> list[str]:
        """List a table's partitions, which can be read and overwritten individually."""
        return list(self._table(name).parts)

    def locations(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """List a table's data folders, optionally limited to the given partitions."""
        return [
            location if ":/" in location else f"{self.folder}/{location}"
            for partition, locations in self._table(name).parts.items()
            if partitions is None or partition in partitions
            for location in locations
        ]

    def read(
        self,
        name: str,
        partitions: Collection[str] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read a table, or only the given partitions, using its declared schema by default."""
        return self.read_folders(name, self.locations(name, partitions), schema)

    def read_folders(
        self, name: str, locations: list[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read a subset of a table's ``locations``."""
        table = self._table(name)
        schema = schema or StructType.fromJson(table.schema)
        if not locations:
            return empty_table(self.spark, schema)
        if table.format == "csv":
            return csv_files.read_internal(self.spark, locations, schema)
        return self.spark.read.schema(schema).parquet(*locations)

    def read_in_full(
        self, name: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table including its metadata columns, as required by jobs that write it back."""
        table = self._table(name)
        metadata_fields = (
            METADATA_SCHEMAS.get(name, []) if table.format == "parquet" else []
        )
        return self.read(
            name,
            partitions,
            StructType([*StructType.fromJson(table.schema), *metadata_fields]),
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        format: str = "parquet",
        hide: Collection[str] = (),
        gzip: bool = False,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows read back from storage.

        Columns in ``hide`` are written and returned, but excluded from the table's schema.
        ``gzip`` compresses the files of a CSV table.
        """
        location = self._write(name, df, format, gzip)
        schema = _get_data_schema(name, df.drop(*hide)).jsonValue()
        self._tables[name] = _TableMetadata(format, schema, {UNPARTITIONED: [location]})
        return self.read(name, schema=_get_data_schema(name, df))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a Parquet table and return only the new rows, read back from storage."""
        existing_table = self._find_to_extend(name, "parquet")
        appended_df = self.replace(name, df)
        self._put_before(name, existing_table)
        return appended_df

    def append_parts(
        self,
        name: str,
        df: DataFrame,
        partition_col: Column,
        order: Sequence[Column] = (),
    ) -> DataFrame:
        """Like ``append``, but partition the rows by ``partition_col``."""
        existing_table = self._find_to_extend(name, "parquet")
        self.replace_parts(
            name,
            df,
            partition_col,
            existing_table.parts if existing_table else (),
            order=order,
        )
        appended_df = self.read(name)
        self._put_before(name, existing_table)
        return appended_df

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partition_col: Column,
        replaced: Collection[str] = (),
        format: str = "parquet",
        order: Sequence[Column] = (),
        hide: Collection[str] = (),
    ) -> list[str]:
        """Overwrite the partitions present in ``df`` and return their names.

        ``partition_col`` gives each row's partition, such as its week, and ``order`` sorts each
        Parquet file. Other partitions are unchanged, except that those in ``replaced`` are cleared.
        """
        existing_table = self._find_to_extend(name, format)
        location = self._new_location(name)
        folder = f"{self.folder}/{location}"
        if format == "csv":
            csv_files.write_partitioned(df, folder, partition_col)
        else:
            sorted_df = df.withColumn("part", partition_col).sortWithinPartitions(
                "part", *order
            )
            sorted_df.write.parquet(folder, partitionBy="part")
        partition_names = files.list_partitions(self.spark, folder)
        new_partitions = {p: [f"{location}/part={p}"] for p in partition_names}
        old_partitions = existing_table.parts if existing_table else {}
        retained = {
            p: folders for p, folders in old_partitions.items() if p not in replaced
        }
        schema = _get_data_schema(name, df.drop(*hide)).jsonValue()
        self._tables[name] = _TableMetadata(format, schema, retained | new_partitions)
        return partition_names

    def rewrite_part(self, name: str, partition: str, df: DataFrame) -> None:
        """Overwrite a single partition of a table with ``df``."""
        table = self._table(name)
        location = self._write(name, df, table.format)
        self._tables[name] = table._replace(parts=table.parts | {partition: [location]})

    def drop_folders(self, name: str, locations: Collection[str]) -> None:
        """Remove ``locations`` from a table's metadata without deleting their files."""
        table, partitions = self._table(name), {}
        for partition, folders in table.parts.items():
            resolved = zip(folders, self.locations(name, [partition]))
            if retained := [
                folder for folder, location in resolved if location not in locations
            ]:
                partitions[partition] = retained
        self._tables[name] = table._replace(parts=partitions)

    def copy_from(self, source: "Store", *names: str) -> None:
        """Shallow-clone tables from another store. Files are immutable, so no data is copied."""
        for name in names:
            table = source._table(name)
            partitions = {p: source.locations(name, [p]) for p in table.parts}
            self._tables[name] = table._replace(parts=partitions)

    def keep_as(self, name: str, snapshot_name: str) -> None:
        """Snapshot a table's current state under another name without copying data."""
        self._tables[snapshot_name] = self._table(name)

    def mark(self, **marks: Any) -> None:
        """Stage commit metadata that takes effect only on the next ``publish``."""
        self._new_marks.update(marks)

    def publish(self) -> None:
        """Atomically commit all pending changes as a new version."""
        tables = {name: table._asdict() for name, table in self._tables.items()}
        marks = self.marks | self._new_marks
        manifest = json.dumps({"tables": tables, "marks": marks}, sort_keys=True)
        files.create_text_file(
            self.spark, self._version_file(self.version + 1), manifest
        )
        self.version, self.marks = self.version + 1, marks
        log.info("Published version %d of %s.", self.version, self.folder)

    def superseded_folders(self) -> list[str]:
        """List folders from older versions and interrupted jobs that this version does not use.

        They can be expired once no reader or shallow clone depends on an older version.
        """
        referenced_folders = {
            "/".join(location.split("/")[:2])
            for table in self._tables.values()
            for locations in table.parts.values()
            for location in locations
        }
        return [
            f"{self.folder}/{name}/{entry}"
            for name in self._tables
            for entry in sorted(files.list_names(self.spark, f"{self.folder}/{name}"))
            if (version_match := re.fullmatch(r"v([0-9]+)-[0-9a-f]{8}", entry))
            and int(version_match[1]) <= self.version
            and f"{name}/{entry}" not in referenced_folders
        ]

    def _version_file(self, version: int) -> str:
        return f"{self.folder}/_versions/{version:08d}.json"

    def _find(self, name: str) -> _TableMetadata | None:
        if name in self._tables:
            return self._tables[name]
        unversioned_path = f"{name}.parquet"
        if name in SCHEMAS and files.exists(
            self.spark, f"{self.folder}/{unversioned_path}"
        ):
            return _TableMetadata(
                "parquet",
                SCHEMAS[name].jsonValue(),
                {UNPARTITIONED: [unversioned_path]},
            )
        return None

    def _find_to_extend(self, name: str, format: str) -> _TableMetadata | None:
        table = self._find(name)
        if table and table.format != format:
            raise ValueError(
                f"{name} in {self.folder} is {table.format} and cannot take {format}."
            )
        return table

    def _table(self, name: str) -> _TableMetadata:
        table = self._find(name)
        if table is None:
            raise FileNotFoundError(f"There is no table {name} in {self.folder}.")
        return table

    def _put_before(self, name: str, existing_table: _TableMetadata | None) -> None:
        """Turn the last overwrite into an append by prepending the table's previous folders."""
        if existing_table:
            new_partitions = self._tables[name].parts
            merged = {
                p: [*existing_table.parts.get(p, []), *new_partitions[p]]
                for p in new_partitions
            }
            self._tables[name] = existing_table._replace(
                parts=existing_table.parts | merged
            )

    def _new_location(self, name: str) -> str:
        return f"{name}/v{self.version + 1}-{uuid.uuid4().hex[:8]}"

    def _write(self, name: str, df: DataFrame, format: str, gzip: bool = False) -> str:
        location = self._new_location(name)
        folder = f"{self.folder}/{location}"
        if format == "csv":
            csv_files.write_unpartitioned(df, folder, gzip)
        else:
            df.write.parquet(folder)
        return location


def _get_data_schema(name: str, df: DataFrame) -> StructType:
    return df.drop(*(field.name for field in METADATA_SCHEMAS.get(name, []))).schema


def collect_partition_names(df: DataFrame, partition_col: Column) -> list[str]:
    """Collect the distinct partition names. Cardinality is low: dates, weeks or hash buckets."""
    return [
        name for (name,) in df.select(partition_col.cast("string")).distinct().collect()
    ]


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)
