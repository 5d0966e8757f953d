"""Open the project's tables as batch DataFrames, streams or isolated working copies."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gurney.schemas import SCHEMAS
from gurney.session import new_scratch_folder
from gurney.sources import files
from gurney.sources.store import Store

STAR_TABLES = ("dim_region", "dim_installation", "fact_ed_daily")
# The retired ids and names of installations that were merged into others.
ALIASES_TABLE = "installation_aliases"
# Facts superseded during an installation merge, stored under their original installation id.
DISPLACED_FACTS_TABLE = "displaced_facts"

# Maximum input per micro-batch, so a backlog is processed in steps that each survive a restart.
BATCH_BYTES = 16 * 2**30


class StarSchema(NamedTuple):
    """The three tables of the star schema."""

    regions: DataFrame
    installations: DataFrame
    facts: DataFrame


def read_star_from_store(store: Store) -> StarSchema:
    """Read all three star schema tables from the same version of a store."""
    return StarSchema(*(store.read(name) for name in STAR_TABLES))


def read_star(spark: SparkSession, folder: str) -> StarSchema:
    """Read the latest version of the star schema in a folder."""
    return read_star_from_store(Store(spark, folder))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from a folder using its declared schema."""
    return Store(spark, folder).read(name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same version of a store."""
    store = Store(spark, folder)
    return [store.read(name) for name in names]


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fact_ed_daily")


def read_facts_and_installations(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "fact_ed_daily", "dim_installation")


def read_table_or_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` from the store at ``path``, falling back to plain Parquet files."""
    store = Store(spark, path)
    return (
        store.read(name)
        if store.has(name)
        else spark.read.schema(SCHEMAS[name]).parquet(path)
    )


def stream_files(spark: SparkSession, landing_path: str, name: str) -> DataFrame:
    """Stream the Parquet files arriving at ``landing_path``, with the schema of table ``name``."""
    if files.is_file(spark, landing_path):
        # The file source requires a folder or a glob, so wrap a single file name in a glob.
        folder, _, file_name = files.qualify_path(spark, landing_path).rpartition("/")
        landing_path = f"{folder}/{{{file_name}}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    return reader.parquet(landing_path)


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the data files of a table in a store."""
    locations = Store(spark, folder).locations(name)
    return reduce(
        DataFrame.union, (stream_files(spark, location, name) for location in locations)
    )


def create_temp_store(spark: SparkSession) -> Store:
    """Create an empty store that is deleted when the application exits."""
    return Store(spark, new_scratch_folder(spark))


def create_working_copy(spark: SparkSession, folder: str, *names: str) -> Store:
    """Shallow-clone the named tables into a temporary store, leaving the originals untouched.

    All tables and commit metadata from earlier jobs, such as aliases and used ids, are included,
    so a job behaves the same on the copy as it would on the source.
    """
    source_store = Store(spark, folder)
    temp_store = create_temp_store(spark)
    temp_store.copy_from(source_store, *names, *source_store.names())
    temp_store.mark(**source_store.marks)
    temp_store.publish()
    return temp_store
