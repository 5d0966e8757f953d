"""Maintain a copy of the facts for looking up one installation's history without a full scan.

Facts are hash partitioned by installation id and sorted by that id within each partition. A lookup
reads one partition, and Parquet statistics skip the row groups of other installations.
"""

from zlib import crc32

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, row_number

from gurney.operators.joins import with_region_name
from gurney.session import run_concurrently
from gurney.sources.store import Store
from gurney.sources.tables import StarSchema

FACTS = "facts_by_installation"


def index_facts(star: StarSchema, store: Store, n_partitions: int = 64) -> None:
    """Publish all facts hash partitioned by installation, along with current installation names."""
    partition_key = (
        F.crc32(col("installation_id").cast("string").cast("binary")) % n_partitions
    )
    sort_order = [col(name) for name in ("installation_id", "date", "fact_id")]
    facts = star.facts.repartitionByRange(partition_key, *sort_order)
    installations = with_region_name(star.installations, star.regions, "left")
    names = installations.select("installation_id", "installation_name", "region_name")
    existing_partitions = store.parts(FACTS) if store.has(FACTS) else []
    run_concurrently(
        store.spark,
        lambda: store.replace_parts(
            FACTS, facts, partition_key, existing_partitions, order=sort_order
        ),
        lambda: store.replace("installation_names", names),
    )
    store.mark(installation_parts=n_partitions)
    store.publish()


def lookup_installation_history(store: Store, installation_id: int) -> DataFrame:
    """Return all facts for an installation, with ``version`` and ``is_current`` columns."""
    matches_id = col("installation_id") == installation_id
    names = store.read("installation_names").where(matches_id)
    partition = crc32(str(installation_id).encode()) % store.marks["installation_parts"]
    version_window = Window.partitionBy("date", "metric").orderBy("fact_id")
    return (
        store.read(FACTS, [str(partition)])
        .where(matches_id)
        .select(
            "fact_id",
            "installation_id",
            *(names.select(name).scalar().alias(name) for name in names.columns[1:]),
            "date",
            "metric",
            "value",
            "is_region_total",
            row_number().over(version_window).cast("bigint").alias("version"),
            lead("fact_id").over(version_window).isNull().alias("is_current"),
        )
    )
