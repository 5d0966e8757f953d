"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from gurney.session import materialize, get_shuffle_partitions

# Fraction of rows sampled to detect hot keys. Affects partitioning, not results.
HOT_KEY_SAMPLE_FRACTION = 0.01
# Hot keys are salted into buckets this many times smaller than the average shuffle partition.
SALT_BUCKETS_PER_TASK = 8
# A region dimension up to this size is broadcast regardless of the session's threshold.
MAX_REGION_BYTES = 2**20


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    by_hash: bool = False,
) -> DataFrame:
    """Join a large ``df`` to a ``lookup`` with few rows per key, using any inner or left join.

    A lookup under the session's broadcast threshold is left for Spark to broadcast. A larger one
    requires a shuffle, which would send all rows of a hot key to one task. Hot keys are therefore
    salted, and their lookup rows replicated for each salt value. If the lookup is much smaller
    than ``df``, set ``by_hash`` to use a shuffle hash join and avoid sorting.
    """
    if (
        estimate_size_bytes(lookup)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        return df.join(lookup, key, how)
    hot_keys = broadcast(_find_hot_keys(df, key))
    n_buckets = coalesce("_pieces", lit(1))
    # Hashing the partition id spreads identical rows and keeps the salt stable on task retries.
    salt = pmod(xxhash64(*df.columns, spark_partition_id()), n_buckets)
    salted = df.join(hot_keys, key, "left").select(*df.columns, salt.alias("_salt"))
    salts = explode(sequence(lit(0), n_buckets - 1))
    replicated = lookup.join(hot_keys, key, "left").select(
        *lookup.columns, salts.alias("_salt")
    )
    if by_hash:
        replicated = replicated.hint("shuffle_hash")
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def with_hash_join_hint(dimension: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if the dimension is too big to broadcast, to avoid sorting facts."""
    if (
        estimate_size_bytes(dimension)
        <= dimension.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        return dimension
    return dimension.hint("shuffle_hash")


def with_region_name(
    df: DataFrame, regions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``region_name`` by code. Two-digit codes limit the dimension to 100 regions."""
    if estimate_size_bytes(regions) <= MAX_REGION_BYTES:
        return df.join(broadcast(regions), "region_code", how)
    return join_lookup(df, regions, "region_code", how)


def with_region_code(aggregated: DataFrame, installations: DataFrame) -> DataFrame:
    """Add ``region_code``, null if unknown. The input must have few rows per installation."""
    region_lookup = installations.select("installation_id", "region_code")
    return aggregated.join(region_lookup, "installation_id", "left")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses for broadcast decisions. PySpark does not expose it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that need more than one salt bucket, with the bucket count in ``_pieces``.

    Key frequencies sum to one, so there are fewer than ``SALT_BUCKETS_PER_TASK`` hot keys per task.
    """
    total_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    key_counts = (
        df.select(key).sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    bucket_size = ceil(key_counts.agg(F.sum("count")).scalar() / total_buckets)
    bucket_counts = key_counts.select(
        key, ceil(col("count") / bucket_size).alias("_pieces")
    )
    return materialize(bucket_counts.where(col("_pieces") > 1))
