"""Fuzzy matching and clustering of installation names.

The name is an installation's natural key, so each new spelling would get its own id and split that
facility's history. Names are normalized and then compared within their region.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    min_by,
    named_struct,
    pandas_udf,
    regexp_replace,
    struct,
)

from gurney.functions.text import padded_code
from gurney.operators.components import connected_components
from gurney.operators.edit_distance import edit_distance_join
from gurney.operators.joins import join_lookup
from gurney.session import materialize


def normalize_name(name: Column | str) -> Column:
    """Lowercase the name, strip accents, and keep only letters and digits."""

    # Spark has no built-in Unicode normalization.
    @pandas_udf("string")
    def decompose_and_lowercase(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFD").str.lower()

    return regexp_replace(decompose_and_lowercase(name), r"[^\p{L}\p{Nd}]+", "")


def _match_key(block: Column | str, text: Column | str) -> Column:
    """Build a struct of a blocking key, such as the region, and a normalized name."""
    return named_struct(lit("block"), block, lit("text"), text)


def _select_spellings(df: DataFrame, name_col: str) -> DataFrame:
    return df.select(
        padded_code("region_code").alias("region_code"), col(name_col).alias("name")
    )


def match_unknown_names(
    raw_installation: DataFrame, installations: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each staged name missing from the dimension to the closest known name in its region.

    Ties are broken by the lowest id. A name with no match within ``max_edits`` gets nulls.
    """
    known = installations.select(
        "region_code", col("installation_name").alias("name"), "installation_id"
    )
    unknown = (
        _select_spellings(raw_installation, "installation")
        .distinct()
        .join(known, "name", "anti")
    )
    names = materialize(
        known.where(col("region_code").isNotNull())
        .unionByName(unknown, allowMissingColumns=True)
        .withColumn("form", _match_key("region_code", normalize_name("name")))
    )
    known = names.where(col("installation_id").isNotNull())
    unknown = names.where(col("installation_id").isNull())

    lowest_id_per_key = known.groupBy("form").agg(
        F.min("installation_id").alias("matched_id"),
        min_by("name", "installation_id").alias("matched_name"),
    )
    matches = edit_distance_join(
        unknown.select("form.*"), known.select("form.*"), max_edits
    )
    best_matches = (
        matches.withColumn("form", _match_key("block", "entry"))
        .join(lowest_id_per_key, "form")
        .groupBy(_match_key("block", "probe").alias("form"))
        .agg(F.min(struct("distance", "matched_id", "matched_name")).alias("best"))
    )
    return join_lookup(unknown, materialize(best_matches), "form", "left").select(
        col("name").alias("installation"),
        "region_code",
        "best.matched_id",
        "best.matched_name",
        "best.distance",
    )


def cluster_names(
    raw_installation: DataFrame, installations: DataFrame, max_edits: int = 1
) -> DataFrame:
    """Cluster names transitively within ``max_edits``. The first in sort order is canonical."""
    spellings = _select_spellings(installations, "installation_name").union(
        _select_spellings(raw_installation, "installation")
    )
    members = _with_cluster_roots(spellings.distinct(), "name", max_edits)
    clusters = members.groupBy("root").agg(
        F.min("name").alias("canonical_name"), count("*").alias("cluster_size")
    )
    return join_lookup(members, clusters, "root").drop("root")


def find_duplicate_installations(installations: DataFrame) -> DataFrame:
    """Map each ``installation_id`` that has a region to the lowest id in its name cluster.

    Merges are harder to undo than suggestions, so matching is stricter. Linked names may differ by
    one letter but never a digit, which keeps numbered wings separate. Region total names must match
    exactly after normalization.
    """
    names = installations.select("installation_id", "installation_name", "region_code")
    # Block on the digits too: between names with the same digits, one edit can only affect a letter.
    block = concat_ws("/", regexp_replace("text", r"\p{L}+", ""), "region_code")
    allow_fuzzy = ~col("text").startswith("total")
    members = _with_cluster_roots(names, "installation_name", 1, block, allow_fuzzy)
    survivors = members.groupBy("root").agg(
        F.min("installation_id").alias("survivor_id")
    )
    return join_lookup(members, survivors, "root").select(
        "installation_id", "survivor_id"
    )


def _with_cluster_roots(
    df: DataFrame,
    name_col: str,
    max_edits: int,
    block: Column | str = "region_code",
    allow_fuzzy: Column | str = "true",
) -> DataFrame:
    """Return the rows that have a region, each with a ``root`` that identifies its name cluster.

    Two normalized ``text`` values are compared if they share a ``block`` and both satisfy
    ``allow_fuzzy``.
    """
    normalized = df.where(col("region_code").isNotNull()).withColumn(
        "text", normalize_name(name_col)
    )
    names = materialize(
        normalized.select(*df.columns, _match_key(block, "text").alias("node"))
    )
    candidates = names.select("node.*").where(allow_fuzzy)
    matches = edit_distance_join(candidates, candidates, max_edits).where(
        col("probe") < col("entry")
    )
    edges = matches.select(
        *(_match_key("block", side).alias(side) for side in ("probe", "entry"))
    )
    clustered = join_lookup(names, connected_components(edges), "node", "left")
    return materialize(
        clustered.select(*df.columns, coalesce("root", "node").alias("root"))
    )
