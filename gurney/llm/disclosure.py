"""Find terms that disclose an entity in the same text, based on document co-occurrence.

Cross joining each text's entities and terms would be too expensive for entity-dense texts such as
directories. Co-occurrences are instead counted in three parts that sum to the exact total:

1. In texts with few entities, every entity is paired with every term.
2. The remaining texts are flagged as ``crowded``. Entities that occur in exactly the same crowded
   texts form a group (``circle``), which is paired with each of their terms only once.
3. A group's largest text is excluded from pairing. Any qualifying pair also occurs in a second
   text, or its term is part of the entity itself, so it is already a candidate and only needs a
   lookup in the largest text.

A ``unit`` is either an entity or an entity group. A group uses the frequency of its rarest entity,
which is the first to be disclosed.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    bit_xor,
    coalesce,
    col,
    concat,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from gurney.llm.execution import settle
from gurney.operators.joins import join_lookup

FEW_ENTITIES_THRESHOLD = 8
# Each text's terms are salted into batches of about this size to spread the join across tasks.
TERM_BATCH_SIZE = 512


class DisclosureThreshold(NamedTuple):
    """Thresholds for deciding whether a term discloses an entity.

    Their pointwise mutual information (PMI) must exceed the fraction ``most`` of the entity's
    information content (IC). The term must also be part of the entity, or co-occur with it in at
    least ``min_texts`` distinct texts.
    """

    most: float
    min_texts: int
    n_docs: int

    def harmless(self) -> Column:
        """Return the maximum co-occurrence count that satisfies PMI <= ``most`` * IC."""
        return col("n_term") * (col("n_entity") / self.n_docs) ** (1 - self.most)


def find_disclosing_terms(
    texts: DataFrame, frequencies: DataFrame, threshold: DisclosureThreshold
) -> DataFrame:
    """Return (``row``, ``term``) pairs where the term discloses one of that text's entities.

    ``texts`` holds the distinct texts that contain an entity, each with its number of ``copies``,
    its distinct ``terms``, and its ``entities`` (a digest and the entity's own terms).
    ``frequencies`` holds each term's document frequency. The result may contain duplicates, as well
    as terms that do not occur in the paired text.
    """
    is_crowded = size(array_distinct("entities.entity")) > FEW_ENTITIES_THRESHOLD
    annotated_texts = texts.withColumns({"size": size("terms"), "crowded": is_crowded})
    mentions = settle(
        annotated_texts.select(
            "row", "copies", "size", "crowded", inline("entities")
        ).distinct()
    )
    entities = settle(
        _aggregate_entities(mentions, spare_largest=threshold.min_texts > 1)
    )
    enriched_mentions = settle(
        join_lookup(mentions.drop("spelled"), entities.drop("spelled"), "entity")
    )
    terms = settle(
        _prune_common_terms(annotated_texts, enriched_mentions, frequencies, threshold)
    )
    cooccurrences = _build_cooccurrences(enriched_mentions, terms, threshold)
    disclosing_pairs = settle(
        _find_disclosing_pairs(cooccurrences, entities, terms, threshold)
    )

    unit_terms = disclosing_pairs.select(
        explode(array_compact(array("unit", "circle"))), "term"
    )
    pairs = unit_terms.select(_owner_term_pair("col")).distinct()
    row_terms = join_lookup(
        cooccurrences.select("row", _owner_term_pair("unit")), pairs, "pair"
    ).select("row", "pair.term")
    return row_terms.union(disclosing_pairs.select("largest", "term").dropna())


def _owner_term_pair(owner_col: str) -> Column:
    return struct(col(owner_col).alias("owner"), "term").alias("pair")


def _aggregate_entities(mentions: DataFrame, spare_largest: bool) -> DataFrame:
    """Compute each entity's document count, group (``circle``) and the group's ``largest`` text."""
    is_crowded = col("crowded")
    size_key = when(is_crowded & lit(spare_largest), struct("size", "row"))
    return mentions.groupBy("entity", "spelled").agg(
        F.sum("copies").alias("n_entity"),
        bit_xor(when(is_crowded, xxhash64("row"))).alias("circle"),
        F.max(size_key)["row"].alias("largest"),
    )


def _prune_common_terms(
    texts: DataFrame,
    mentions: DataFrame,
    frequencies: DataFrame,
    threshold: DisclosureThreshold,
) -> DataFrame:
    """Explode each text's terms, dropping those too common to disclose its most frequent entity."""
    with_max_entity_count = texts.join(
        mentions.groupBy("row").agg(F.max("n_entity").alias("n_entity")), "row"
    )
    terms = with_max_entity_count.withColumn("term", explode("terms"))
    terms = terms.select("row", "copies", "size", "crowded", "n_entity", "term")
    with_frequencies = join_lookup(terms, frequencies, "term")
    return with_frequencies.where(col("n_entity") > threshold.harmless()).drop(
        "n_entity"
    )


def _build_cooccurrences(
    mentions: DataFrame, terms: DataFrame, threshold: DisclosureThreshold
) -> DataFrame:
    """Pair each text's units with its terms, producing one row per text, ``unit`` and term."""
    is_crowded = col("crowded")
    n_batches = floor(col("size") / TERM_BATCH_SIZE) + 1
    text_units = mentions.where(~col("row").eqNullSafe(col("largest"))).select(
        "row",
        "size",
        when(is_crowded, col("circle")).otherwise(col("entity")).alias("unit"),
        when(~is_crowded, col("n_entity")).alias("n_entity"),
    )
    replicated_units = text_units.distinct().withColumn(
        "piece", explode(sequence(lit(0), n_batches - 1))
    )
    salted_terms = terms.withColumn("piece", pmod(xxhash64("term"), n_batches))
    cooccurrences = salted_terms.join(replicated_units, ["row", "size", "piece"])
    return cooccurrences.where(is_crowded | (col("n_entity") > threshold.harmless()))


def _find_disclosing_pairs(
    cooccurrences: DataFrame,
    entities: DataFrame,
    terms: DataFrame,
    threshold: DisclosureThreshold,
) -> DataFrame:
    """Return disclosing (unit, term) pairs with the unit's ``circle`` and ``largest`` text."""
    entity_terms = entities.select(
        col("entity").alias("unit"), explode("spelled").alias("term")
    )
    evidence = cooccurrences.withColumn("n_texts", lit(1)).unionByName(
        entity_terms.withColumn("n_texts", lit(threshold.min_texts)),
        allowMissingColumns=True,
    )
    summed_counts = _partial_counts(F.sum("copies"), F.sum("n_texts"), F.max("n_term"))
    pair_counts = settle(
        evidence.groupBy("unit", "term").agg(
            summed_counts, F.max("crowded").alias("crowded")
        )
    )

    group_counts = settle(
        pair_counts.where("crowded").select(_owner_term_pair("unit"), "share")
    )
    single_text_counts = _partial_counts(
        col("copies"), lit(1).cast("long"), col("n_term")
    )
    text_counts = settle(
        terms.where("crowded").select(_owner_term_pair("row"), single_text_counts)
    )
    entity_groups = entities.dropna(subset="circle").groupBy(
        col("circle").alias("unit"), "largest"
    )
    units = entities.select(
        col("entity").alias("unit"), "n_entity", "circle", "largest"
    )
    units = units.unionByName(
        entity_groups.agg(F.min("n_entity").alias("n_entity")), True
    )
    pairs = (
        join_lookup(pair_counts, units, "unit")
        .withColumn("shares", array("share"))
        .drop("share")
    )
    for owner_col, counts in (("circle", group_counts), ("largest", text_counts)):
        pairs = join_lookup(
            pairs.select("*", _owner_term_pair(owner_col)), counts, "pair", "left"
        ).drop("pair")
        pairs = pairs.withColumn("shares", concat("shares", array("share"))).drop(
            "share"
        )

    def sum_partials(field: str) -> Column:
        return sum(coalesce(col("shares")[i][field], lit(0)) for i in range(3))

    candidates = pairs.withColumn("n_term", array_max("shares.n_term"))
    is_disclosing = (sum_partials("n_both") > threshold.harmless()) & (
        sum_partials("n_texts") >= threshold.min_texts
    )
    return candidates.where(is_disclosing).select("unit", "circle", "largest", "term")


def _partial_counts(n_both: Column, n_texts: Column, n_term: Column) -> Column:
    """Build a struct of a pair's counts from one of the three parts (see the module docstring)."""
    fields = n_both.alias("n_both"), n_texts.alias("n_texts"), n_term.alias("n_term")
    return struct(*fields).alias("share")
