"""Near-duplicate detection by Jaccard similarity of word shingle sets.

Each distinct shingle set is a *node*. Nodes whose sketches match in an LSH band share a *bucket*,
and are linked if their full sets meet the similarity threshold. Candidate pairs are never
materialised, because a skewed bucket may hold a third of the corpus. Instead, they are resolved in
two passes over size-bounded partitions called *cells*:

1. Nodes with the same minimum node id across their buckets form a *family*, which is
   hash-partitioned into cells. Its most central node, the *hub*, is replicated to every cell.
   Comparing within cells resolves small families, and connects the cells of a large one through
   the hub.
2. The remaining buckets span multiple cells and still contain multiple groups. A node that shares
   too few shingles with all other groups combined cannot gain a link, which prunes texts that only
   share boilerplate. The other nodes are reassigned to cells, and two cells form a *tile* wherever
   a bucket has an unresolved pair between them. Tiles are first built from only the nodes' rarest
   shingles (prefix filtering), which prunes pages that share a template but differ in their fields.
   Only the remaining candidates are tiled again with their full texts.

One cluster of near duplicates may be split into several large families. The second pass therefore
runs on just their hubs first, which merges the families without comparing their cells pairwise.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    get,
    getbit,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from gurney.llm.columns import KEY_TYPE, document_key, utf8_text
from gurney.llm.execution import Rows, map_groups, map_rows, settle
from gurney.llm.sketching import (
    band_keys,
    connect_by_prefix_filter,
    merge_similar_groups,
    rows_per_band,
    shingle_hashes,
    compute_sketch,
)
from gurney.operators.components import connected_components
from gurney.operators.joins import join_lookup

# Number of salts for joining a bucket, family or group to its aggregates: one per bit of a long.
SALTS = 64
# A cell fits this many times more nodes when it holds only their prefixes (rarest shingles).
PREFIXES_PER_TEXT = 32


class SimilarityConfig(NamedTuple):
    """Settings for linking documents whose Jaccard similarity is at least ``threshold``.

    A cell holds about ``cell_nodes`` documents or ``cell_shingles`` shingles, whichever is reached
    first. Both limits bound task memory and have no effect on the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    cell_nodes: int = 256
    cell_shingles: int = 250_000

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle
    width forms a single shingle. A null or blank text has no shingles and is never linked. Every
    link is verified on the full sets; the false negative rate at the threshold is 1 in 100,000.

    Returns ``key``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, which flags each
    group's representative. Null ids sort last, ties between equal ids are broken by a hash of the
    text, and duplicate rows get identical results.
    """
    if not 0 < similarity.threshold <= 1 or similarity.shingle_words < 1:
        raise ValueError(
            "The threshold must be in (0, 1], and shingles need at least one word."
        )
    texts = docs.select(document_key(docs).alias("key"), utf8_text().alias("content"))
    sketches = settle(_compute_sketches(texts, similarity))
    nodes = settle(_build_nodes(sketches))
    components = _find_connected_components(texts, nodes, similarity)
    groups = settle(nodes.select("node", "digest", "key").join(components, "node"))
    near_duplicates = _with_salted_aggregates(
        groups, "group", first=_min_document_key()
    ).select("digest", "first")
    exact_duplicates = nodes.where(col("copies") > 1).select("digest", "key")
    representatives = settle(
        exact_duplicates.union(near_duplicates)
        .groupBy("digest")
        .agg(_min_document_key().alias("first"))
    )

    documents = sketches.select("key", "n_shingles", "digest")
    representative_key = coalesce("first", "key")
    return join_lookup(documents, representatives, "digest", "left").select(
        "key",
        "key.doc_id",
        "n_shingles",
        representative_key["doc_id"].alias("component_id"),
        (representative_key == col("key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns unchanged.

    Rows with the same id and text are deduplicated to a single row.
    """
    kept_keys = group_near_duplicates(docs, similarity).where("kept").select("key")
    keyed_docs = docs.select(
        document_key(docs).alias("key"), struct("*").alias("document")
    )
    return (
        keyed_docs.join(kept_keys, "key", "semi")
        .dropDuplicates(["key"])
        .select("document.*")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    shingle_width = similarity.shingle_words
    band_size = rows_per_band(similarity.threshold)

    def sketch_documents(documents: Rows) -> Rows:
        for key, content in documents:
            shingles = shingle_hashes(content, shingle_width)
            bands = (
                band_keys(compute_sketch(shingles), band_size)
                if shingles.size
                else None
            )
            yield key, xxh3_128_digest(shingles.tobytes()), shingles.size, bands

    schema = f"key {KEY_TYPE}, digest binary, n_shingles long, bands array<long>"
    return map_rows(texts, sketch_documents, schema)


def _min_document_key() -> Column:
    return F.min(struct(col("key.doc_id").isNull(), "key"))["key"].alias("key")


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with a node id and a document key."""
    by_shingle_set = sketches.where(col("n_shingles") > 0).groupBy(
        "digest", "n_shingles"
    )
    return by_shingle_set.agg(
        _min_document_key(), first("bands").alias("bands"), count("*").alias("copies")
    ).withColumn("node", monotonically_increasing_id())


def _find_connected_components(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``node`` that shares a bucket, with its connected component as ``group``."""
    members = settle(_shared_buckets(nodes))
    node_stats = members.groupBy("node").agg(
        F.min("least").alias("family"), F.sum("size").alias("centrality")
    )
    candidate_nodes = node_stats.join(
        nodes.select("node", "key", "n_shingles", "bands"), "node"
    )
    cell_assignments = _assign_cells(
        settle(candidate_nodes),
        similarity,
        hub=max_by("node", struct("centrality", "node")),
    )
    candidates = settle(texts.join(cell_assignments, "key").dropDuplicates(["node"]))

    groups = settle(_link_within_cells(candidates, similarity))
    members = members.select("node", "bucket")
    hubs = groups.where((col("node") == col("hub")) & (col("n_cells") > 1))
    groups = _merge_groups_second_pass(
        members.join(hubs, "node", "semi"), groups, candidates, similarity
    )
    return _merge_groups_second_pass(members, groups, candidates, similarity).select(
        "node", "group"
    )


def _merge_groups_second_pass(
    members: DataFrame,
    groups: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Run the second pass over the given bucket members and return the updated groups."""
    unresolved = _find_unresolved_members(members, groups)
    if not unresolved.isEmpty():
        prefixes = settle(_filter_by_overlap_bound(unresolved, candidates, similarity))
        unresolved = _find_unresolved_members(
            unresolved.drop("group").join(prefixes, "node", "semi"), groups
        )
        if not unresolved.isEmpty():
            unresolved = _find_unresolved_members(
                _rebucket_by_prefix(unresolved, prefixes, similarity), groups
            )
    if unresolved.isEmpty():
        return groups
    edges = _link_across_cells(unresolved, groups, candidates, similarity)
    with_roots = join_lookup(
        groups, connected_components(edges).toDF("group", "root"), "group", "left"
    )
    return with_roots.withColumn("group", coalesce("root", "group")).drop("root")


def _with_salted_aggregates(
    rows: DataFrame, key: str, having: Column | None = None, **aggregates: Column
) -> DataFrame:
    """Add per-``key`` aggregates to each row, keeping only the keys that satisfy ``having``.

    A window would send all rows of a skewed key to one task. Instead, rows are salted by ``node``,
    and a bitmask records the salts each key uses, so its aggregates are replicated only for those.
    """
    salted_rows = rows.withColumn("salt", pmod(F.hash("node"), lit(SALTS)))
    salt_mask = expr("bit_or(shiftleft(1L, salt))")
    aggregated = salted_rows.groupBy(key).agg(
        (salt_mask if having is None else when(having, salt_mask)).alias("salts"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    used_salts = F.filter(
        sequence(lit(0), lit(SALTS - 1)), lambda salt: getbit("salts", salt) == 1
    )
    replicated = aggregated.where(col("salts").isNotNull()).withColumn(
        "salt", explode(used_salts)
    )
    return salted_rows.join(replicated, [key, "salt"]).drop("salt", "salts")


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's size and minimum node id."""
    members = nodes.select("node", explode("bands").alias("bucket"))
    bucket_size = count("*")
    return _with_salted_aggregates(
        members, "bucket", bucket_size > 1, size=bucket_size, least=F.min("node")
    )


def _cell_key(number: Column) -> Column:
    return xxhash64("family", number)


def _assign_cells(
    nodes: DataFrame, similarity: SimilarityConfig, **aggregates: Column
) -> DataFrame:
    """Add each node's ``cell``, plus its family's cell count and any extra ``aggregates``."""
    cell_fraction = greatest(
        col("n_shingles") / similarity.cell_shingles, lit(1 / similarity.cell_nodes)
    )
    n_cells = least(ceil(F.sum(cell_fraction)), count("*"))
    cell = _cell_key(pmod(xxhash64("node"), col("n_cells")))
    return _with_salted_aggregates(
        nodes, "family", n_cells=n_cells, **aggregates
    ).withColumn("cell", cell)


def _compare(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify the candidates in each ``tile`` and return each merged ``group`` with its ``root``."""
    shingle_width = similarity.shingle_words
    threshold = similarity.exact_threshold

    def verify_tiles(rows_by_tile: Iterator[list[tuple]]) -> Rows:
        for rows in rows_by_tile:
            _, _, groups, bands, contents = zip(*rows)
            if len(set(groups)) > 1:
                yield from merge_similar_groups(
                    groups, bands, contents, shingle_width, threshold
                )

    # Sort the hub first so that it is the root of every group merged with it, in any cell.
    is_hub = (col("node") == col("hub")).alias("is_hub")
    rows = tiles.select("tile", is_hub, "group", "bands", "content")
    return map_groups(
        rows, verify_tiles, "group long, root long", order=[desc("is_hub"), "group"]
    )


def _link_within_cells(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Run the first pass and return the candidates with their ``group``, without their texts."""
    all_cells = transform(sequence(lit(0), col("n_cells") - 1), _cell_key)
    cells = when(col("node") == col("hub"), all_cells).otherwise(array("cell"))
    tiles = candidates.select(
        "*", col("node").alias("group"), explode(cells).alias("tile")
    )
    roots = _compare(tiles, similarity).toDF("node", "root")
    with_roots = candidates.drop("key", "bands", "content").join(roots, "node", "left")
    return with_roots.withColumn("group", coalesce("root", "node")).drop("root")


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _find_unresolved_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of buckets that may still contain a link between two groups."""
    assigned_members = settle(
        members.join(groups.select("node", "group", "cell"), "node")
    )
    unresolved = _with_salted_aggregates(
        assigned_members,
        "bucket",
        _has_multiple_values("group") & _has_multiple_values("cell"),
    )
    return settle(unresolved.select("node", "bucket", "group"))


def _filter_by_overlap_bound(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the nodes that share enough shingles with other groups to possibly match one.

    A matching node must contain at least a ``threshold`` fraction of the shared shingles. Taking
    the size of the smallest set containing each shingle, a match cannot be smaller than that
    quantile of those sizes, which gives a lower bound on the union. Each node gets a ``prefix``:
    enough of its rarest shared shingles that the rest alone cannot reach the threshold.
    """
    shingle_width = similarity.shingle_words
    threshold = similarity.exact_threshold

    def compute_shingles(rows: Rows) -> Rows:
        for node, group, n_shingles, content in rows:
            yield node, group, n_shingles, shingle_hashes(content, shingle_width).view(
                "int64"
            )

    texts = members.select("node", "group").distinct().join(candidates, "node")
    shingle_sets = map_rows(
        texts.select("node", "group", "n_shingles", "content"),
        compute_shingles,
        "node long, group long, n_shingles long, shingle array<long>",
    )
    shingles = settle(shingle_sets).withColumn("shingle", explode("shingle"))
    aggregates = {"smallest": F.min("n_shingles"), "holders": count("*")}
    shared_shingles = _with_salted_aggregates(
        shingles, "shingle", _has_multiple_values("group"), **aggregates
    )
    shared_by_node = shared_shingles.groupBy("node", "group", "n_shingles").agg(
        sort_array(collect_list("smallest")).alias("sizes"),
        sort_array(collect_list(struct("holders", "shingle"))).alias("rarest_first"),
    )
    overlap = size("sizes").cast("long")
    min_match_size = get("sizes", (overlap * float(threshold)).cast("int") - 1)
    min_union_size = col("n_shingles") + greatest(min_match_size - overlap, lit(0))
    can_reach_threshold = (
        overlap * threshold.denominator >= min_union_size * threshold.numerator
    )
    suffix_length = expr(
        f"(n_shingles * {threshold.numerator} - 1) div {threshold.denominator}"
    )
    prefix = F.slice("rarest_first.shingle", 1, (overlap - suffix_length).cast("int"))
    return shared_by_node.where(can_reach_threshold).select(
        "node", "group", "n_shingles", prefix.alias("prefix")
    )


def _rebucket_by_prefix(
    members: DataFrame, prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build new buckets that keep together every unresolved pair passing the prefix filter."""
    threshold = similarity.exact_threshold

    def apply_prefix_filter(rows_by_tile: Iterator[list[tuple]]) -> Rows:
        for rows in rows_by_tile:
            (tile, *_), nodes, *filter_columns = zip(*rows)
            for node_index, root_index in connect_by_prefix_filter(
                *filter_columns, threshold
            ):
                yield nodes[node_index], [*tile, nodes[root_index]]

    nodes = prefixes.select("node", "group", size("prefix").alias("n_shingles"))
    prefix_config = similarity._replace(
        cell_nodes=PREFIXES_PER_TEXT * similarity.cell_nodes
    )
    tiles = _tiles(members, nodes, prefixes.drop("group"), prefix_config)
    rows = tiles.select("tile", "node", "group", "n_shingles", "prefix")
    rebucketed = map_groups(
        rows, apply_prefix_filter, "node long, bucket array<long>", order=["node"]
    )
    return rebucketed.withColumn("bucket", xxhash64("bucket"))


def _link_across_cells(
    members: DataFrame,
    groups: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the links between groups found in the unresolved buckets."""
    nodes = groups.select("node", "group", "n_shingles")
    texts = candidates.select("node", "hub", "bands", "content")
    return _compare(_tiles(members, nodes, texts, similarity), similarity)


def _tiles(
    members: DataFrame,
    nodes: DataFrame,
    payload: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Replicate the nodes and their ``payload`` so that every unresolved pair shares a ``tile``.

    Every unresolved pair includes an *outsider*: a node outside its bucket's largest group. Cells
    that hold only that group are therefore never paired with each other, and outsiders with the
    same largest group are co-located in cells.
    """
    members = settle(_with_salted_aggregates(members, "group", weight=count("*")))
    members = settle(
        _with_salted_aggregates(
            members, "bucket", largest=F.max(struct("weight", "group"))
        )
    )
    is_outsider = col("group") != col("largest.group")
    largest_group_by_node = members.groupBy("node").agg(
        F.max("largest").alias("largest")
    )
    family = xxhash64("largest.group", is_outsider)
    unresolved_nodes = settle(
        nodes.join(largest_group_by_node, "node").withColumn("family", family)
    )
    cell_assignments = settle(
        _assign_cells(unresolved_nodes, similarity).select("node", "group", "cell")
    )
    bucket_cells = members.join(
        cell_assignments.select("node", "cell"), "node"
    ).groupBy("bucket", "cell")
    bucket_cells = settle(bucket_cells.agg(bool_or(is_outsider).alias("has_outsider")))

    outsider_cells = bucket_cells.where("has_outsider").withColumn(
        "salt", pmod("cell", lit(SALTS))
    )
    bucket_salts = outsider_cells.select("bucket", "salt").distinct()
    partner_cells = bucket_cells.select("bucket", col("cell").alias("partner")).join(
        bucket_salts, "bucket"
    )
    tile_key = array_distinct(sort_array(array("cell", "partner")))
    cell_pairs = (
        outsider_cells.join(partner_cells, ["bucket", "salt"])
        .select(tile_key.alias("tile"))
        .distinct()
    )
    tiles = cell_pairs.select("tile", explode("tile").alias("cell"))
    return cell_assignments.join(payload, "node").join(tiles, "cell")
