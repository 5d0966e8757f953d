"""Report queries that run the corpus operators with production settings on a folder of tables.

The folder contains ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels`` as
``<name>.parquet``. Search reports return one row per hit; all other reports return one row per
document or page.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from gurney.llm.columns import safe_ratio
from gurney.llm.decontamination import flag_contaminated
from gurney.llm.language_model import score_documents
from gurney.llm.lexical_search import BM25Config, search
from gurney.llm.mixing import MixBudget, round_robin_weights, plan_mix, prose_quality
from gurney.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from gurney.llm.neighbours import SearchConfig, nearest_neighbours
from gurney.llm.personal_data import DETECTORS, TERM_KIND, sanitise
from gurney.llm.quality_classifier import classify
from gurney.llm.quality_rules import BASE_RULES, apply_rules
from gurney.llm.repeats import remove_repeats
from gurney.llm.resampling import ResamplingConfig, weight_and_sample
from gurney.llm.token_counts import count_tokens, resolve_tokenizer_path
from gurney.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
SOURCE_WEIGHTS = round_robin_weights((5, 2, 1))
MIX_BUDGET = MixBudget(scale=1.5, max_epochs=2)
BM25_CONFIG = BM25Config(k=50, k1=200, b=50)
RESAMPLING_CONFIG = ResamplingConfig(
    max_words=1, n_buckets=10_000, min_words=20, percent=10, seed=2024
)


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and report what each document loses and retains.

    A 50-word passage is often shorter than 400 bytes and is then not removed. ``n_repeated`` counts
    the bytes covered by duplicate 200-byte substrings, and ``repeat_words`` is the maximum word
    count of a contiguous run of them. ``has_repeat`` flags documents where that exceeds 50.
    """
    cleaned = remove_repeats(
        read_corpus_table(spark, folder), min_bytes=400, audit_bytes=200
    )
    n_removed = col("n_bytes") - length("kept")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        (col("repeat_words") > 50).alias("has_repeat"),
        "repeat_words",
        "n_repeated",
        safe_ratio(n_removed, col("n_bytes")).alias("removed_share"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII entity counts by kind, and its masked spans.

    ``spans`` lists ``kind:start:end`` entries ordered by kind, then start. ``base_sha256`` is the
    digest of that list, excluding terms that were masked because they could reveal an entity.
    """
    kinds = [detector.kind for detector in DETECTORS]

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(*span_kinds: str) -> Column:
        labels = transform(
            concat(*map(filter_spans, span_kinds)),
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(labels, ",")

    return sanitise(read_corpus_table(spark, folder)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(*kinds), 256).alias("base_sha256"),
        format_spans(*kinds, TERM_KIND).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text statistics and the quality rules it fails.

    ``base_failed`` flags texts that are too short or too repetitive.
    """
    base_rules = lit([rule.name for rule in BASE_RULES])
    return apply_rules(read_corpus_table(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed", base_rules).alias("base_failed"),
        "kept",
        array_join("failed", ",").alias("failed_rules"),
    )


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 1,024-token context limit."""
    counts = count_tokens(
        read_corpus_table(spark, folder), resolve_tokenizer_path(TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return flag_contaminated(read_corpus_table(spark, folder), benchmark)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, by URL rule or host trust and distrust scores."""
    return classify_urls(read_corpus_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by linking texts that share 85% of their 3-word shingles."""
    similarity = SimilarityConfig(shingle_words=3, threshold=0.85)
    return group_near_duplicates(read_corpus_table(spark, folder), similarity).drop(
        "key"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality and toxicity probabilities, and flag whether to keep it.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    scores = classify(
        read_corpus_table(spark, folder),
        read_corpus_table(spark, folder, "labels"),
        host=col("source"),
        path=col("lang"),
        targets=("quality", "toxic"),
    )
    return scores.withColumn("kept", (col("quality") >= 0.5) & (col("toxic") <= 0.5))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled per document for a mix of 150% of the corpus, in up to 2 epochs."""
    plan = plan_mix(
        read_corpus_table(spark, folder), SOURCE_WEIGHTS, prose_quality(), MIX_BUDGET
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on 90% of the corpus."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(read_corpus_table(spark, folder), held_out)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbours by cosine similarity for embeddings with ids divisible by 50."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, col("vec_id") % 50 == 0, SearchConfig(k=5))


# DuckDB query for the exact nearest neighbours, used as ground truth when measuring recall.
EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
), pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_cosine_similarity(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM pairs QUALIFY rank <= 5
"""


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return search(read_corpus_table(spark, folder), benchmark, BM25_CONFIG)


_UNNEST_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
))"""

BENCHMARK_SEARCH_SQL = f"""
WITH frequencies AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, {_UNNEST_TERMS_SQL} AS term FROM documents) GROUP BY ALL
), lengths AS (
    SELECT doc_id, 50 + 50 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS m
    FROM frequencies GROUP BY doc_id
), weights AS (
    SELECT term,
           floor(1000 * ln((FROM lengths SELECT 2 * count(*) + 2) / (2 * count(*) + 1)))::INT AS w
    FROM frequencies GROUP BY term
), asked AS (
    SELECT DISTINCT query, item_id, {_UNNEST_TERMS_SQL} AS term
    FROM (SELECT row_number() OVER () AS query, item_id, text FROM benchmark)
), scores AS (
    SELECT query, item_id, doc_id,
           sum(w * (1000000000 * tf // (1000 * tf + 20 * m::BIGINT)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN frequencies USING (term) JOIN lengths USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each document by similarity to the benchmark, and rank a 10% importance sample."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    weighted = weight_and_sample(
        read_corpus_table(spark, folder), benchmark, RESAMPLING_CONFIG
    )
    return weighted.select("doc_id", "n_features", "weight", "score", "rank")


# DuckDB has no CRC-32 function, so this query computes each word's CRC bit by bit.
IMPORTANCE_SAMPLE_SQL = f"""
WITH words AS (
    SELECT doc_id, false AS is_target, {_UNNEST_TERMS_SQL} AS word FROM documents
    UNION ALL SELECT NULL, true, {_UNNEST_TERMS_SQL} FROM benchmark
), spelled AS (
    SELECT word,
           [get_bit(encode(word)::BIT, xor(i, 7)::INT) FOR i IN range(8 * strlen(word))] AS bits
    FROM (SELECT DISTINCT word FROM words)
), hashed AS (
    SELECT word, xor(4294967295, list_reduce(
        bits::BIGINT[], lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384), 4294967295
    )) % 10000 AS bucket
    FROM spelled
), features AS (FROM words JOIN hashed USING (word)), counts AS (
    SELECT bucket, count(*) FILTER (NOT is_target) AS s, count(*) FILTER (is_target) AS t
    FROM features GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))
    ))::BIGINT AS gain
    FROM counts
), scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
           ('0x' || sha256('2024:' || doc_id)[:8])::BIGINT AS h,
           weight + floor(-1000 * ln(-ln((h::DOUBLE + 0.5) / 4294967296)))::BIGINT AS score
    FROM (SELECT doc_id FROM documents) LEFT JOIN features USING (doc_id)
    LEFT JOIN gains USING (bucket) GROUP BY doc_id
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored WHERE n_features >= 20 QUALIFY rank <= count(*) OVER () // 10
)
SELECT doc_id, n_features, weight, score, rank FROM scored LEFT JOIN drawn USING (doc_id)
"""
