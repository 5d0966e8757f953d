"""Allow or block pages using explicit URL rules, falling back to host reputation.

Trust propagates forward along links from trusted hosts, as in Gyöngyi et al., "Combating Web Spam
with TrustRank" (2004). Distrust propagates backward from blocked hosts to the hosts linking to
them, as in Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank" (2006). Both are
personalized PageRank on the host graph, computed together using only built-in Spark functions.

Edges are written once to a bucketed table, with high-degree hosts salted to avoid skew. Each
iteration then shuffles only the host scores, and its output is deleted once the next is written.
"""

import math
import re
from collections.abc import Collection, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    stack,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from gurney.llm.execution import bucketed, settle
from gurney.operators.joins import join_lookup
from gurney.session import get_shared_folder
from gurney.sources.files import temporary_folder

ALLOW, BLOCK = "allow", "block"
# A host is a blocked seed if any dot- or hyphen-delimited part of its name is one of these words.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "porn",
    "spam",
    "xxx",
)
# Approximate number of edges per salted key when joining a host's edges with its score.
EDGES_AT_ONCE = 1_000

_SCORES = ("trust", "distrust")
_URL = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def label(self) -> str:
        return self.host + self.path


class Propagation(NamedTuple):
    """Score propagation options and blocking thresholds.

    A fully trusted or blocked seed starts with a mass of 1. In each iteration, a host forwards a
    ``damping`` fraction of the mass it last received. Propagation stops once all remaining
    iterations could add less than ``tolerance`` across all hosts, or less than that fraction of any
    single seed's mass. A host is blocked if its distrust is at least ``min_distrust`` and more than
    ``distrust_ratio`` times its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.2
    distrust_ratio: float = 2.0

    @property
    def max_steps(self) -> int:
        """Number of iterations for every seed to converge, regardless of the number of seeds."""
        residual = self.tolerance * (1 - self.damping)
        return math.floor(math.log(residual, self.damping)) if self.damping else 0

    def blocks(self, trust_col: str, distrust_col: str) -> Column:
        exceeds_ratio = col(distrust_col) > self.distrust_ratio * col(trust_col)
        return exceeds_ratio & (col(distrust_col) >= self.min_distrust)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Collection[str] = BLOCKED_WORDS,
    propagation: Propagation = Propagation(),
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    The longest matching rule applies, with ties going to the first listed. Unmatched pages inherit
    their host's verdict. A host's trust and distrust seed masses are the fractions of its pages
    that rules allow and block. A host whose name contains one of ``blocked_words`` is a fully
    blocked seed.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, the host's ``trust`` and
    ``distrust``, and ``decided_by``. The last is ``rule`` if a rule matched, ``propagation`` if
    links changed the verdict, ``seed`` if the host is a seed, and ``default`` otherwise.

    A URL that is null or lacks ``://`` has an empty host and path, is excluded from the graph and
    is allowed. Null HTML has no links. Links between two hosts are deduplicated, and links within
    a host are dropped. Other columns are ignored.
    """
    if not 0 <= propagation.damping < 1 or propagation.tolerance <= 0:
        raise ValueError(
            "Propagation needs a damping below 1 and a positive tolerance to end."
        )
    parsed = settle(_parse_and_match_rules(pages, rules))
    scores = _propagate_scores(
        _build_seeds(parsed, blocked_words), _build_edges(parsed), propagation
    )
    scored = join_lookup(parsed.drop("links"), scores, "host", "left").fillna(
        0.0, scores.columns[1:]
    )
    is_blocked = propagation.blocks(*_SCORES)
    verdict = coalesce("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))
    decided_by = (
        when(col("rule").isNotNull(), "rule")
        .when(
            is_blocked != propagation.blocks("seed_trust", "seed_distrust"),
            "propagation",
        )
        .when(col("seed_trust") + col("seed_distrust") > 0, "seed")
        .otherwise("default")
    )
    classified = scored.withColumns({"verdict": verdict, "decided_by": decided_by})
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", *_SCORES, "decided_by"
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, _CAPITALS, _CAPITALS.lower())


def _parse_and_match_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Extract each page's host, path and linked hosts, and add its matching rule and verdict."""
    url = coalesce("url", lit(""))
    host = col("host")
    path = col("path")
    links = transform(regexp_extract_all("html", lit(_LINKED_HOST), 1), _ascii_lower)
    parsed = pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _URL, 1)).alias("host"),
        regexp_extract(url, _URL, 2).alias("path"),
        array_distinct(links).alias("links"),
    )

    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        label = lit(rule.label).alias("rule")
        verdict = lit(rule.verdict).alias("verdict")
        return when(is_match, struct(label, verdict))

    longest_first = sorted(rules, key=lambda rule: -len(rule.label))
    no_rule = lit(None).cast("struct<rule: string, verdict: string>")
    matched = parsed.withColumn(
        "ruling", coalesce(*map(match_rule, longest_first), no_rule)
    )
    return matched.select(*parsed.columns, "ruling.*")


def _node_key(score: str, host: str) -> Column:
    """Build a ``(score, host)`` node key, as each score propagates on its own copy of the graph."""
    return struct(lit(score).alias("score"), col(host).alias("host"))


def _build_seeds(parsed: DataFrame, blocked_words: Collection[str]) -> DataFrame:
    """Return each seed ``node`` with its initial ``mass``."""
    words_pattern = "|".join(map(re.escape, blocked_words)) or "(?!)"
    has_blocked_word = col("host").rlike(f"(^|[.-])({words_pattern})([.-]|$)")

    def build_seed(score: str, verdict: str, blocked_word_mass: float) -> Column:
        verdict_fraction = count_if(col("verdict") == verdict) / count("*")
        mass = when(has_blocked_word, blocked_word_mass).otherwise(verdict_fraction)
        return struct(_node_key(score, "host").alias("node"), mass.alias("mass"))

    seeds = array(
        build_seed("trust", ALLOW, 0.0), build_seed("distrust", BLOCK, 1.0)
    ).alias("both")
    hosts = parsed.where(col("host") != "").groupBy("host").agg(seeds)
    return settle(hosts.select(inline("both")).where(col("mass") > 0))


def _build_edges(parsed: DataFrame) -> DataFrame:
    """Build ``node`` to ``receiver`` edges: forward links for trust, reversed for distrust."""
    links = parsed.where(col("host") != "").select(
        "host", explode("links").alias("linked")
    )
    edges = links.where(col("host") != col("linked")).distinct()
    forward = (_node_key("trust", "host"), _node_key("trust", "linked"))
    backward = (_node_key("distrust", "linked"), _node_key("distrust", "host"))
    return settle(
        edges.select(stack(lit(2), *forward, *backward).alias("node", "receiver"))
    )


def _propagate_scores(
    seeds: DataFrame, edges: DataFrame, propagation: Propagation
) -> DataFrame:
    """Return each host's trust and distrust, summed over the PageRank series, and seed masses."""
    spark, mass = edges.sparkSession, col("mass")
    n_salts = ceil(col("degree") / EDGES_AT_ONCE)
    degrees = settle(edges.groupBy("node").agg(count("*").alias("degree")))
    salt = pmod(xxhash64("receiver"), n_salts).alias("piece")
    salted_edges = join_lookup(edges, degrees, "node").select("node", salt, "receiver")
    state = settle(
        _sum_by_node(degrees, seeds.withColumns({"seed": mass, "total": mass}))
    )
    residual_mass = F.sum(mass) * propagation.damping / (1 - propagation.damping)

    with bucketed(
        salted_edges, "node", "piece"
    ) as bucketed_edges, ExitStack() as cleanup_stack:
        for _ in range(propagation.max_steps):
            senders = state.dropna(subset=["mass", "degree"])
            if (senders.agg(residual_mass).first()[0] or 0.0) < propagation.tolerance:
                break
            outgoing = senders.select(
                "node",
                explode(sequence(lit(0), n_salts - 1)).alias("piece"),
                (propagation.damping * mass / col("degree")).alias("mass"),
            )
            incoming = bucketed_edges.join(outgoing, ["node", "piece"]).select(
                "receiver", mass, mass
            )
            next_state = _sum_by_node(
                state.drop("mass"), incoming.toDF("node", "mass", "total")
            )
            with cleanup_stack.pop_all():
                temp_dir = cleanup_stack.enter_context(
                    temporary_folder(spark, get_shared_folder(spark))
                )
                state = settle(next_state, temp_dir)
        totals = [
            F.sum(when(col("node.score") == score, col(value_col))).alias(
                prefix + score
            )
            for value_col, prefix in (("total", ""), ("seed", "seed_"))
            for score in _SCORES
        ]
        return settle(state.dropna(subset="total").groupBy("node.host").agg(*totals))


def _sum_by_node(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two DataFrames, group by ``node`` and sum every other column."""
    combined = first.unionByName(second, allowMissingColumns=True)
    return combined.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )
