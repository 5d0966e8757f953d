"""Score documents using their text and the site they come from.

A logistic regression on a text's shape features and informative words gives its *evidence*: a log
likelihood ratio. The prior comes from a hierarchical model, in which each path's rate is
distributed around its host's rate, and each host's rate around the corpus rate. The prior strengths
are also estimated from the corpus, by the method of moments. Sites with few documents therefore
shrink toward the parent level, and the site has no effect when rates do not vary between sites.
"""

import json
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    avg,
    broadcast,
    col,
    concat,
    exp,
    explode,
    from_json,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    lower,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    xxhash64,
)

from gurney.functions.columns import array_literal
from gurney.llm.columns import (
    TERM_PATTERN,
    count_matches,
    find_all,
    let,
    safe_ratio,
    text_or_empty,
)
from gurney.llm.execution import settle
from gurney.operators.joins import join_lookup

# Character classes whose frequencies are used as shape features: uppercase letters, digits,
# periods and commas, exclamation and question marks, line breaks and other symbols.
CHARACTER_CLASSES = (
    r"\p{Lu}",
    "[0-9]",
    "[.,]",
    "[!?]",
    r"\n",
    r"[#*$%&|<>{}\[\]=_~^\\]",
)
# Minimum chi-squared statistic against the label for a word to be selected as a feature.
MIN_CHI_SQUARED = 20.0
# L2 regularisation strength: the precision of the Gaussian prior on each regression weight.
RIDGE = 0.3
# Bounds on the prior strength at each level, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e6


class TextModel(NamedTuple):
    """Logistic regression coefficients, and the log odds of the label in the training data."""

    intercept: float
    shape_weights: list[float]
    word_weights: dict[str, float]
    prior_log_odds: float


def classify(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    targets: Sequence[str] = ("quality",),
    max_labelled: int = 20_000,
) -> DataFrame:
    """Predict each document's probability of label 1 for each ``targets`` column of ``labels``.

    ``host`` and ``path`` identify a document's site and site section, such as a URL's host and
    first path segment; null is treated as a regular value. The text models are fitted on at most
    ``max_labelled`` distinct labelled texts, sampled by hash, and use every informative word.
    Duplicate texts become one example with their mean label. Site rates are computed over all
    documents.

    Returns ``doc_id``, ``host``, ``path``, and three columns per target: the probability
    ``<target>``, the text's ``<target>_evidence`` and the site's ``<target>_prior``. Null labels
    and labels with no matching document are ignored, and multiple labels for one id are averaged.
    Without labels, all probabilities are 0.5. Null text is scored as an empty string, and duplicate
    rows get identical scores.
    """
    examples = settle(_build_training_examples(docs, labels, targets, max_labelled))
    models = {target: _fit_text_model(examples, target) for target in targets}
    featurised = docs.select(
        "doc_id",
        host.alias("host"),
        path.alias("path"),
        _extract_features().alias("features"),
    )
    log_odds = [
        _predict_log_odds(model).alias(target) for target, model in models.items()
    ]
    scored = settle(featurised.select("doc_id", "host", "path", *log_odds))
    with_priors = _with_site_priors(scored, targets)

    output_cols = []
    for target, model in models.items():
        evidence = col(target) - model.prior_log_odds
        prior = col(f"{target}_prior")
        posterior = _sigmoid(evidence + log(prior / (1 - prior)))
        output_cols += [
            posterior.alias(target),
            evidence.alias(f"{target}_evidence"),
            prior,
        ]
    return with_priors.select("doc_id", "host", "path", *output_cols)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _extract_features() -> Column:
    """Return a struct of the text's distinct ``words`` and its ``shape`` feature vector."""
    text = text_or_empty()
    char_counts = [count_matches(text, pattern) for pattern in CHARACTER_CLASSES]

    def build_features(terms: Column, distinct: Column) -> Column:
        n_terms = size(terms)
        shape = array(
            log1p(n_terms),
            1 / sqrt(n_terms + 1),
            log1p(size(distinct)) - log1p(n_terms),
            log1p(safe_ratio(length(text), n_terms)),
            *(sqrt(safe_ratio(count, length(text))) for count in char_counts),
        )
        return struct(distinct.alias("words"), shape.alias("shape"))

    return let(
        find_all(lower(text), TERM_PATTERN),
        lambda terms: let(
            array_distinct(terms), lambda distinct: build_features(terms, distinct)
        ),
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, targets: Sequence[str], most: int
) -> DataFrame:
    means = [avg(col(target).cast("double")).alias(target) for target in targets]
    doc_labels = (
        labels.groupBy("doc_id").agg(*means).dropna(how="all", subset=list(targets))
    )
    hashed = docs.select("doc_id", xxhash64(text_or_empty()).alias("text_hash"), "text")
    labelled = hashed.drop("text").join(doc_labels, "doc_id").distinct()
    text_labels = labelled.groupBy("text_hash").agg(
        F.min("doc_id").alias("doc_id"), *means
    )
    sampled = settle(text_labels.orderBy("text_hash").limit(most))
    texts = hashed.join(broadcast(sampled), ["doc_id", "text_hash"])
    deduplicated = texts.groupBy("text_hash", *targets).agg(F.max("text").alias("text"))
    return deduplicated.select(
        "text_hash", *targets, _extract_features().alias("features")
    )


def _select_informative_words(examples: DataFrame) -> list[str]:
    n, rate = examples.agg(F.count("*"), avg("label")).first()
    if not n or rate in (0, 1):
        return []
    by_word = examples.select("label", explode("features.words").alias("word")).groupBy(
        "word"
    )
    doc_freq = F.count("*")
    variance = doc_freq * (1 - doc_freq / n) * rate * (1 - rate)
    chi_squared = try_divide((F.sum("label") - doc_freq * rate) ** 2, variance)
    selected = by_word.agg(chi_squared.alias("score")).where(
        col("score") >= MIN_CHI_SQUARED
    )
    return sorted(row.word for row in selected.collect())


def _lookup_word_values(word_values: Mapping[str, float], value_type: str) -> Column:
    """Look up each of the text's words in ``word_values``, skipping unknown words.

    Spark map lookups are linear scans, so the words are hash-bucketed into small maps.
    """
    buckets = [{} for _ in range(len(word_values) // 2 + 1)]
    for word, value in word_values.items():
        buckets[crc32(word.encode()) % len(buckets)][word] = value
    maps = from_json(lit(json.dumps(buckets)), f"array<map<string, {value_type}>>")

    def lookup_word(word: Column) -> Column:
        bucket = (F.crc32(word.cast("binary")) % len(buckets)).cast("int")
        return try_element_at(maps[bucket], word)

    return array_compact(transform("features.words", lookup_word))


class _DesignMatrix(NamedTuple):
    """A design matrix of ``dense`` columns followed by one sparse binary column per word.

    ``rows`` and ``words`` hold the coordinates of the nonzero sparse entries (COO format).
    """

    dense: np.ndarray
    rows: np.ndarray
    words: np.ndarray
    n_words: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        dense_weights, word_weights = np.split(weights, [self.dense.shape[1]])
        return self.dense @ dense_weights + np.bincount(
            self.rows, word_weights[self.words], len(self.dense)
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        word_sums = np.bincount(self.words, vector[self.rows], self.n_words)
        return np.append(vector @ self.dense, word_sums)


def _fit_text_model(examples: DataFrame, target: str) -> TextModel:
    labelled = examples.select(
        "text_hash", col(target).alias("label"), "features"
    ).dropna()
    vocabulary = _select_informative_words(labelled)
    word_ids = _lookup_word_values(
        {word: i for i, word in enumerate(vocabulary)}, "int"
    ).alias("places")
    table = labelled.select("text_hash", "label", "features.shape", word_ids).toArrow()
    if not table.num_rows:
        return TextModel(0.0, [], {}, 0.0)
    table = table.sort_by("text_hash")
    labels = table["label"].to_numpy()
    shapes = np.array(table["shape"].to_pylist())
    mean = shapes.mean(axis=0)
    scale = np.maximum(shapes.std(axis=0), 0.01)
    features = _DesignMatrix(
        dense=np.c_[np.ones(len(labels)), (shapes - mean) / scale],
        rows=np.repeat(
            np.arange(len(labels)), pc.list_value_length(table["places"]).to_numpy()
        ),
        words=pc.list_flatten(table["places"]).to_numpy().astype(np.intp),
        n_words=len(vocabulary),
    )
    weights = _fit_logistic_regression(features, labels)
    shape_weights = weights[1 : 1 + len(scale)] / scale
    return TextModel(
        intercept=float(weights[0] - shape_weights @ mean),
        shape_weights=shape_weights.tolist(),
        word_weights=dict(zip(vocabulary, weights[1 + len(scale) :].tolist())),
        prior_log_odds=math.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)),
    )


def _fit_logistic_regression(features: _DesignMatrix, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularised weights using Newton's method with a backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features.times(weights)
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + RIDGE / 2 * weights @ weights

    weights = np.zeros(features.dense.shape[1] + features.n_words)
    while True:
        probabilities = (1 + np.tanh(features.times(weights) / 2)) / 2
        gradient = features.transposed_times(probabilities - labels) + RIDGE * weights
        step = _newton_step(features, probabilities * (1 - probabilities), gradient)
        if gradient @ step < 1e-6:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step


def _newton_step(
    features: _DesignMatrix, variances: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step by conjugate gradients, to avoid materialising the Hessian."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    while (squared_norm := residual @ residual) > 1e-3 * (gradient @ gradient):
        hessian_product = (
            features.transposed_times(variances * features.times(direction))
            + RIDGE * direction
        )
        step_size = squared_norm / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + residual @ residual / squared_norm * direction
    return step


def _predict_log_odds(model: TextModel) -> Column:
    shape_weights = array_literal(model.shape_weights, "double")
    terms = concat(
        transform(shape_weights, lambda weight, i: weight * col("features.shape")[i]),
        _lookup_word_values(model.word_weights, "double"),
    )
    return aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)


def _with_site_priors(scored: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Add ``<target>_prior``: the leave-one-out posterior rate of the document's path.

    Each path is excluded from its host's rate, and each document from its path's rate, to avoid
    double-counting evidence.
    """
    doc_probs = {target: _sigmoid(col(target)) for target in targets}
    squares = {f"{target}_squared": doc_probs[target] ** 2 for target in targets}
    metrics = {"n": lit(1), **doc_probs, **squares}
    keyed = scored.withColumns(
        {"site": struct("host"), "section": struct("host", "path")}
    )
    path_totals = struct(
        *(F.sum(metric).alias(name) for name, metric in metrics.items())
    )
    path_stats = settle(
        keyed.groupBy("site", "section").agg(path_totals.alias("in_path"))
    )
    host_totals = [F.sum(f"in_path.{name}").alias(name) for name in metrics]
    host_stats = settle(
        path_stats.groupBy("site").agg(struct(*host_totals).alias("in_host"))
    )
    site_stats = settle(join_lookup(path_stats, host_stats, "site").drop("site"))

    priors = {}
    n_path = col("in_path.n")
    n_host = col("in_host.n")
    for target in targets:
        rate, host_strength, path_strength = _estimate_priors(site_stats, target)
        path_sum = col(f"in_path.{target}")
        host_sum = col(f"in_host.{target}")
        host_rate = (host_sum - path_sum + host_strength * rate) / (
            n_host - n_path + host_strength
        )
        prior = (path_sum - doc_probs[target] + path_strength * host_rate) / (
            n_path - 1 + path_strength
        )
        priors[f"{target}_prior"] = least(greatest(prior, lit(1e-6)), lit(1 - 1e-6))
    return join_lookup(keyed, site_stats, "section").withColumns(priors)


def _estimate_priors(site_stats: DataFrame, target: str) -> tuple[float, float, float]:
    """Estimate the corpus rate and the strengths of the Beta priors on hosts and paths.

    A nested ANOVA splits the variance of the document probabilities into host, path and document
    components. A level's strength is the ratio of its within-group to its between-group variance.
    """
    n_path = col("in_path.n")
    n_host = col("in_host.n")
    path_sum = col(f"in_path.{target}")
    host_sum = col(f"in_host.{target}")
    metrics = {
        "n": n_path,
        "n_paths": lit(1),
        "n_hosts": n_path / n_host,
        "total": path_sum,
        "squares": col(f"in_path.{target}_squared"),
        "path_squares": path_sum**2 / n_path,
        "host_squares": path_sum * host_sum / n_host,
        "path_sizes_in_hosts": n_path**2 / n_host,
        "path_sizes": n_path**2,
        "host_sizes": n_path.cast("double") * n_host,
    }
    sums = site_stats.agg(
        *(F.sum(metric).alias(name) for name, metric in metrics.items())
    ).first()
    if not sums.n:
        return 0.5, MAX_STRENGTH, MAX_STRENGTH
    n = sums.n
    n_paths = sums.n_paths
    n_hosts = round(sums.n_hosts)

    def estimate_variance(sum_squares: float, divisor: float) -> float:
        return max(sum_squares, 0.0) / divisor if divisor > 0.5 else 0.0

    def estimate_strength(within: float, between: float) -> float:
        return (
            min(max(within / between, MIN_STRENGTH), MAX_STRENGTH)
            if between > 1e-12
            else MAX_STRENGTH
        )

    doc_variance = estimate_variance(sums.squares - sums.path_squares, n - n_paths)
    between_paths = (
        sums.path_squares - sums.host_squares - (n_paths - n_hosts) * doc_variance
    )
    path_variance = estimate_variance(between_paths, n - sums.path_sizes_in_hosts)
    between_hosts = sums.host_squares - sums.total**2 / n - (n_hosts - 1) * doc_variance
    path_contribution = (sums.path_sizes_in_hosts - sums.path_sizes / n) * path_variance
    host_variance = estimate_variance(
        between_hosts - path_contribution, n - sums.host_sizes / n
    )
    host_strength = estimate_strength(doc_variance + path_variance, host_variance)
    return sums.total / n, host_strength, estimate_strength(doc_variance, path_variance)
