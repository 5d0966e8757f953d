"""Brute-force reference implementations of the corpus operators."""

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from operator import mul
from zlib import crc32

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
TERM_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words((text or "").translate(ASCII_LOWER))


def remove_repeated_spans(
    texts: list[str | None], min_length: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + min_length] for i in range(len(data) - min_length + 1)]
        for data in encoded_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for data, doc_windows in zip(encoded_texts, windows):
        removal_mask = bytearray(len(data))
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                removal_mask[i : i + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def find_entities(text: str | None) -> list[tuple[str, int, int]]:
    """Return (type, start, end) for each PII entity, grouped by type and ordered by start."""

    def extract_digits(value):
        return [int(digit) for digit in value if digit.isdigit()]

    def passes_luhn_check(value):
        reversed_digits = extract_digits(value)[::-1]
        doubled = [sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]]
        return (
            13 <= len(reversed_digits) <= 19
            and sum(reversed_digits[::2] + doubled) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", passes_luhn_check),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_disclosing_spans(
    texts: list[str], max_disclosure: float, min_texts: int
) -> list[list[tuple]]:
    """Return each text's masked terms as (start, end, replacement). Entities must be emails."""

    def extract_terms_and_stems(text):
        doc_terms = set(re.findall(r"[^\W_]+", text.lower()))
        return doc_terms | {term[:2] + "*" for term in doc_terms}

    addresses = [
        {text[start:end] for _, start, end in find_entities(text)} for text in texts
    ]
    inverted_index = defaultdict(set)
    for i, text in enumerate(texts):
        for key in extract_terms_and_stems(text) | addresses[i]:
            inverted_index[key].add(i)

    def discloses(term, address):
        shared_docs = inverted_index[term] & inverted_index[address]
        p_term, p_address = (
            len(inverted_index[key]) / len(texts) for key in (term, address)
        )
        p_joint = len(shared_docs) / len(texts)
        exceeds_pmi_threshold = math.log(
            p_joint / (p_address * p_term)
        ) > max_disclosure * -math.log(p_address)
        in_local_part = term in extract_terms_and_stems(
            re.sub("[0-9]", " ", address.partition("@")[0])
        )
        return exceeds_pmi_threshold and (
            in_local_part or len({texts[i] for i in shared_docs}) >= min_texts
        )

    results = []
    for text, doc_addresses in zip(texts, addresses):
        for _, start, end in find_entities(text):
            text = text[:start] + " " * (end - start) + text[end:]
        results.append([])
        for match in re.finditer(r"[^\W_]+", text.lower()):
            term, stem = match[0], match[0][:2] + "*"
            if any(discloses(term, address) for address in doc_addresses):
                should_remove = len(term) <= 3 or any(
                    discloses(stem, address) for address in doc_addresses
                )
                results[-1].append(
                    (*match.span(), "[REMOVED]" if should_remove else stem)
                )
    return results


def contains_template(
    text: str, items: list[str], numbers: list[str], units: list[str]
) -> bool:
    """Return whether the text matches any benchmark item, checking every item at every offset."""

    def build_token_forms(source):
        tokens = re.findall(r"[^\W\d]+|[0-9]+", source)
        placeholders = dict.fromkeys(numbers, "<number>") | dict.fromkeys(
            units, "<unit>"
        )
        lowercased = [token.lower() for token in tokens]
        quantities_masked = [
            "<number>" if word.isdigit() else placeholders.get(word, word)
            for word in lowercased
        ]
        names_masked = [
            w if w == token or w[0] == "<" else "<name>"
            for token, w in zip(tokens, quantities_masked)
        ]
        return lowercased, quantities_masked, names_masked

    def get_literal_positions(form, positions):
        return {i for i in positions if form[i][0] != "<"}

    text_forms, matched_positions = build_token_forms(text), set()
    for item_forms in map(build_token_forms, items):
        windows = [range(i, i + 8) for i in range(len(item_forms[0]) - 7)]
        min_literals = [
            min(4, max(len(get_literal_positions(form, window)) for window in windows))
            for form in item_forms
        ]
        for offset in range(-len(item_forms[0]), len(text_forms[0])):
            matches = [
                (
                    form_index,
                    window,
                    get_literal_positions(item_forms[form_index], window),
                )
                for form_index in range(3)
                for window in windows
                if window.start + offset >= 0
                and item_forms[form_index][window.start :][:8]
                == text_forms[form_index][window.start + offset :][:8]
            ]
            slot_positions = {
                i
                for _, window, _ in matches
                for i in window
                if item_forms[2][i][0] == "<"
            }
            substitutions = {
                (item_forms[0][i], text_forms[0][i + offset]) for i in slot_positions
            }
            n_item_values, n_text_values = (
                len({pair[side] for pair in substitutions}) for side in (0, 1)
            )
            has_seed_match = any(
                len(literals) >= min_literals[form_index]
                for form_index, _, literals in matches
            )
            is_template_match = has_seed_match and min(
                n_item_values, n_text_values
            ) >= 0.8 * len(substitutions)
            matched_positions |= {
                i + offset
                for form_index, window, _ in matches
                for i in window
                if is_template_match or not form_index
            }
    match_mask = "".join(
        "x" if i in matched_positions else " " for i in range(len(text_forms[0]))
    )
    return any(passage.count("x") >= 12 for passage in match_mask.split(" " * 9))


def rule_counts(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = tokenize_lowercase(text)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width, 0) + 1)
        if tokens
    }


def find_connected_components(
    texts: dict[int, str | None], width: int, threshold: Fraction
) -> dict[int, int]:
    """Map each document to the smallest id in its component, comparing all pairs that share a shingle."""
    shingles_by_doc = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    parent = {doc_id: doc_id for doc_id in shingles_by_doc}

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles_by_doc.items():
        overlaps = Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        )
        for other_id, n_shared in overlaps.items():
            if n_shared >= threshold * (
                len(doc_shingles) + len(shingles_by_doc[other_id]) - n_shared
            ):
                low, high = sorted([find_root(doc_id), find_root(other_id)])
                parent[high] = low
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return {doc_id: find_root(doc_id) for doc_id in shingles_by_doc}


def unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return each text's total, in-vocabulary and training token counts, and log10 probability."""
    counts = Counter(
        token for text in training_texts for token in [*tokenize_lowercase(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scores, n_training_tokens = [], counts.total()
    for text in texts:
        token_counts = [counts[token] for token in [*tokenize_lowercase(text), None]]
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        scores.append(
            (len(token_counts), sum(map(bool, token_counts)), n_training_tokens, score)
        )
    return scores


def compute_source_targets(
    sizes: dict, weights: tuple, scale: float, max_epochs: float
) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: weights[i % len(weights)] for i, source in enumerate(sorted_sources)
    }
    remaining_budget, targets = scale * sum(sizes.values()), {}
    while True:
        total_weight = sum(uncapped_weights.values())
        allocations = {
            source: remaining_budget * weight / total_weight
            for source, weight in uncapped_weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            remaining_budget -= targets[source]
            del uncapped_weights[source]


def terms(text: str | None) -> list[str]:
    return TERM_PATTERN.findall((text or "").translate(ASCII_LOWER))


def cosine_similarity(first: list[float], second: list[float]) -> float:
    return sum(map(mul, first, second)) / (math.hypot(*first) * math.hypot(*second))


def find_nearest_neighbours(rows: list[tuple], query_ids: set, k: int) -> list[tuple]:
    """Return (query id, rank, neighbour id, cosine) from (id, vector) rows. Vectors must be valid."""
    hits = []
    for i, (query_id, query_vector) in enumerate(rows):
        if query_id in query_ids:
            candidates = rows[:i] + rows[i + 1 :]
            distances = sorted(
                (-cosine_similarity(query_vector, vector), neighbour_id)
                for neighbour_id, vector in candidates
            )
            ranked = enumerate(distances[:k], start=1)
            hits += [
                (query_id, rank, neighbour_id, -distance)
                for rank, (distance, neighbour_id) in ranked
            ]
    return sorted(hits)


def rank_by_bm25(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Return each query's top k as (query id, rank, doc id, score), by BM25 with k1 = 2, b = 0.5."""
    doc_term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(doc_term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)

    def compute_score(query_terms, term_freqs):
        length_norm = 50 + 50 * term_freqs.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 20 * length_norm))
            for term in query_terms & term_freqs.keys()
        )

    hits = []
    for item_id, text in queries:
        query_terms = set(terms(text))
        scored = [
            (doc_id, score)
            for doc_id, term_freqs in doc_term_freqs
            if (score := compute_score(query_terms, term_freqs))
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        hits += [(item_id, rank, *hit) for rank, hit in enumerate(scored[:k], start=1)]
    return hits


def importance_resample(
    docs: list[tuple],
    target_texts: list,
    max_ngram_size,
    n_buckets,
    min_words,
    percent,
    seed,
) -> list[tuple]:
    """Return (id, feature count, weight, score, rank) for each document."""

    def hash_ngrams(text):
        tokens = terms(text)
        ngrams = [
            tokens[i : i + n]
            for n in range(1, max_ngram_size + 1)
            for i in range(len(tokens) - n + 1)
        ]
        return [crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]

    corpus_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    corpus_total = corpus_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    rows, eligible = [], []
    for doc_id, text in docs:
        ratios = [
            (target_counts[b] + 1)
            * corpus_total
            / ((corpus_counts[b] + 1) * target_total)
            for b in hash_ngrams(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        digest = sha256(
            f"{seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        rows.append([doc_id, len(ratios), weight, weight + gumbel_noise, None])
        if len(terms(text)) >= min_words:
            eligible.append(rows[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return list(map(tuple, rows))
