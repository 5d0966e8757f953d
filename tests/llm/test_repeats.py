"""Tests for suffix sorting and repeated-span removal against a brute-force reference."""

from os.path import commonprefix
from random import Random
from unittest.mock import patch

import pytest

from gurney.llm import suffix_sort
from gurney.llm.repeats import remove_repeats
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, collect_ordered_by_id, prose


def random_suffixes(n: int) -> list[bytes]:
    rng = Random(n)
    return [bytes(rng.choices(b"\0\xff", k=rng.randrange(12))) for _ in range(n)]


def assert_sorted(suffixes, group_sizes, **sort_options):
    order, lcp = suffix_sort.sort_suffixes(suffixes, group_sizes, **sort_options)
    groups = [group for group, size in enumerate(group_sizes) for _ in range(size)]
    expected = sorted(range(len(suffixes)), key=lambda i: (groups[i], suffixes[i]))
    assert order.tolist() == expected
    assert lcp[1:].tolist() == [
        len(commonprefix([suffixes[a], suffixes[b]])) if groups[a] == groups[b] else -1
        for a, b in zip(expected, expected[1:])
    ]


def test_suffixes_are_sorted_within_their_groups():
    sizes = [1, 2, 3, 8, 1, 37, 300]
    assert_sorted(random_suffixes(sum(sizes)), sizes)


def test_sort_retries_on_hash_collision():
    """With modulus 5, one of these suffix pairs collides regardless of the hash base."""
    pairs = [(bytes([first_byte, 0, 9]), bytes([0, 1, 9])) for first_byte in (2, 3, 4)]
    with patch.object(
        suffix_sort, "_mergesort", wraps=suffix_sort._mergesort
    ) as mergesort_spy:
        for pair in pairs:
            assert_sorted(pair, [2], modulus=5)
    assert mergesort_spy.call_count > len(pairs)


def run_remove_repeats(spark, texts, *args):
    result = collect_ordered_by_id(
        remove_repeats(make_documents_df(spark, texts), *args), "spans", "kept"
    )
    return [(list(map(tuple, spans)), bytes(kept)) for spans, kept in result]


def test_repeat_must_reach_min_length_within_one_document(spark):
    long_text, short_text, split_text = (
        prose(seed).encode("ascii", "ignore").decode() for seed in range(3)
    )
    texts = [
        f"é({long_text[:400]})",
        f"[{long_text[:400]}]",
        f"({short_text[:399]})",
        f"[{short_text[:399]}]",
        split_text[:300],
        split_text[300:600],
        split_text[:600],
        "z" * 400,
        "y" * 401,
    ]
    actual = run_remove_repeats(spark, texts)
    assert actual[:2] == [([(3, 403)], "é()".encode()), ([(1, 401)], b"[]")]
    assert actual[2:] == [
        *(([], text.encode()) for text in texts[2:-1]),
        ([(0, 401)], b""),
    ]


@pytest.mark.parametrize(("min_bytes", "max_group"), [(1, 1000), (13, 1000), (60, 2)])
def test_repeat_removal_matches_brute_force_on_spliced_texts(
    cluster_like, min_bytes, max_group
):
    rng = Random(min_bytes)
    texts = ["".join(rng.choices("abé", k=200)), "ab" * 90, "q"]
    for _ in range(60):
        sources = rng.choices(texts, k=3)
        fragments = [
            source[rng.randrange(len(source)) :][: rng.randrange(150)]
            for source in sources
        ]
        texts.append("".join(rng.choices("abé", k=rng.randrange(9))).join(fragments))
    expected = brute_force.remove_repeated_spans(texts, min_bytes)
    assert run_remove_repeats(cluster_like, texts, min_bytes, max_group) == expected


def test_frequent_passage_is_detected_in_every_document_containing_it(spark):
    passage = prose(-1, 90)
    short_passage = prose(-2, 40)
    texts = [
        f"{prose(i, 50)} {(passage, short_passage, '')[i % 3]} {i}"
        for i in range(3, 300)
    ]
    texts.append(prose(1000, 12_000) + passage + prose(1000, 6_000))
    assert run_remove_repeats(
        spark, texts, 400, 10
    ) == brute_force.remove_repeated_spans(texts, 400)


def test_audit_counts_shorter_repeats_without_removing_them(spark):
    texts = ["abcdefgh-1 2 3", "ABCDEFGH+1 2 3", "abcdefgh", "1 2", "1 2 ", None]
    audited_df = remove_repeats(
        make_documents_df(spark, texts), min_bytes=8, audit_bytes=4
    )
    assert collect_ordered_by_id(audited_df, "kept", "n_repeated", "repeat_words") == [
        (b"-1 2 3", 13, 3),
        (b"ABCDEFGH+1 2 3", 5, 3),
        (b"", 8, 1),
        (b"1 2", 0, 0),
        (b"1 2 ", 4, 2),
        (b"", 0, 0),
    ]
