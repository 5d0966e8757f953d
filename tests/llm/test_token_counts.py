"""Tests for token counts against encoding each text directly with the tokenizer."""

import json
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gurney.llm.queries import TOKENIZER
from gurney.llm.token_counts import count_tokens, resolve_tokenizer_path
from gurney.llm.vocabulary import ENTRY_BYTES, collect_frequent_terms
from tests.building import table
from tests.llm.corpus import make_documents_df, collect_ordered_by_id


def make_edge_case_texts() -> list[str]:
    """Generate random texts mixing whitespace, special tokens and varied Unicode characters."""
    rng = Random(0)
    characters = " \n\t\r'!1aéΣİ▁中😀\u0301\u00a0\u180e\u200b\x1c\x85\x00"
    fragments = [
        *characters,
        "'s",
        "'ll",
        "  ",
        " the",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<s>",
    ]
    texts = ["".join(rng.choices(fragments, k=i % 40)) for i in range(1000)]
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts += [
        "a1 's".join(map(chr, rng.choices(code_points, k=8))) for _ in range(1000)
    ]
    return [*texts, "a" * 50_000, " " * 50_000]


@pytest.mark.parametrize(
    ("name", "broadcast_bytes"),
    [
        (TOKENIZER, 0),
        (TOKENIZER, 5_000),
        (TOKENIZER, 10**8),
        ("word_bpe_49k.json", 5_000),
    ],
)
def test_counts_match_tokenizer_for_any_broadcast_size(spark, name, broadcast_bytes):
    texts = make_edge_case_texts()
    path = resolve_tokenizer_path(name)
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    actual_df = count_tokens(make_documents_df(spark, texts), path, broadcast_bytes)
    assert collect_ordered_by_id(actual_df, "n_tokens") == list(map(len, expected))


def test_counts_match_sentencepiece_model(spark):
    texts = make_edge_case_texts()
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    actual_df = count_tokens(make_documents_df(spark, [*texts, None]), path, 5_000)
    assert collect_ordered_by_id(actual_df, "n_tokens") == [*map(len, expected), 0]


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config.update(pre_tokenizer=None),
        lambda config: config["added_tokens"][0].update(lstrip=True),
    ],
)
def test_rejects_tokenizer_with_unsupported_splitting_rules(spark, tmp_path, change):
    config = json.loads(resolve_tokenizer_path(TOKENIZER).read_text(encoding="utf-8"))
    change(config)
    (tmp_path / TOKENIZER).write_text(json.dumps(config))
    with pytest.raises(ValueError, match="The tokenizer"):
        count_tokens(make_documents_df(spark, []), tmp_path / TOKENIZER)


@pytest.mark.parametrize(
    ("room", "expected"), [(0, ""), (1, "a"), (2, "a"), (3, "abc"), (9, "abcd")]
)
def test_collects_only_most_frequent_terms_within_byte_budget(spark, room, expected):
    vocabulary_df = table(spark, "term string, n long", zip("abcd", (100, 10, 10, 1)))
    assert (
        "".join(
            sorted(collect_frequent_terms(vocabulary_df, "n", room * (ENTRY_BYTES + 1)))
        )
        == expected
    )
