"""Tokenization in two stages: splitting text into pre-tokens, and counting their subword pieces.

No piece crosses a pre-token boundary, so a text's token count is the sum of its pre-tokens' piece
counts. Tokenizers that violate this assumption are rejected.
"""

import json
import re
import sys
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Byte-level pre-tokenization regex, with placeholders for letters L, numbers N and whitespace S.
PRE_TOKEN_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# SentencePiece replaces each space with this marker, and a word includes its leading markers.
SPACE_MARK = "▁"
MARKED_WORD_PATTERN = re.compile(f"{SPACE_MARK}+[^{SPACE_MARK}]*")


class Encoding(NamedTuple):
    """A tokenizer's two stages, both serialisable. ``split`` returns pre-tokens in any order."""

    split: Callable[[str], list[str]]
    count_pieces: Callable[[str], int]


def load_encoding(path: Path) -> Encoding:
    """Load a ``tokenizers`` file (``.json``) or a ``sentencepiece`` model (``.model``)."""
    if path.suffix == ".json":
        return _from_json(path.read_text(encoding="utf-8"))
    if path.suffix == ".model":
        return _from_sentencepiece(SentencePieceProcessor(model_file=str(path)))
    raise ValueError(f"{path.name} is neither a .json nor a .model tokenizer.")


def _from_sentencepiece(model: SentencePieceProcessor) -> Encoding:
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    has_multiword_pieces = any(
        SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
    )
    if has_multiword_pieces or model.normalize("a") != f"{SPACE_MARK}a":
        raise ValueError(
            "The model must mark the start of every word and never merge two words."
        )

    def count_pieces(word: str) -> int:
        # The model restores the leading space marker, unless the remaining text is empty.
        return len(model.encode(word[1:])) or 1

    return Encoding(
        lambda text: MARKED_WORD_PATTERN.findall(model.normalize(text)), count_pieces
    )


def _from_json(text: str) -> Encoding:
    config = json.loads(text)
    tokenizer = Tokenizer.from_str(text)
    pre_tokenizer_config = config["pre_tokenizer"]
    added_tokens = config["added_tokens"]
    if not pre_tokenizer_config or '"prepend_scheme": "first"' in json.dumps(
        pre_tokenizer_config
    ):
        raise ValueError(
            "The tokenizer must cut all parts of a text into pre-tokens alike."
        )
    unsupported_options = [
        "lstrip",
        "rstrip",
        "single_word",
        *(["normalized"] if tokenizer.normalizer else []),
    ]
    if any(token[option] for token in added_tokens for option in unsupported_options):
        raise ValueError(
            "The tokenizer's added tokens must match just as they are written."
        )
    is_plain_byte_level = (
        pre_tokenizer_config["type"] == "ByteLevel"
        and pre_tokenizer_config.get("use_regex", True)
        and not (pre_tokenizer_config["add_prefix_space"] or tokenizer.normalizer)
    )
    base_encoding = (
        _build_byte_level_encoding(tokenizer)
        if is_plain_byte_level
        else _build_generic_encoding(tokenizer)
    )
    return _with_added_tokens(
        base_encoding, [token["content"] for token in added_tokens]
    )


def _build_byte_level_encoding(tokenizer: Tokenizer) -> Encoding:
    model = tokenizer.model
    byte_encoder = ByteLevel(add_prefix_space=False, use_regex=False)

    def count_pieces(pre_token: str) -> int:
        ((byte_encoded, _),) = byte_encoder.pre_tokenize_str(pre_token)
        return len(model.tokenize(byte_encoded))

    return Encoding(_ByteLevelPreTokenizer(), count_pieces)


def _build_generic_encoding(tokenizer: Tokenizer) -> Encoding:
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model

    def split(text: str) -> list[str]:
        normalised_text = normalizer.normalize_str(text) if normalizer else text
        return [
            pre_token
            for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalised_text)
        ]

    return Encoding(split, lambda pre_token: len(model.tokenize(pre_token)))


def _with_added_tokens(base_encoding: Encoding, added_tokens: list[str]) -> Encoding:
    """Wrap an encoding to extract added tokens first, representing each as an empty pre-token."""
    pattern = re.compile(
        "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or "(?!)"
    )
    base_split, count_pieces = base_encoding

    def split(text: str) -> list[str]:
        parts = pattern.split(text)
        pre_tokens = [""] * (len(parts) - 1)
        for part in filter(None, parts):
            pre_tokens += base_split(part)
        return pre_tokens

    return Encoding(
        split, lambda pre_token: count_pieces(pre_token) if pre_token else 1
    )


class _ByteLevelPreTokenizer:
    """Regex pre-tokenizer that splits text exactly as a byte-level tokenizer does.

    The regex is several times faster than the tokenizer's own implementation. Its character classes
    are derived from the tokenizer, whose Unicode version may differ from Python's. Classes that
    extend beyond the Basic Multilingual Plane (BMP) are slow, so they are used only for texts that
    need them.
    """

    def __init__(self) -> None:
        ranges = _character_ranges()
        full_classes = {
            name: "".join(class_ranges) for name, class_ranges in ranges.items()
        }
        bmp_classes = {
            name: "".join(r for r in class_ranges if r < "\uffff")
            for name, class_ranges in ranges.items()
        }
        self.basic, self.full = (
            re.compile(PRE_TOKEN_PATTERN.format(**classes))
            for classes in (bmp_classes, full_classes)
        )
        self.needs_full = re.compile(
            "[^\0-\uffff](?<=[{L}{N}{S}])".format(**full_classes)
        )

    def __call__(self, text: str) -> list[str]:
        return (self.full if self.needs_full.search(text) else self.basic).findall(text)


def _character_ranges() -> dict[str, list[str]]:
    """Return the code point ranges of the tokenizer's character classes.

    The tokenizer splits a string of consecutive code points into runs of a single class. A run
    belongs to a class if its last character forms one pre-token with that class's example.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {"L": "a", "N": "1", "S": "\t"}
    ranges = {"L": [], "N": [], "S": [" "]}
    block_size, surrogate_start = 0x800, 0xD800
    for block_start in range(0, sys.maxunicode, block_size):
        block = (
            "".join(map(chr, range(block_start, block_start + block_size)))
            if block_start != surrogate_start
            else ""
        )
        for _, (start, end) in pre_tokenize(block):
            for name, example in examples.items():
                if len(pre_tokenize(example + block[end - 1])) == 1:
                    ranges[name].append(f"{block[start]}-{block[end - 1]}")
    return ranges
