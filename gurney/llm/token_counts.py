"""Count tokens per document without encoding the full corpus.

A tokenizer first splits text into pre-tokens and never merges across their boundaries. Each
distinct pre-token is therefore encoded only once, and a document's token count is the sum of each
pre-token's frequency times its number of subword pieces. Per-document token ids are never built.
"""

import os
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from gurney.llm.columns import text_or_empty
from gurney.llm.execution import Rows, map_rows, settle
from gurney.llm.pre_tokens import load_encoding
from gurney.llm.vocabulary import (
    BROADCAST_BYTES,
    add_rare_terms,
    count_terms,
    collect_frequent_terms,
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, matching the tokenizer's library.

    No special tokens are added, and nothing is truncated or padded. A special token's string in the
    text counts as one token for a ``tokenizers`` ``.json`` file, and as ordinary text for a
    ``sentencepiece`` ``.model`` file. A null or empty text has no tokens. Rows are counted
    independently, even if they share an id. The tokenizer file is read on the driver, and
    ``broadcast_bytes`` does not affect the result.
    """
    sc = docs.sparkSession.sparkContext
    pre_tokenize, count_pieces = load_encoding(Path(tokenizer_path))

    def add_piece_counts(rows: Rows) -> Rows:
        return ((pre_token, n, count_pieces(pre_token)) for pre_token, n in rows)

    pre_tokens = count_terms(docs.select(text_or_empty().alias("text")), pre_tokenize)
    vocabulary = settle(
        map_rows(pre_tokens, add_piece_counts, "term string, n long, pieces long")
    )
    frequent_terms = sc.broadcast(
        collect_frequent_terms(vocabulary, "pieces", broadcast_bytes)
    )

    def join_frequent_terms(rows: Rows) -> Rows:
        piece_counts = frequent_terms.value
        for doc_id, n_bytes, text in rows:
            n_tokens, rare_terms = 0, []
            for pre_token, frequency in Counter(pre_tokenize(text)).items():
                if n_pieces := piece_counts.get(pre_token):
                    n_tokens += frequency * n_pieces
                else:
                    rare_terms.append((pre_token, frequency))
            yield doc_id, n_bytes, n_tokens, rare_terms

    partial_counts = map_rows(
        docs.select(
            "doc_id",
            octet_length(text_or_empty()).alias("n"),
            text_or_empty().alias("text"),
        ),
        join_frequent_terms,
        "doc_id long, n_bytes long, n_tokens long, rare array<struct<term: string, times: int>>",
    )
    return add_rare_terms(partial_counts, vocabulary, {"n_tokens": col("pieces")})
