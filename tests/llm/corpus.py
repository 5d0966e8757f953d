"""Builders for small test corpora. All text, names, addresses and numbers are synthetic."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from random import Random
from types import ModuleType
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    key content document row term n size copies epoch kept spans words hash node group count host
    path features verdict identity quality target mentions masks _salt _range
""".split()

_SYLLABLES = "ba ko mi tu re sa lo ne vi da pu gé".split()
_FUNCTION_WORDS = "the of and to in is".split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words. Different seeds have negligible phrase overlap."""
    random = Random(seed)

    def generate_word(position: int) -> str:
        synthetic_word = "".join(random.choices(_SYLLABLES, k=random.randint(2, 4)))
        word = random.choice(_FUNCTION_WORDS) if position % 4 == 1 else synthetic_word
        return {0: word.capitalize(), 11: f"{word}."}.get(position % 12, word)

    return " ".join(map(generate_word, range(n_words)))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` random words with tokens unique to this seed."""
    words = text.split(" ")
    for i in Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"x{seed}y{i}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids from 0, spread across three sources."""
    rows = [
        (doc_id, text, "en", f"s{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows)


def collect_ordered_by_id(df: DataFrame, *columns: str) -> list:
    """Collect the columns in ``doc_id`` order, as scalars for one column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


@contextmanager
def rows_made_by(module: ModuleType, step: str) -> Iterator[list[int]]:
    """Record the row count of each DataFrame that the function ``step`` returns within the block."""
    row_counts = []
    original_func = getattr(module, step)

    def counting_wrapper(*args) -> DataFrame:
        df = original_func(*args)
        row_counts.append(df.count())
        return df

    with patch.object(module, step, counting_wrapper):
        yield row_counts


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉCOLE École\u00a0école İstanbul \u2003 𝒜 😀\x00\x1c\x85 end",
    "a b c d e a b c d e\n\n a\n a\n\n#*$%&|<>",
]


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, a very long text, a duplicate row, and duplicate or null ids."""
    duplicate_row = (20, f"{prose(20)} write to a@b.example", "en", "s", 1)
    return [
        *((doc_id, text, "en", "s", 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (10, prose(10, 60_000), None, None, None),
        duplicate_row,
        duplicate_row,
        (30, prose(30), "en", "", 1),
        (30, prose(31), "en", "", 1),
        (None, prose(40), "fr", "t", 1),
        (None, prose(41), "fr", "t", 1),
        (None, None, None, None, None),
    ]


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    extra_columns = {name: lit(name) for name in (*CONFLICTING_COLUMN_NAMES, "a.b")}
    return table(spark, DOCUMENTS_SCHEMA, make_edge_case_rows()).withColumns(
        extra_columns
    )
