"""Rule-based quality filtering: a table of thresholds compiled into a single projection.

All rules are row-level built-in expressions, so there is no shuffle. The worst-case cost is
O(n log n) for a text of n words.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    get,
    length,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from gurney.llm.columns import (
    WORD_PATTERN,
    count_matches,
    find_all,
    let,
    safe_ratio,
    text_or_empty,
)

REPEAT_WINDOW = 5

# The most common function words in English, French, German and Spanish.
STOP_WORDS = """
    a and are as at be by for from have in is it not of on that the this to was with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    al con de del el en es la las lo los no para por que se su un una y
""".split()


class QualityRule(NamedTuple):
    """Inclusive bounds on the count ``measure``, or on its ratio to the count ``per``.

    The rule is skipped for texts with fewer than ``from_words`` words.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0


BASE_RULES = (
    QualityRule("too_short", "n_words", least=10),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", most=0.2),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", least=2, most=15),
    QualityRule("symbols", "n_symbols", "n_words", most=0.25),
    QualityRule("few_letters", "n_non_letters", "word_chars", most=0.5),
    QualityRule("shouting", "n_capitals", "word_chars", most=0.4),
    QualityRule("few_stop_words", "n_stop_words", "n_words", least=0.02, from_words=50),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    QualityRule("short_lines", "n_words", "n_lines", least=2, from_words=50),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9, from_words=50),
    QualityRule(
        "cut_off_lines", "n_ellipsis_lines", "n_lines", most=0.5, from_words=50
    ),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, all counts, the ``failed`` rule names and a ``kept`` flag for each row.

    Rows are evaluated independently, so ids and duplicate rows do not affect the result. All counts
    are 0 for null or blank text, which the default rules reject as too short.
    """
    evaluated = docs.select(
        "doc_id", _evaluate_rules(rules, stop_words).alias("verdict")
    )
    return evaluated.select(
        "doc_id", "verdict.counts.*", "verdict.failed", "verdict.kept"
    )


def filter_passing_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, with all columns unchanged."""
    return docs.where(_evaluate_rules(rules, stop_words)["kept"])


def _evaluate_rules(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def evaluate(counts: Column) -> Column:
        violations = array(
            *(when(_violates_rule(rule, counts), rule.name) for rule in rules)
        )
        failed_rules = array_compact(violations.cast("array<string>"))
        passed = size(failed_rules) == 0
        return struct(
            counts.alias("counts"), failed_rules.alias("failed"), passed.alias("kept")
        )

    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = struct(
        find_all(text, WORD_PATTERN).alias("words"), lines.alias("lines")
    )
    return let(
        let(
            tokenized, lambda doc: _counts(text, doc["words"], doc["lines"], stop_words)
        ),
        evaluate,
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    value = (
        safe_ratio(counts[rule.measure], counts[rule.per])
        if rule.per
        else counts[rule.measure]
    )
    # Comparing with a missing bound yields null, which does not count as a violation.
    out_of_range = (value < lit(rule.least)) | (value > lit(rule.most))
    return (counts["n_words"] >= rule.from_words) & out_of_range


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matches(text, "[#*$%&|<>]"),
        "n_non_letters": count_matches(text, r"[^\p{L}\p{M}\s]"),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(*stop_words))
        ),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*$"),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a ``REPEAT_WINDOW``-word window that repeats within the text."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(get(sorted_windows, i + step)["window"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: F.least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(windows: Column) -> Column:
        indexed = transform(
            windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
        )
        starts = let(sort_array(indexed), find_duplicate_starts)
        all_distinct = size(array_distinct(windows)) == size(windows)
        return when(all_distinct, 0).otherwise(let(starts, count_covered_words))

    window_starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
    windows = transform(
        window_starts, lambda i: concat_ws(" ", F.slice(words, i, REPEAT_WINDOW))
    )
    return when(
        size(words) > REPEAT_WINDOW, let(windows, count_repeated_words)
    ).otherwise(0)
