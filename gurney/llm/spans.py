"""Finding and replacing spans of a text with built-in expressions, in close to linear time.

Offsets count code points from 0, and ends are exclusive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    concat_ws,
    greatest,
    length,
    lit,
    size,
    split,
    struct,
    when,
    zip_with,
)

from gurney.llm.columns import find_all, let, prefix_scan


def locate_all(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern, as ``(start, end, value)``."""

    def span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def place(values: Column) -> Column:
        skipped = F.slice(split(text, pattern), 1, size(values))
        steps = zip_with(
            skipped, values, lambda gap, value: length(gap) + length(value)
        )
        ends = prefix_scan(steps, lambda before, step: before + step)
        return when(size(values) > 0, zip_with(values, ends, span)).otherwise(array())

    return let(find_all(text, pattern), place)


def gaps_around(text: Column, spans: Column) -> Column:
    """The uncovered text before each span and after the last, as ``(start, value)``.

    ``spans`` must be ordered by start. They may overlap, and the gap between such is empty.
    """
    starts = prefix_scan(array_prepend(spans["end"], 0), greatest)
    ends = array_append(spans["start"], length(text))

    def cut(characters: Column) -> Column:
        def gap(start: Column, end: Column) -> Column:
            within = F.slice(characters, start + 1, greatest(end - start, lit(0)))
            return struct(start.alias("start"), array_join(within, "").alias("value"))

        return zip_with(starts, ends, gap)

    # ``substring`` would walk the text from its beginning for every gap.
    return let(split(text, ""), cut)


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span's ``replacement`` in its place. Spans must be ordered by start."""
    pieces = zip_with(
        gaps_around(text, spans),
        spans,
        lambda gap, span: concat_ws("", gap["value"], span["replacement"]),
    )
    return array_join(pieces, "")
