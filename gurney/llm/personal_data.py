"""Masking personal data, and the terms that would give it away once it is masked.

Patterns find the protected entities: e-mail addresses, IP addresses, card and phone numbers. A
surname or street that keeps appearing with one of them identifies it just as well. Following
Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016),
a term t discloses the share PMI(c; t) / IC(c) of an entity c's information, where

    PMI(c; t) = log(p(c, t) / (p(c) p(t)))        IC(c) = -log p(c)

and the probabilities are shares of all documents. A term that discloses too much is generalised
to its first letters, or removed if even those disclose too much. Only built-in functions are used.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    array_join,
    array_union,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    forall,
    format_string,
    length,
    lit,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
)

from gurney.functions.columns import prevent_pushdown
from gurney.llm.columns import TERM_PATTERN, document_key, find_all, let, text_or_empty
from gurney.llm.disclosure import DisclosureThreshold, find_disclosing_terms
from gurney.llm.execution import settle
from gurney.llm.spans import gaps_around, locate_all, replace_spans
from gurney.operators.joins import join_lookup

TERM_KIND = "term"
REDACTION_MARKER = "[REMOVED]"
STEM_LENGTH = 2


class PiiDetector(NamedTuple):
    """A kind of entity, its pattern, and the check that a match must pass."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, at: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(at % 2 == 1, doubled).otherwise(digit).cast("int")

    values = transform(split(reverse(_extract_digits(value)), ""), luhn_value)
    checksum = aggregate(values, lit(0), lambda total, more: total + more)
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_valid_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The look-behinds and possessive repeats change no match. They keep a very long run of letters or
# digits from taking quadratic time or overflowing the stack.
DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    PiiDetector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_valid_ip_address),
    PiiDetector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number),
    PiiDetector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_valid_phone_number),
)
_PREFILTER_PATTERN = "[0-9@]"


def sanitise(
    docs: DataFrame, max_disclosure: float = 0.9, min_texts: int = 2
) -> DataFrame:
    """Mask each document's protected entities and the terms that disclose them.

    A term occurs with an entity if a document holds both, however far apart. That is no accident
    if it does so in ``min_texts`` different texts, or if the entity spells the term, as an address
    does its owner's name. Such a term discloses the entity if it gives away more than
    ``max_disclosure`` of its information. It is then masked throughout the documents that hold
    both, in any case.

    Returns ``doc_id``, the input row as ``document``, its ``spans`` in order as ``(start, end,
    kind, replacement)`` in code points, and the sanitised ``text``. Spans of different kinds may
    overlap, and each leaves its replacement. A text without an entity has no spans and stays as it
    is, even if null. Repeated rows are masked alike and count as one text towards ``min_texts``.
    """
    scanned = docs.select(
        document_key(docs).alias("key"),
        struct("*").alias("document"),
        "text",
        prevent_pushdown(_find_mentions(text_or_empty())).alias("mentions"),
    )
    clean, exposed = (
        scanned.where((size("mentions") > 0) == found) for found in (False, True)
    )
    contents = settle(_extract_entities_and_terms(exposed))
    copies = contents.groupBy("digest").agg(
        F.min("row").alias("row"), count("*").alias("copies")
    )
    texts = settle(contents.drop("key", "digest").join(copies, "row"))
    occurrences = docs.select(
        explode(_with_stems(_terms(text_or_empty()))).alias("term")
    )
    frequencies = settle(occurrences.groupBy("term").agg(count("*").alias("n_term")))
    limit = DisclosureThreshold(max_disclosure, min_texts, docs.count())
    masks = settle(
        _build_term_masks(texts, find_disclosing_terms(texts, frequencies, limit))
    )
    holders = join_lookup(contents.select("key", "digest"), masks, "digest")
    masks = settle(holders.select("key", "masks").dropDuplicates(["key"]))
    # Only the documents with an entity go through the join, and so perhaps through a shuffle.
    masked = exposed.join(masks, "key", "left").withColumn(
        "spans", prevent_pushdown(_redaction_spans())
    )
    masked = masked.withColumn("text", replace_spans(col("text"), col("spans")))
    columns = ["key.doc_id", "document", "spans", "text"]
    return masked.select(columns).union(
        clean.withColumn("spans", array()).select(columns)
    )


def _find_mentions(text: Column) -> Column:
    """All valid matches as ``(start, end, value, kind)``, ordered by start."""

    def of_kind(detector: PiiDetector) -> Column:
        matches = locate_all(text, detector.pattern)
        valid = F.filter(matches, lambda match: detector.is_valid(match["value"]))
        return transform(
            valid, lambda match: match.withField("kind", lit(detector.kind))
        )

    found = sort_array(concat(*map(of_kind, DETECTORS)))
    return when(text.rlike(_PREFILTER_PATTERN), found).otherwise(array())


def _terms(text: Column) -> Column:
    return transform(find_all(text, TERM_PATTERN), lambda term: lower(term))


def _stem(term: Column) -> Column:
    return concat(substring(term, 1, STEM_LENGTH), lit("*"))


def _with_stems(terms: Column) -> Column:
    """The distinct terms and their generalisations, which are counted in the same way."""
    return let(terms, lambda own: array_union(own, transform(own, _stem)))


def _extract_entities_and_terms(exposed: DataFrame) -> DataFrame:
    """Each document's ``entities``, and all its distinct ``terms`` and stems.

    An entity has a digest, and the terms ``spelled`` by the letters before an address's ``@``.
    ``shown`` are the terms that are left once the entities are masked.
    """

    def entity(mention: Column) -> Column:
        kind, value = mention["kind"], mention["value"]
        spelling = when(kind.isin("card", "phone"), _extract_digits(value)).otherwise(
            lower(value)
        )
        owner = regexp_replace(substring_index(value, "@", 1), "[0-9]", " ")
        spelled = _with_stems(_terms(owner))
        return struct(
            xxhash64(kind, spelling).alias("entity"), spelled.alias("spelled")
        )

    rest = array_join(gaps_around(col("text"), col("mentions"))["value"], " ")
    numbered = exposed.withColumn("row", monotonically_increasing_id())
    cut = numbered.withColumns(
        {"terms": _with_stems(_terms(col("text"))), "left": _terms(rest)}
    )
    return cut.select(
        "key",
        "row",
        unhex(sha2("text", 256)).alias("digest"),
        transform("mentions", entity).alias("entities"),
        "terms",
        array_intersect("terms", "left").alias("shown"),
    )


def _build_term_masks(texts: DataFrame, disclosing: DataFrame) -> DataFrame:
    """For each text that shows disclosing terms, the map ``masks`` from term to replacement."""

    def entry(term: Column) -> Column:
        remove = array_contains("stems", _stem(term)) | (
            length(term) <= STEM_LENGTH + 1
        )
        return struct(term, when(remove, REDACTION_MARKER).otherwise(_stem(term)))

    stem = when(col("term").endswith("*"), col("term"))
    found = disclosing.groupBy("row").agg(
        collect_set("term").alias("found"), collect_set(stem).alias("stems")
    )
    masks = map_from_entries(transform(array_intersect("shown", "found"), entry))
    masked = texts.join(found, "row").select(
        "digest", prevent_pushdown(masks).alias("masks")
    )
    return masked.where(size("masks") > 0)


def _redaction_spans() -> Column:
    """The spans of a document's ``mentions`` and of the terms in its ``masks``, in order."""

    def span(
        match: Column, offset: Column | int, kind: Column, replacement: Column
    ) -> Column:
        place = [(match[edge] + offset).alias(edge) for edge in ("start", "end")]
        return struct(*place, kind.alias("kind"), replacement.alias("replacement"))

    def entity_span(mention: Column) -> Column:
        return span(
            mention, 0, mention["kind"], format_string("[%s]", upper(mention["kind"]))
        )

    def term_spans(gap: Column) -> Column:
        def term_span(term: Column) -> Column:
            replacement = try_element_at("masks", lower(term["value"]))
            return span(term, gap["start"], lit(TERM_KIND), replacement)

        spans = transform(locate_all(gap["value"], TERM_PATTERN), term_span)
        return F.filter(spans, lambda term: term["replacement"].isNotNull())

    terms = flatten(transform(gaps_around(col("text"), col("mentions")), term_spans))
    terms = when(col("masks").isNotNull(), terms).otherwise(array())
    return sort_array(concat(transform("mentions", entity_span), terms))
