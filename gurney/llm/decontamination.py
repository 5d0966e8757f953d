"""Finding benchmark items in documents, also where their numbers, names or units were changed.

Items and documents are cut into tokens, ignoring case and punctuation. A text has three *forms*:
its words, its *wording* with a typed placeholder for each number and unit, and its *template* with
one for each capitalised word too. Windows of all forms are hashed and joined. Matches that line up
with one item must then fill its slots consistently: if Ann became Eve, that holds throughout, and
Bob became someone else. Only built-in functions are used.

A window is first held against one item alone, so a phrase that many items share multiplies no rows.
Windows that are mostly slots fit too much text to start a match, so they are looked for only in
documents where one has started. A document that has such windows, or whose slots do not fit that
one item, is held against the others too. Of items that are alike in all that it has of them, such
as a shared instruction, one stands for the rest.
"""

from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    bit_or,
    bit_xor,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    first,
    flatten,
    get,
    greatest,
    inline,
    lit,
    lower,
    max_by,
    mode,
    nullif,
    octet_length,
    posexplode_outer,
    shiftrightunsigned,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gurney.llm.columns import document_key, find_all, let, text_or_empty
from gurney.llm.execution import settle
from gurney.operators.joins import join_lookup

# Scripts that put no spaces between words: Thai and Lao, Myanmar, Khmer, kana, and Han.
UNSPACED = r"฀-໿က-႟ក-៿぀-鿿豈-﫿\x{20000}-\x{3FFFF}"
# A token is a word, a number, a sign for a unit, or one letter of an unspaced script.
TOKEN = (
    rf"(?:[a-zA-Z]++|[^\x00-\x7F\P{{L}}{UNSPACED}]|[^\x00-\x7F\P{{M}}{UNSPACED}])++"
    r"|[0-9]++(?:[.,][0-9]++)*+|[%$€£°]|\p{L}\p{M}*+"
)
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, money, proportion and temperature.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    $ € £ cent cents dollar dollars euro euros
    % percent ° degree degrees
""".split()
FORMS = ("words", "wording", "template")
# The benchmark's windows are broadcast up to this size, and joined by a salted shuffle beyond it.
BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_TOKEN = 72
# Before that shuffle, windows are screened by a bitmap of at most 2**22 words of 64 bits.
_BITMAP_INDEX_BITS = 22


class MatchConfig(NamedTuple):
    """What counts as an item's passage. All lengths are in tokens.

    ``window`` tokens in a row must match, or all those of a shorter item. Every item is looked for
    word for word, and in each other form that has ``min_literals`` tokens besides its slots. A
    match starts at a window with that many, or else at those with the most. All windows that line
    up with it then count, however many slots they have, if they hold ``min_literals`` between them.
    Matches up to ``max_gap`` apart form a passage, which counts once they cover ``min_tokens`` or
    a whole item. At least ``min_consistency`` of the different slot fillings must be one-to-one.
    """

    window: int = 8
    min_literals: int = 4
    min_tokens: int = 12
    max_gap: int = 8
    min_consistency: float = 0.8


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """The passages of documents that come from ``benchmark``, a table of ``item_id`` and ``text``.

    Each has its document's ``key``, its ``first_token``, the ``matched_tokens``, the ``item_id``
    that it matches best, and whether it was ``reparameterised``. Windows that only one item has
    decide between items, and otherwise the smallest id does.

    An item of fewer than ``min_literals`` tokens is found word for word. It may well stand in a
    text by chance, so its passages are marked ``short_item``. A text of nothing but punctuation is
    one token, and matches only the same whole text. Null and blank texts match nothing.
    """
    item = struct("item_id", xxhash64("text").alias("text_hash")).alias("item")
    items = settle(
        _build_windows(
            benchmark.select(item, "text").distinct(), "item", [matching.window]
        )
    )
    sought = settle(_select_search_windows(items, matching))
    wanted = settle(_deduplicate_item_windows(sought.where("starts")))
    # A join that compared tokens would have them cut out for every window, not just for its hits.
    matches = _verify_candidates(
        settle(_find_candidates(docs, wanted, matching.window, broadcast_bytes))
    )
    judged = settle(_flag_accepted_matches(matches, matching))
    further = _find_continuation_windows(
        docs, matches, sought, matching.window, broadcast_bytes
    )
    unjudged = further.join(judged, ["key", "at"], "anti").select("key")
    in_doubt = settle(
        judged.where(~col("accepted")).select("key").union(unjudged).distinct()
    )
    if not in_doubt.isEmpty():
        hits = settle(
            matches.select(further.columns).union(further).join(in_doubt, "key", "semi")
        )
        certain = judged.where(~col("verbatim")).join(in_doubt, "key", "anti")
        others = _flag_accepted_matches(
            _align_hits_with_items(hits, items, sought, matching.window), matching
        )
        judged = judged.where("verbatim").union(certain).union(others)
    return settle(_chain_into_passages(judged.where("accepted"), matching))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Each ``doc_id`` with whether it is ``contaminated``, and a summary of its passages.

    ``item_id`` is that of the longest passage, and null for a clean document. ``short_item`` says
    that all its passages are of very short items. Repeated rows get the same verdict, and an empty
    benchmark leaves all documents clean.
    """
    passages = find_passages(docs, benchmark, matching).groupBy("key")
    found = passages.agg(
        count("*").alias("n_passages"),
        F.sum("matched_tokens").alias("matched_tokens"),
        bool_or("reparameterised").alias("reparameterised"),
        max_by("item_id", struct("matched_tokens", "first_token")).alias("item_id"),
        bool_and("short_item").alias("short_item"),
    )
    judged = docs.select(document_key(docs).alias("key")).join(found, "key", "left")
    return judged.select(
        "key.doc_id",
        col("n_passages").isNotNull().alias("contaminated"),
        *found.columns[1:],
    ).fillna(
        {
            "n_passages": 0,
            "matched_tokens": 0,
            "reparameterised": False,
            "short_item": False,
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    short_items: bool = True,
) -> DataFrame:
    """The rows without a benchmark passage, with all their columns unchanged.

    Without ``short_items``, a passage of a very short item is no reason to drop a row.
    """
    passages = find_passages(docs, benchmark, matching).where(
        ~col("short_item") | short_items
    )
    return docs.join(passages, document_key(docs) == passages["key"], "anti")


def _tokenize(text: Column) -> Column:
    def or_all_as_one(tokens: Column) -> Column:
        return when(F.size(tokens) > 0, tokens).otherwise(
            find_all(text, r"(?s)\S(?:.*\S)?")
        )

    return let(find_all(text, TOKEN), or_all_as_one)


def _mask_quantity(word: Column) -> Column:
    return (
        when(
            F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS),
            "<number>",
        )
        .when(word.isin(UNITS), "<unit>")
        .otherwise(word)
    )


def _mask_name(token: Column, worded: Column) -> Column:
    return when((token == worded) | _is_placeholder(worded), worded).otherwise("<name>")


def _is_placeholder(token: Column) -> Column:
    return token.startswith("<")


def _build_windows(texts: DataFrame, owner: str, widths: list[int]) -> DataFrame:
    """Each window in all its forms, in one row with the ``hash`` of each different form."""
    tokenised = (
        texts.select(owner, _tokenize(text_or_empty()).alias("tokens"))
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("wording", transform("words", _mask_quantity))
        .withColumn("template", zip_with("tokens", "wording", _mask_name))
    )
    # From here on there are no lambdas, so the steps compile into one loop that copies no text.
    sized = tokenised.withColumn("width", explode(lit(widths)))
    placed = sized.select("*", posexplode_outer("words").alias("at", "word"))
    cuts = [F.slice(form, col("at") + 1, col("width")).alias(form) for form in FORMS]
    hashes = {f"{form}_hash": xxhash64(cut) for form, cut in zip(FORMS, cuts)}
    others = (nullif(col(own), col(before)) for before, own in pairwise(hashes))
    different = array("words_hash", *others)
    hashed = placed.withColumns(hashes).withColumn("hash", explode(different))
    windows = hashed.select(
        owner, "at", F.size("words").alias("n_tokens"), "hash", *cuts
    )
    return windows.where(col("hash").isNotNull())


def _literal_positions(form: Column) -> Column:
    """The places in the item of a window's tokens that are no slots."""
    places = transform(
        form, lambda token, at: when(~_is_placeholder(token), col("at") + at)
    )
    return array_compact(places)


def _is_complete_window(window: int) -> Column:
    """Whether an item's window has the full width, or else is all of the item."""
    return (F.size("words") == window) | (col("at") == 0)


def _select_search_windows(items: DataFrame, matching: MatchConfig) -> DataFrame:
    """The item windows that are worth looking for, and whether each ``starts`` a match."""
    of_item = Window.partitionBy("item")
    least = lit(matching.min_literals)
    is_hashed = {form: col("hash") == xxhash64(form) for form in FORMS}
    counts, starts = [], []
    for form in FORMS:
        in_item = count_if(is_hashed["words"] & ~_is_placeholder(get(form, 0))).over(
            of_item
        )
        in_window = F.size(_literal_positions(col(form)))
        counts.append(is_hashed[form] & ((in_item >= least) | (form == "words")))
        starts.append(
            counts[-1] & (in_window >= F.least(F.max(in_window).over(of_item), least))
        )
    hashed = coalesce(*(when(is_hashed[form], col(form)) for form in FORMS))
    described = items.select(
        "item",
        "hash",
        *(col(name).alias(f"item_{name}") for name in ("at", *FORMS)),
        _literal_positions(hashed).alias("literals"),
        F.least("n_tokens", lit(matching.min_tokens)).alias("needed"),
        reduce(or_, starts).alias("starts"),
        (_is_complete_window(matching.window) & reduce(or_, counts)).alias("counts"),
    )
    return described.where("counts").drop("counts")


def _is_distinctive() -> Column:
    return (F.min("item.text_hash") == F.max("item.text_hash")).alias("distinctive")


def _deduplicate_item_windows(sought: DataFrame) -> DataFrame:
    """Of the item windows with equal hashes, the first."""
    described = [f"item_{name}" for name in ("at", *FORMS)]
    firsts = sought.groupBy("hash").agg(
        F.min(struct("item.item_id", *described, "literals")).alias("first"),
        F.min("needed").alias("needed"),
        _is_distinctive(),
    )
    return firsts.select("hash", "first.*", "needed", "distinctive")


def _find_candidates(
    docs: DataFrame, wanted: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """The documents' windows beside the wanted ones that have the same hash."""
    width = F.size("item_words")
    size = (
        len(FORMS) * octet_length(array_join("item_words", ""))
        + _BYTES_PER_TOKEN * width
    )
    bytes_by_width = dict(wanted.groupBy(width).agg(F.sum(size)).collect())
    texts = docs.select(document_key(docs).alias("key"), "text")
    windows = _build_windows(texts, "key", sorted(bytes_by_width) or [window]).drop(
        "n_tokens"
    )
    if sum(bytes_by_width.values()) <= broadcast_bytes:
        return windows.join(broadcast(wanted), "hash")
    return join_lookup(settle(_prefilter_windows(windows, wanted)), wanted, "hash")


def _prefilter_windows(windows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The windows whose hash may be wanted: all that are, and few that are not."""
    index = shiftrightunsigned("hash", 64 - _BITMAP_INDEX_BITS).alias("index")
    bit = expr("shiftleft(1L, int(hash & 63))")
    bitmap = wanted.groupBy(index).agg(bit_or(bit).alias("bits"))
    probed = windows.select("*", index).join(broadcast(bitmap), "index")
    return probed.where(col("bits").bitwiseAND(bit) != 0).select(windows.columns)


def _find_continuation_windows(
    docs: DataFrame,
    matches: DataFrame,
    sought: DataFrame,
    window: int,
    broadcast_bytes: int,
) -> DataFrame:
    """In the documents with ``matches``, the windows that can continue one but not start it."""
    columns = ["key", "at", "hash", *FORMS]
    wanted = settle(
        _deduplicate_item_windows(sought.join(sought.where("starts"), "hash", "anti"))
    )
    if wanted.isEmpty():
        return matches.select(columns).limit(0)
    keys = settle(matches.select("key").distinct())
    started = docs.join(keys, document_key(docs) == keys["key"], "semi")
    return settle(
        _find_candidates(started, wanted, window, broadcast_bytes).select(columns)
    )


def _align_hits_with_items(
    hits: DataFrame, items: DataFrame, sought: DataFrame, window: int
) -> DataFrame:
    """Line the ``hits`` up with an item of every shape, wherever one of them starts a match."""
    met = sought.join(hits.select("hash").distinct(), "hash", "semi")
    met = settle(met.join(sought.groupBy("hash").agg(_is_distinctive()), "hash"))
    # Items that are met only word for word have nothing to add to the verbatim matches.
    with_slots = met.where(col("hash") != xxhash64("item_words")).select("item")
    shapes = _compute_window_shapes(items.join(with_slots, "item", "semi"), window)
    alike = met.join(shapes, ["item", "item_at"]).groupBy("hash", "shape", "place")
    firsts = alike.agg(F.min(struct("item", "item_at")).alias("first"))
    anchors = settle(firsts.select("hash", "first.*"))
    offset = (col("at") - col("item_at")).alias("offset")
    alignments = settle(
        join_lookup(hits, anchors, "hash").select("key", "item", offset).distinct()
    )
    expected = join_lookup(alignments, met, "item").withColumns(
        {"at": col("offset") + col("item_at"), "item_id": col("item.item_id")}
    )
    lined_up = _verify_candidates(expected.join(hits, ["key", "at", "hash"]))
    started = bool_or("starts").over(Window.partitionBy("key", "item", "offset"))
    return lined_up.withColumn("started", started).where("started")


def _compute_window_shapes(items: DataFrame, window: int) -> DataFrame:
    """For each window of an item, the ``shape`` of all its windows that are at least as common.

    A shape hashes the template of those stretches and which of their slots hold the same word. A
    match lies within the shape of its rarest window, and items that have this window at the same
    ``place`` in the same shape accept the same fillings there. So one of them can stand for all.
    """
    phrase = when(_is_complete_window(window), xxhash64("template")).alias("phrase")
    first_tokens = [get(form, 0).alias(form) for form in ("words", "template")]
    tokens = settle(items.select("item", "at", phrase, *first_tokens).distinct())
    sharing = tokens.groupBy("phrase").agg(count_distinct("item").alias("n_items"))

    of_item = Window.partitionBy("item")
    commonest_first = (desc("level"), "at")
    covering = of_item.orderBy("at").rowsBetween(1 - window, 0)
    same_word = Window.partitionBy("item", "words").orderBy(*commonest_first)
    placed = (
        join_lookup(tokens, sharing, "phrase", "left")
        .withColumn("level", F.max("n_items").over(covering))
        .withColumn(
            "place", col("at") - first("at").over(of_item.orderBy(*commonest_first))
        )
        .withColumn(
            "part", xxhash64("place", "template", first("place").over(same_word))
        )
    )
    # Each row stands once for its token, which adds a part, and once for its window, which reads.
    roles = stack(lit(2), "level", "part", "n_items", lit(None)).alias("level", "part")
    so_far = bit_xor("part").over(of_item.orderBy(desc("level")))
    both = placed.select("item", col("at").alias("item_at"), "place", roles)
    return both.withColumn("shape", so_far).where(col("part").isNull())


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """The candidates that agree in their tokens, and not just in a hash."""
    return candidates.where(
        reduce(or_, (col(form) == col(f"item_{form}") for form in FORMS))
    )


def _flag_accepted_matches(matches: DataFrame, matching: MatchConfig) -> DataFrame:
    """Each match, ``accepted`` if it is verbatim or its alignment fills the item's slots well."""
    verbatim = (col("words") == col("item_words")).alias("verbatim")
    end = (col("at") + F.size("words")).alias("end")
    window = struct("at", end, verbatim, "needed", "distinctive")
    tokens = arrays_zip("item_template", "item_words", "words")
    slots = F.filter(tokens, lambda token: _is_placeholder(token["item_template"]))
    # An alignment holds no more windows than its item.
    alignments = matches.groupBy("key", "item_id", col("at") - col("item_at")).agg(
        collect_set(window).alias("windows"),
        flatten(collect_set(slots)).alias("slots"),
        F.size(array_distinct(flatten(collect_list("literals")))).alias("n_literals"),
    )
    before = col("slots.item_words")
    after = col("slots.words")
    fillings = zip_with(before, after, lambda old, new: concat_ws(" ", old, new))
    n_before, n_after, n_fillings = (
        F.size(array_distinct(x)) for x in (before, after, fillings)
    )
    consistent = F.least(n_before, n_after) >= matching.min_consistency * n_fillings
    fits = (consistent & (col("n_literals") >= matching.min_literals)).alias("fits")
    windows = alignments.select("*", fits).select("*", inline("windows"))
    accepted = (col("fits") | col("verbatim")).alias("accepted")
    return windows.select(
        "key", "item_id", "at", "end", "verbatim", "needed", "distinctive", accepted
    )


def _chain_into_passages(matches: DataFrame, matching: MatchConfig) -> DataFrame:
    """Chain each document's matches into passages, and keep those that are long enough."""
    chains = ("key", "short_item")
    in_order = Window.partitionBy(*chains).orderBy(
        "at", "end", desc("verbatim"), "item_id"
    )
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    steps = matches.withColumn(
        "short_item", col("needed") < matching.min_literals
    ).withColumns(
        {
            "fresh": greatest(col("end") - greatest("at", reach), lit(0)),
            "opens": col("at") > reach + matching.max_gap,
        }
    )
    passage = count_if("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    chained = steps.withColumn("passage", passage).groupBy(*chains, "passage")
    votes = (when(col("distinctive"), col("item_id")), col("item_id"))
    passages = chained.agg(
        F.min("at").alias("first_token"),
        F.sum("fresh").alias("matched_tokens"),
        coalesce(*(mode(vote, deterministic=True) for vote in votes)).alias("item_id"),
        bool_or((col("fresh") > 0) & ~col("verbatim")).alias("reparameterised"),
        F.min("needed").alias("needed"),
    )
    return passages.where(col("matched_tokens") >= col("needed")).drop(
        "passage", "needed"
    )
