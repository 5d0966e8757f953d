"""Tests for benchmark decontamination. All questions are synthetic."""

from random import Random

import pytest

from gurney.llm import decontamination
from gurney.llm.decontamination import (
    NUMBER_WORDS,
    UNITS,
    drop_contaminated,
    find_passages,
    flag_contaminated,
)
from tests.building import table
from tests.comparing import rows_of
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    collect_ordered_by_id,
    prose,
    rows_made_by,
)

QUESTION_TEMPLATE = "{0} bought {2} {3} of rice and gave {1} half of it, so {4} asks how much {5} has left today?"
ITEM = QUESTION_TEMPLATE.format("Ann", "Bob", 12, "kg", "Bob", "Ann")
SHORT_ITEM = "why do owls hunt at night"


def make_benchmark_df(spark, *items):
    return table(spark, "item_id long, text string", enumerate(items))


def test_flags_case_insensitive_and_reparameterised_matches(spark):
    long_item = prose(99, 40)
    cases = {
        ITEM: (0, False),
        ITEM.upper(): (0, False),
        ITEM.title().replace(",", "").replace(" ", " |\n"): (0, False),
        QUESTION_TEMPLATE.format("Éva", "Tom", "3.5", "pounds", "Tom", "Éva"): (
            0,
            True,
        ),
        QUESTION_TEMPLATE.format("Ann", "Bob", "seven", "tons", "Bob", "Ann"): (
            0,
            True,
        ),
        QUESTION_TEMPLATE.format("Eve", "Tom", 3, "kg", "Sue", "Max"): (None, False),
        QUESTION_TEMPLATE.format("Eve", "Tom", "stale", "bags", "he", "she"): (
            None,
            False,
        ),
        "Why do owls hunt at night?": (1, False),
        "why do owls hunt at dawn": (None, False),
        " ".join(long_item.split()[5:17]): (2, False),
        " ".join(long_item.split()[5:16]): (None, False),
        " ".join([*long_item.split()[:9], "extra", *long_item.split()[9:18]]): (
            2,
            False,
        ),
        "yes indeed": (3, False),
        " ".join(map(str, range(50, 70))): (None, False),
    }
    numeric_item = " ".join(map(str, range(20)))
    benchmark_df = make_benchmark_df(
        spark, ITEM, SHORT_ITEM, long_item, "yes indeed", numeric_item
    )
    texts = [f"{prose(i)} so {case} so {prose(i)}" for i, case in enumerate(cases)]
    flagged_df = flag_contaminated(make_documents_df(spark, texts), benchmark_df)
    actual = collect_ordered_by_id(
        flagged_df, "contaminated", "item_id", "reparameterised"
    )
    assert actual == [
        (item_id is not None, item_id, reparameterised)
        for item_id, reparameterised in cases.values()
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 10**8])
def test_item_with_many_variants_yields_one_passage_per_matching_document(
    cluster_like, broadcast_bytes
):
    variants = [
        QUESTION_TEMPLATE.format("Ann", "Bob", n, "kg", "Bob", "Ann")
        for n in range(100, 300)
    ]
    docs_df = make_documents_df(
        cluster_like, [f"{prose(i, 10)} {ITEM * (i % 3 == 0)}" for i in range(300)]
    )
    benchmark_df = make_benchmark_df(cluster_like, *variants)
    passages_df = find_passages(docs_df, benchmark_df, broadcast_bytes=broadcast_bytes)
    assert rows_of(
        passages_df, "key.doc_id", "first_token", "matched_tokens", "item_id"
    ) == [(doc_id, 10, 21, 0) for doc_id in range(0, 300, 3)]


@pytest.mark.parametrize("broadcast_bytes", [0, 10**8])
def test_distinguishes_items_sharing_a_template(cluster_like, broadcast_bytes):
    four_names_item = QUESTION_TEMPLATE.format("Ann", "Bob", 12, "kg", "Cat", "Dan")
    different_amount_item = QUESTION_TEMPLATE.format(
        "Ann", "Bob", 30, "kg", "Bob", "Ann"
    )
    cases = {
        QUESTION_TEMPLATE.format("Eve", "Tom", 3, "kg", "Tom", "Eve"): (0, True),
        QUESTION_TEMPLATE.format("Eve", "Tom", 3, "kg", "Sue", "Max"): (1, True),
        QUESTION_TEMPLATE.format("Eve", "Eve", 3, "kg", "Eve", "Eve"): (None, False),
        four_names_item: (1, False),
        different_amount_item: (2, False),
    }
    benchmark_df = make_benchmark_df(
        cluster_like, ITEM, four_names_item, different_amount_item
    )
    docs_df = make_documents_df(cluster_like, cases)
    passages_df = find_passages(docs_df, benchmark_df, broadcast_bytes=broadcast_bytes)
    assert rows_of(passages_df, "key.doc_id", "item_id", "reparameterised") == [
        (doc_id, item_id, reparameterised)
        for doc_id, (item_id, reparameterised) in enumerate(cases.values())
        if item_id is not None
    ]


@pytest.mark.parametrize("item", [ITEM, ITEM.lower()])
def test_matches_changed_quantities_case_insensitively(spark, item):
    variant = QUESTION_TEMPLATE.format("Ann", "Bob", 7, "tons", "Bob", "Ann")
    docs_df = make_documents_df(
        spark, [variant, variant.lower(), variant.upper(), variant.title()]
    )
    flagged_df = flag_contaminated(docs_df, make_benchmark_df(spark, item))
    assert (
        collect_ordered_by_id(flagged_df, "matched_tokens", "reparameterised")
        == [(21, True)] * 4
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**8])
def test_matches_items_with_few_literal_tokens(cluster_like, broadcast_bytes):
    items = [
        "the shop is shut for good and Bob has 5 dollars. How much do they have?",
        "Ann has 12 dollars and Bob has 5 dollars. How much do they have?",
        "Ann ran 12 km. Bob ran 5 km. Who ran further?",
        "Ann 3 kg, Bob 4 kg: which of the two bags would weigh the most?",
    ]
    cases = {
        "Eve has 30 euros and Tom has 7 euros. How much do they have?": (1, 14),
        "Eve has 30 euros and Eve has 30 cents. How much do they have?": None,
        "Eve has 30 euros and Tom has 7 euros. Both went home on the bus.": None,
        "Eve ran 3 miles. Tom ran 8 miles. Who ran further?": (2, 11),
        "Eve ran 3 miles. Tom ran 8 miles. Max ran home.": None,
        "Eve 7 tons, Tom 9 tons: which of the two bags would weigh the most?": (3, 15),
    }
    docs_df = make_documents_df(
        cluster_like, [f"{prose(1)} so {case} so {prose(2)}" for case in cases]
    )
    passages_df = find_passages(
        docs_df,
        make_benchmark_df(cluster_like, *items),
        broadcast_bytes=broadcast_bytes,
    )
    assert rows_of(
        passages_df, "key.doc_id", "item_id", "matched_tokens", "reparameterised"
    ) == [
        (doc_id, *match, True) for doc_id, match in enumerate(cases.values()) if match
    ]


def test_matches_item_at_end_of_long_document(spark):
    docs_df = make_documents_df(spark, [f"{prose(0, 300_000)} {SHORT_ITEM}"])
    passages_df = find_passages(docs_df, make_benchmark_df(spark, ITEM, SHORT_ITEM))
    assert rows_of(passages_df, "first_token", "matched_tokens") == [(300_000, 6)]


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contaminated(
        make_documents_df(spark, [ITEM]), make_benchmark_df(spark)
    )
    assert rows_of(flagged_df) == [(0, False, 0, 0, False, None, False)]


def test_matches_exact_copies_of_short_and_unsegmented_items(spark):
    chinese_template = "小明有{}个苹果，他吃了两个以后还剩几个？"
    items = [
        chinese_template.format(5),
        "Define photosynthetic phosphorylation.",
        "12 + 30",
        "?!",
    ]
    items.append("ไก่จิกเด็ก")
    cases = {
        items[0]: (0, False),
        f"今天的题目是{chinese_template.format(17)}请回答": (0, False),
        "小明有很多朋友，他们都喜欢吃苹果。": (None, False),
        f"{prose(1)} {items[1]} {prose(2)}": (1, True),
        "Define photosynthetic pigments.": (None, False),
        "what is 12 + 30?": (2, True),
        "what is 13 + 31?": (None, False),
        " ?! ": (3, True),
        "really?!": (None, False),
        f"วันนี้{items[4]}ตาย": (4, False),
    }
    docs_df = make_documents_df(spark, cases)
    benchmark_df = make_benchmark_df(spark, *items)
    flagged_df = flag_contaminated(docs_df, benchmark_df)
    assert collect_ordered_by_id(flagged_df, "item_id", "short_item") == list(
        cases.values()
    )
    for short_items, expected_ids in (
        (True, [2, 4, 6, 8]),
        (False, [2, 3, 4, 5, 6, 7, 8]),
    ):
        clean_df = drop_contaminated(docs_df, benchmark_df, short_items=short_items)
        assert collect_ordered_by_id(clean_df, "doc_id") == expected_ids


def test_shared_preamble_does_not_cause_join_explosion(spark):
    preamble = "read part {} and then answer question {} of section {} in no more than {} lines:"

    def count_materialised_rows(n):
        items = [
            f"{preamble.format(1, 2, 3, 4)} {prose(i, 20).lower()}" for i in range(n)
        ]
        texts = [
            f"{preamble.format(7, 7, 7, 7)} {prose(n + i, 20).lower()}"
            for i in range(n)
        ]
        with rows_made_by(decontamination, "settle") as row_counts:
            assert find_passages(
                make_documents_df(spark, texts), make_benchmark_df(spark, *items)
            ).isEmpty()
        return sum(row_counts)

    assert count_materialised_rows(600) < 2.02 * count_materialised_rows(300)


def test_contamination_flags_match_brute_force(spark):
    random = Random(0)
    slot_values = {
        "N": ["Ann", "Bob", "Eve", "Tom"],
        "9": ["3", "12", "ten"],
        "U": ["kg", "days"],
    }

    def generate_template(n_tokens):
        words = prose(random.random(), n_tokens).lower().split()
        return [
            random.choice("NN9U") if random.random() < 0.3 else word for word in words
        ]

    def render_template(tokens):
        return " ".join(
            random.choice(slot_values.get(token, [token])) for token in tokens
        )

    prefixes = [[], generate_template(9), generate_template(14)]
    templates = [
        random.choice(prefixes) + generate_template(random.randint(12, 18))
        for _ in range(8)
    ]
    items = [render_template(tokens) for tokens in templates * 2]
    texts = [
        render_template(
            [
                *generate_template(3),
                *random.choice(templates)[random.randrange(9) :],
                *generate_template(3),
            ]
        )
        for _ in range(150)
    ]
    expected = [
        brute_force.contains_template(text, items, NUMBER_WORDS, UNITS)
        for text in texts
    ]
    flagged_df = flag_contaminated(
        make_documents_df(spark, texts), make_benchmark_df(spark, *items)
    )
    assert (
        collect_ordered_by_id(flagged_df, "contaminated") == expected
        and 20 < sum(expected) < 130
    )
