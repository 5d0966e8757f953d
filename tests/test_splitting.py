"""Tests for splitting previously merged installations."""

from pathlib import Path

import pytest

from gurney.plans import loading, maintenance, merging
from gurney.schemas import PATIENTS
from gurney.sources.store import Store
from gurney.sources.tables import ALIASES_TABLE, DISPLACED_FACTS_TABLE
from tests.building import (
    day,
    assign_fact_ids,
    make_fact_series,
    staged,
    stopping_at_publish,
    table,
    write_tables,
)
from tests.comparing import read_committed_rows, rows_of

TABLES = ("dim_installation", "fact_ed_daily", ALIASES_TABLE, DISPLACED_FACTS_TABLE)
JUNE = "2025-06-01"
JULY = "2025-07-01"
AUGUST = "2025-08-01"
INSTALLATIONS = [
    (1, "Pavillon 1", "01", 10),
    (2, "Pavillon 2", "01", None),
    (3, "Total (01) A", "01", 30),
    (4, "Total (01) B", "01", 40),
    (5, "Pavilon 1", "01", 50),
]
FACTS = assign_fact_ids(
    make_fact_series(2, PATIENTS, [20, 21]),
    make_fact_series(2, PATIENTS, [22]),
    make_fact_series(3, PATIENTS, [30, 31]),
    make_fact_series(4, PATIENTS, [None]),
    make_fact_series(5, PATIENTS, {2: 52}),
    make_fact_series(1, PATIENTS, [10]),
    make_fact_series(9, PATIENTS, [90]),
)


@pytest.fixture
def star(spark, tmp_path) -> Store:
    tables = {
        "dim_region": [],
        "dim_installation": INSTALLATIONS,
        "fact_ed_daily": FACTS,
    }
    return Store(spark, write_tables(tmp_path, **tables))


def apply_merge_decisions(store: Store, *decisions: tuple):
    decisions_df = table(
        store.spark, "merge_decisions", assign_fact_ids(list(decisions))
    )
    merging.merge_linked(decisions_df.select("installation_id", "other_id"), store)
    return decisions_df


def test_split_breaks_merge_chain_at_revoked_link(star, tmp_path):
    decisions_df = apply_merge_decisions(
        star, (1, 2, day(9)), (3, 2, day(9)), (3, 4, None), (4, 9, None)
    )
    for name in TABLES[:2]:
        # Corrupted on purpose: the split must not read the pre-merge table files.
        Path(tmp_path, f"{name}.parquet").write_bytes(b"no longer Parquet")
    rows_after_merge = read_committed_rows(star, *TABLES)
    with stopping_at_publish():
        merging.split(decisions_df, star)
    assert read_committed_rows(star, *TABLES) == rows_after_merge

    star.reload()
    columns = ("fact_id", "installation_id", "merged_id", "original_id", "action")
    assert rows_of(merging.split(decisions_df, star), *columns) == [
        *((fact_id, 2, 1, 2, "restored") for fact_id in (1, 2, 3)),
        (5, 3, 1, 3, "moved"),
        (6, 3, 1, 4, "restored"),
        (7, 5, 5, 5, "kept"),
        (8, 1, 1, 1, "kept"),
        (9, 9, 9, 9, "kept"),
    ]
    assert rows_of(star.read("dim_installation")) == [
        *INSTALLATIONS[:3],
        INSTALLATIONS[4],
    ]
    assert rows_of(star.read(ALIASES_TABLE)) == [(4, "Total (01) B", 3, "Total (01) A")]
    assert rows_of(star.read(DISPLACED_FACTS_TABLE)) == [FACTS[3]]

    rows_after_split = read_committed_rows(star, *TABLES)
    assert rows_of(merging.split(decisions_df, star).select("action").distinct()) == [
        ("kept",)
    ]
    assert read_committed_rows(star, *TABLES) == rows_after_split


def test_cyclic_and_name_based_merges_persist_after_revoked_decision(star):
    merging.merge_name_variants(star)
    assert rows_of(star.read(ALIASES_TABLE), "installation_id", "survivor_id") == [
        (5, 1)
    ]
    decisions_df = apply_merge_decisions(
        star, (1, 2, day(9)), (2, 3, None), (3, 4, None), (4, 2, day(9))
    )
    merging.split(decisions_df, star)
    assert rows_of(star.read(ALIASES_TABLE), "installation_id", "survivor_id") == [
        (3, 2),
        (4, 2),
        (5, 1),
    ]

    merging.unmerge_installations([3, 4, 5], star)
    assert [rows_of(star.read(name)) for name in TABLES] == [
        INSTALLATIONS,
        FACTS,
        [],
        [],
    ]


@pytest.fixture
def three_months(spark, tmp_path) -> Store:
    """Store with facts for installation 1 in each month and its name variant 5 only in July."""
    facts = assign_fact_ids(
        make_fact_series(1, PATIENTS, {0: 10, 30: 11, 60: 12}),
        make_fact_series(2, PATIENTS, {0: 20, 30: 21}),
        make_fact_series(5, PATIENTS, {30: 51, 31: 52}),
    )
    tables = {
        "dim_region": [],
        "dim_installation": INSTALLATIONS,
        "fact_ed_daily": facts,
    }
    return Store(spark, write_tables(tmp_path, **tables))


def get_locations_by_partition(store: Store) -> dict[str, list[str]]:
    return {
        partition: store.locations("fact_ed_daily", [partition])
        for partition in store.parts("fact_ed_daily")
    }


def test_merge_rewrites_only_changed_partitions_and_keeps_them_compacted(three_months):
    maintenance.compact_facts(three_months)
    before = get_locations_by_partition(three_months)
    facts_df = merging.merge_name_variants(three_months)
    assert rows_of(facts_df, "fact_id", "installation_id", "merged_id", "action") == [
        (1, 1, 1, "kept"),
        (3, 1, 1, "kept"),
        (4, 2, 2, "kept"),
        (5, 2, 2, "kept"),
        (6, 1, 5, "moved"),
        (7, 1, 5, "moved"),
    ]
    after = get_locations_by_partition(three_months)
    assert after.keys() == {JUNE, JULY, AUGUST}
    assert [
        partition for partition in after if after[partition] != before[partition]
    ] == [JULY]

    merging.merge_name_variants(three_months)
    maintenance.compact_facts(three_months)
    assert get_locations_by_partition(three_months) == after


def test_duplicates_restored_by_split_remain_until_next_compaction(spark, three_months):
    revisions = [
        staged("Pavilon 1", date=str(day(31)), value="53"),
        staged("Pavillon 2", value="22"),
    ]
    loading.append_facts(table(spark, "raw_installation", revisions), three_months)
    assert merging.merge_name_variants(three_months).count() == 7
    maintenance.compact_facts(three_months)
    before = get_locations_by_partition(three_months)

    facts_df = merging.unmerge_installations([5], three_months)
    assert rows_of(facts_df.where("installation_id = 5"), "value") == [
        (51,),
        (52,),
        (53,),
    ]
    after = get_locations_by_partition(three_months)
    assert [
        partition for partition in after if after[partition] != before.get(partition)
    ] == [f"{JULY}-loaded"]
    compacted_df = maintenance.compact_facts(three_months)
    assert [value for (value,) in rows_of(compacted_df, "value")] == [
        10,
        11,
        12,
        21,
        22,
        51,
        53,
    ]
