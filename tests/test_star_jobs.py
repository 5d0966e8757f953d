"""Tests for star schema load and maintenance jobs: integrity checks, reruns and restarts."""

from unittest.mock import patch

import pytest

from gurney.operators import constraints, star
from gurney.plans import history, loading, maintenance, reporting
from gurney.schemas import OCCUPANCY, PATIENTS
from gurney.sources.store import Store
from gurney.sources.tables import STAR_TABLES, StarSchema, read_star
from tests.building import (
    day,
    assign_fact_ids,
    make_fact_series,
    staged,
    stopping_at_publish,
    table,
    write_tables,
)
from tests.comparing import rows_of


@pytest.fixture
def star_dir(tmp_path):
    """Star schema with two installations, a revised fact and an orphan fact (installation 9)."""
    return write_tables(
        tmp_path / "star",
        dim_region=[("01", "Rive-Est")],
        dim_installation=[(3, "A", "01", 10), (5, "Total (01)", "01", None)],
        fact_ed_daily=assign_fact_ids(
            make_fact_series(3, PATIENTS, [1, 2]),
            make_fact_series(3, PATIENTS, [7]),
            make_fact_series(9, OCCUPANCY, [140]),
        ),
    )


@pytest.fixture
def week(spark):
    rows = [
        staged("A", date=str(day(1)), value="20", civ="12"),
        staged("A", date=str(day(1)), value="99", extraction_date=str(day(2))),
        staged(
            "Total (02)", region_code="2", region_name="Vallée", is_region_total="True"
        ),
        staged("B", value="N/D", region_name=None),
        staged("C", date="2025-06-31"),
    ]
    return table(spark, "raw_installation", rows)


def read_committed_star_rows(store: Store) -> list[list[tuple]]:
    return [rows_of(df) for df in read_star(store.spark, store.folder)]


def test_restarted_load_produces_complete_star_schema(week, store):
    with stopping_at_publish():
        loading.load_star(week, store)
    store.reload()
    assert not any(map(store.has, STAR_TABLES))

    loading.load_star(week, store)
    regions, installations, facts = read_committed_star_rows(store)
    assert regions == [("01", ""), ("02", "Vallée")]
    assert installations == [
        (1, "A", "01", 12),
        (2, "B", "01", 10),
        (3, "Total (02)", "02", 10),
    ]
    assert len(facts) == 4
    assert rows_of(store.read("quarantined_staging"), "installation", "reason") == [
        ("C", "no_real_date")
    ]


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.union(df), "primary_key"),
        (lambda df: df.replace(1, 99, "installation_id"), "foreign_key"),
        (lambda df: df.limit(1), "found 2 rows, expected 5"),
    ],
)
def test_load_publishes_nothing_when_integrity_check_fails(
    spark, week, store, damage, complaint
):
    original_build_facts = star.build_facts
    with patch.object(
        star, "build_facts", lambda *tables: damage(original_build_facts(*tables))
    ):
        with pytest.raises(constraints.IntegrityError, match=complaint):
            loading.load_star(week, store)
    assert Store(spark, store.folder).version == 0


def test_write_star_rejects_duplicate_keys_and_quarantines_orphans(
    spark, star_dir, store
):
    tables = read_star(spark, star_dir)
    with pytest.raises(constraints.IntegrityError, match="fact_ed_daily primary_key"):
        loading.write_star(
            tables._replace(facts=tables.facts.union(tables.facts)), store
        )
    store.reload()
    assert store.version == 0

    for _ in range(2):
        loading.write_star(tables, store)
    assert rows_of(store.read("fact_ed_daily"), "fact_id") == [(1,), (2,), (3,)]
    assert rows_of(store.read("quarantined_facts"), "fact_id") == [(4,)]


def test_history_lookup_reads_only_matching_partition(spark, star_dir, store):
    history.index_facts(read_star(spark, star_dir), store)
    columns = ("fact_id", "installation_name", "region_name", "version", "is_current")
    history_df = history.lookup_installation_history(store, 3)
    assert rows_of(history_df, *columns) == [
        (1, "A", "Rive-Est", 1, False),
        (2, "A", "Rive-Est", 1, True),
        (3, "A", "Rive-Est", 2, True),
    ]
    assert (
        len(set(history_df.inputFiles()) & set(store.read(history.FACTS).inputFiles()))
        == 1
    )
    assert rows_of(history.lookup_installation_history(store, 9), *columns) == [
        (4, None, None, 1, True)
    ]
    assert (
        history.lookup_installation_history(store, 4).isEmpty()
        and len(store.parts(history.FACTS)) == 2
    )


def test_upsert_preserves_surrogate_keys_and_total_flag(spark, star_dir, week):
    store = Store(spark, star_dir)
    assert maintenance.migrate_total_flag(store) == 1
    columns = ("installation_id", "installation_name", "is_region_total", "action")
    expected = [
        (3, "A", 0, "updated"),
        (5, "Total (01)", 1, "unchanged"),
        (10, "B", 0, "inserted"),
        (11, "C", 0, "inserted"),
        (12, "Total (02)", 1, "inserted"),
    ]
    assert rows_of(loading.upsert_installations(week, store), *columns) == expected
    rerun_rows = rows_of(loading.upsert_installations(week, store), *columns)
    assert rerun_rows == [(*row[:3], "unchanged") for row in expected]


def test_batch_is_appended_exactly_once_across_restarts(spark, star_dir, week):
    initial_facts = read_committed_star_rows(Store(spark, star_dir))[2]
    for after_publish in (False, True):
        with stopping_at_publish(after=after_publish):
            loading.append_facts(week, Store(spark, star_dir))
    store = Store(spark, star_dir)
    assert loading.append_facts(week.repartition(2), store).isEmpty()

    facts = read_committed_star_rows(store)[2]
    assert facts[:4] == initial_facts and sorted(fact[4] for fact in facts[4:]) == [
        20.0,
        99.0,
    ]
    reasons = rows_of(store.read("quarantined_staging"), "reason")
    assert reasons == [
        ("no_real_date",),
        ("unknown_installation",),
        ("unknown_installation",),
    ]


def test_migration_preserves_manually_set_total_flag(spark, store):
    rows = [("Cumul régional", 1), ("TOTAL", 0), ("Sous-total", 0)]
    store.replace(
        "dim_installation",
        table(spark, "installation_name string, is_region_total int", rows),
    )
    assert (
        maintenance.migrate_total_flag(store)
        == maintenance.migrate_total_flag(store)
        == 2
    )


def test_compaction_is_atomic_and_idempotent(spark, star_dir):
    with stopping_at_publish():
        maintenance.compact_facts(Store(spark, star_dir))
    store = Store(spark, star_dir)
    initial_facts = read_committed_star_rows(store)[2]
    assert len(initial_facts) == 4
    assert rows_of(maintenance.compact_facts(store), "n_versions") == [(1,), (1,), (2,)]
    assert rows_of(maintenance.compact_facts(store), "n_versions") == [(1,)] * 3
    assert read_committed_star_rows(store)[2] == initial_facts[1:]


def test_constraint_audit_counts_every_violation_type(spark):
    installations = [
        (-1, "A", "01", 1),
        (-1, "A", "09", 1),
        (63, None, None, 1),
        (None, None, "01", 1),
    ]
    facts = [
        (1, -1, day(0), PATIENTS, 1, 0),
        (1, -1, day(0), PATIENTS, 1, 0),
        (65, 8, None, PATIENTS, 1, 0),
        (2**62, 8, None, PATIENTS, 1, 0),
        (None, None, day(0), None, 1, 0),
    ]
    invalid_star = StarSchema(
        table(spark, "dim_region", [("01", "A"), ("01", None), (None, "B")]),
        table(spark, "dim_installation", installations),
        table(spark, "fact_ed_daily", facts),
    )
    assert rows_of(constraints.audit_constraints(invalid_star)) == [
        ("dim_installation", "foreign_key", 1),
        ("dim_installation", "not_null_installation_name", 2),
        ("dim_installation", "primary_key", 2),
        ("dim_installation", "unique_name", 1),
        ("dim_region", "not_null_region_name", 1),
        ("dim_region", "primary_key", 2),
        ("fact_ed_daily", "foreign_key", 2),
        ("fact_ed_daily", "not_null_date", 2),
        ("fact_ed_daily", "not_null_installation_id", 1),
        ("fact_ed_daily", "not_null_metric", 1),
        ("fact_ed_daily", "primary_key", 2),
        ("fact_ed_daily", "unique_grain", 1),
    ]


def test_republishing_overwrites_dashboard(spark, star_dir, store):
    for _ in range(2):
        reporting.publish_dashboard(read_star(spark, star_dir), store)
    dashboard_df = Store(spark, store.folder).read("facility_days")
    assert rows_of(
        dashboard_df, "installation_id", "region_name", PATIENTS, "overloaded"
    ) == [
        (3, "Rive-Est", 2.0, None),
        (3, "Rive-Est", 7.0, None),
        (9, None, None, True),
    ]
