"""Full and incremental loads from staging into the star schema.

Each job validates its output and publishes once, at the end. If a job fails or finds a constraint
violation, readers still see the previous version and the job can safely be rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, xxhash64

from gurney.functions.text import real_date
from gurney.operators import constraints, sizing, staging, star
from gurney.operators.joins import join_lookup
from gurney.plans import baseline, months, quarantine
from gurney.plans.aliases import under_surviving_names
from gurney.plans.ids import ids_in_use
from gurney.session import run_concurrently, materialize
from gurney.sources.store import Store
from gurney.sources.tables import StarSchema, read_star_from_store


def fingerprint(df: DataFrame) -> tuple[int, str]:
    """Return the row count and a content fingerprint independent of row order and file layout."""
    row_hash = xxhash64(*df.columns, *(col(name).isNull() for name in df.columns))
    n_rows, checksum = df.agg(count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()
    return n_rows, f"{n_rows}:{checksum}"


def write_star(tables: StarSchema, store: Store) -> None:
    """Publish an existing star schema: dimensions, then facts by month, metric and installation.

    Facts with no matching installation go to ``quarantined_facts``. Any other constraint violation
    fails the job.
    """
    _, installations = run_concurrently(
        store.spark,
        lambda: store.replace("dim_region", tables.regions),
        lambda: store.replace("dim_installation", tables.installations),
    )
    known_ids = installations.select("installation_id", lit(True).alias("known"))
    facts = join_lookup(tables.facts, known_ids, "installation_id", "left")
    matched_facts = facts.where("known").select(tables.facts.columns)
    partitioned_facts = months.in_ranges(matched_facts, "fact_id")
    run_concurrently(
        store.spark,
        lambda: months.write_loaded(store, partitioned_facts),
        lambda: quarantine.set_aside_facts(facts.where(col("known").isNull()), store),
    )
    constraints.require_no_violations(
        constraints.declared_violations(read_star_from_store(store))
    )
    baseline.start_afresh(store)
    store.publish()


def load_star(raw: DataFrame, store: Store, keep_repeats: bool = True) -> None:
    """Create the star schema from facility staging: the dimensions, then one fact per row.

    Rows without a valid date go to ``quarantined_staging``. If ``keep_repeats`` is false, rows are
    deduplicated by name, date and metric, keeping the value from the latest report.
    """
    has_valid_date = real_date("date").isNotNull()
    valid_rows = raw.where(has_valid_date)
    invalid_rows = raw.where(~has_valid_date).withColumn("reason", lit("no_real_date"))
    report_attributes, n_quarantined, n_staged = run_concurrently(
        store.spark,
        lambda: materialize(star.mentions(valid_rows)),
        lambda: quarantine.set_aside_staging(invalid_rows, store).count(),
        raw.count,
    )
    latest_installations = star.get_latest_installations(report_attributes)
    _, installations = run_concurrently(
        store.spark,
        lambda: store.replace("dim_region", star.get_latest_regions(report_attributes)),
        lambda: store.replace(
            "dim_installation",
            star.assign_installation_ids(latest_installations, after=0),
        ),
    )

    typed_rows = staging.filter_valid_dates(raw)
    with sizing.tasks_sized_for(raw):
        rows_to_load = typed_rows
        if not keep_repeats:
            dedup_keys = ["date", "installation", "metric"]
            has_many_duplicates = sizing.is_crowded(raw, dedup_keys, n_staged)
            rows_to_load = sizing.reduced_in_ranges(
                lambda partitioner: staging.get_latest_values(partitioner(typed_rows)),
                dedup_keys,
                has_many_duplicates,
            )
        facts = months.write_loaded(
            store, star.build_facts(rows_to_load, installations)
        )

    constraints.require_no_violations(
        constraints.declared_violations(read_star_from_store(store))
    )
    if keep_repeats:
        constraints.require_equal(
            "facts and quarantine", facts.count() + n_quarantined, n_staged
        )
    baseline.start_afresh(store)
    store.publish()


def upsert_installations(raw: DataFrame, store: Store) -> DataFrame:
    """Upsert staged installations into the dimension and return each row with its ``action``.

    Attributes already loaded from a newer report are not overwritten.
    """
    existing = store.read_in_full("dim_installation")
    report_attributes = star.mentions(under_surviving_names(raw, store)).dropna(
        subset="extraction_date"
    )
    staged, last_id = run_concurrently(
        store.spark,
        lambda: materialize(star.get_latest_installations(report_attributes)),
        lambda: ids_in_use(store).last_installation,
    )
    merged = star.merge_installations(existing, staged, after=last_id)
    merged = store.replace("dim_installation", merged, hide=star.MERGE_COLUMNS)
    constraints.require_no_violations(constraints.installation_violations(merged))
    store.publish()
    return merged


def append_facts(raw: DataFrame, store: Store) -> DataFrame:
    """Append one fact per staged row with a known name and a valid date, and return the new facts.

    Other rows go to ``quarantined_staging``. Existing facts are not rewritten. The batch's
    fingerprint is published with the data, which makes the append idempotent.
    """
    existing_facts = store.read("fact_ed_daily")
    installations = store.read("dim_installation")
    (n_staged, batch_fingerprint), last_id = run_concurrently(
        store.spark, lambda: fingerprint(raw), lambda: ids_in_use(store).last_fact
    )
    appended_batches = store.marks.get("appended_batches", [])
    if batch_fingerprint in appended_batches:
        return existing_facts.limit(0)

    raw = under_surviving_names(raw, store)
    has_valid_date = real_date("date").isNotNull()
    facts = star.build_facts(
        staging.filter_valid_dates(raw), installations, after=last_id
    )
    is_unknown = col("installation_id").isNull()
    reason = when(~has_valid_date, "no_real_date").when(
        is_unknown, "unknown_installation"
    )
    rejected_rows = (
        join_lookup(
            raw, star.installation_id_lookup(installations), "installation", "left"
        )
        .select(*raw.columns, reason.alias("reason"))
        .where(col("reason").isNotNull())
    )
    appended, n_quarantined = run_concurrently(
        store.spark,
        lambda: months.append_loaded(store, facts),
        lambda: quarantine.set_aside_staging(rejected_rows, store).count(),
    )
    constraints.require_equal(
        "appended and set aside", appended.count() + n_quarantined, n_staged
    )
    baseline.add_facts(appended, store)
    store.mark(appended_batches=[*appended_batches, batch_fingerprint])
    store.publish()
    return appended
