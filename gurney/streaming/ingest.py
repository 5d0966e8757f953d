"""Streaming jobs that ingest report pages and staging rows into tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, lit, nullif, pmod, xxhash64

from gurney.functions.text import padded_code
from gurney.operators import reports, sizing, staging
from gurney.operators.joins import join_lookup, join_null_safe
from gurney.session import run_concurrently, materialize
from gurney.sources import extracts, pdf
from gurney.sources.store import UNPARTITIONED, Store, collect_partition_names
from gurney.streaming.runner import run_stream, upsert_by_week

# Number of hash partitions for the report state tables. Existing stores depend on this value.
NUM_REPORT_PARTITIONS = 64
_FACILITY_ROW_COLUMNS = (
    *reports.PAGE_KEY,
    "row_no",
    "metric",
    "date",
    "region_code",
    "installation",
    "civ",
    "value",
    "is_region_total",
    "extraction_date",
)


def decode_reports(
    files_df: DataFrame,
    store: Store,
    decode: pdf.Decoder = pdf.decode_with_pdfplumber,
    every: str | None = None,
) -> None:
    """Append incoming PDF pages to ``report_pages`` and failures to ``unreadable_reports``."""

    def process_batch(batch_df: DataFrame) -> None:
        decoded_df = materialize(pdf.decode_files(batch_df, decode))
        is_readable = col("error").isNull()
        store.append("report_pages", decoded_df.where(is_readable).drop("error"))
        store.append(
            "unreadable_reports",
            decoded_df.where(~is_readable).select("report_id", "error"),
        )

    run_stream("report_pages", files_df, store, process_batch, every=every)


def ingest_reports(pages: DataFrame, store: Store, every: str | None = None) -> None:
    """Unpivot incoming pages and append them to ``facility_rows`` once their report date is known.

    A report's first page may arrive last. Other pages are buffered in ``waiting_pages`` until then,
    because a stream-stream join without a watermark would keep every page in state indefinitely.
    For a processed page, only its key is retained in ``seen_pages``, plus the report's dates for
    page 1. Both tables are hash-partitioned by report, so a batch reads only the partitions of its
    own reports.
    """
    key_cols = list(reports.PAGE_KEY)
    date_cols = ["extraction_date", "year"]
    partition_col = pmod(xxhash64("report_id"), lit(NUM_REPORT_PARTITIONS))

    def rebalance(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("part", partition_col).hint("rebalance", "part").drop("part")
        )

    def process_batch(batch_df: DataFrame) -> None:
        new_df = materialize(reports.parse_pages(reports.deduplicate_pages(batch_df)))
        seen_df = new_df.select(*key_cols, *date_cols).limit(0)
        buffered_df = new_df.drop(*date_cols).limit(0)
        partitions = []
        if store.has("seen_pages"):
            partitions = [
                *collect_partition_names(new_df, partition_col),
                UNPARTITIONED,
            ]
            seen_df = materialize(
                store.read("seen_pages", partitions).join(new_df, "report_id", "semi")
            )
            new_df = new_df.join(seen_df, key_cols, "anti")
            buffered_df = store.read("waiting_pages", partitions)
        new_keys_df = new_df.select(*key_cols, *date_cols)

        data_pages_df = new_df.where(
            ~reports.is_first_page() & (array_size("lines") > 0)
        )
        pending_df = data_pages_df.drop(*date_cols).unionByName(buffered_df)
        first_pages_df = (
            seen_df.unionByName(new_keys_df)
            .where(reports.is_first_page())
            .drop("page_no")
        )
        joined_df = join_lookup(pending_df, first_pages_df, "report_id", "left")
        facility_rows_df = (
            reports.unpivot(joined_df.where(col("extraction_date").isNotNull()))
            .where(col("date").isNotNull())
            .withColumnRenamed("name", "installation")
        )
        unmatched_df = joined_df.where(col("year").isNull()).select(*pending_df.columns)
        run_concurrently(
            store.spark,
            partial(
                store.append,
                "facility_rows",
                facility_rows_df.select(*_FACILITY_ROW_COLUMNS),
            ),
            partial(
                store.append_parts, "seen_pages", rebalance(new_keys_df), partition_col
            ),
            partial(
                store.replace_parts,
                "waiting_pages",
                rebalance(unmatched_df),
                partition_col,
                partitions,
            ),
        )

    run_stream("facility_rows", pages, store, process_batch, every=every)


def deduplicate_staging(raw: DataFrame, store: Store, every: str | None = None) -> None:
    """Append each different facility staging row to ``raw_installation`` once.

    The table itself is the memory of what was seen; Spark's state would be a second copy of it. It
    is kept in parts by report date, which a repeat shares with its original, so a batch opens only
    the parts of its own dates.
    """
    blank_to_null = {name: nullif(name, lit("")) for name in ("civ", "value")}
    normalized_df = raw.withColumns(
        {"region_code": padded_code("region_code"), **blank_to_null}
    )

    def process_batch(batch_df: DataFrame) -> None:
        partition_col = extracts.report_date_partition()
        leading_cols = ["extraction_date", "installation"]
        sort_cols = [*leading_cols, *batch_df.drop(*leading_cols).columns]
        with sizing.tasks_sized_for(batch_df) as (n_rows,):
            is_skewed = sizing.is_crowded(batch_df, sort_cols, n_rows)
            new_df = sizing.reduced_in_ranges(
                lambda repartition: repartition(batch_df).distinct(),
                sort_cols,
                is_skewed,
            )
            if not store.has("raw_installation"):
                store.append_parts("raw_installation", new_df, partition_col)
                return
            new_df = materialize(new_df)
            existing_df = store.read(
                "raw_installation",
                [*collect_partition_names(new_df, partition_col), UNPARTITIONED],
            )
            new_df = join_null_safe(new_df, existing_df, new_df.columns, "left_anti")
            store.append_parts(
                "raw_installation",
                new_df.hint("rebalance", "extraction_date"),
                partition_col,
            )

    run_stream("raw_installation", normalized_df, store, process_batch, every=every)


def track_latest_values(
    raw_region: DataFrame, store: Store, every: str | None = None
) -> None:
    """Upsert the latest reported value per region, date and metric into ``latest_region_values``.

    Recency is determined by report date, not arrival order. Rows with invalid dates go to
    ``quarantined_region_rows``.
    """
    get_latest = partial(
        staging.newest, keys=["region", "date", "metric"], numbers=["value", "civ"]
    )

    def process_batch(batch_df: DataFrame) -> None:
        valid_df = staging.get_valid_rows(batch_df)
        run_concurrently(
            store.spark,
            partial(
                upsert_by_week, store, "latest_region_values", valid_df, get_latest
            ),
            partial(
                store.append,
                "quarantined_region_rows",
                staging.get_invalid_rows(batch_df),
            ),
        )

    run_stream("latest_region_values", raw_region, store, process_batch, every=every)
