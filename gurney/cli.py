"""Command-line interface. Each command is a function whose parameters define its CLI arguments."""

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gurney.operators.constraints import IntegrityError
from gurney.operators.questions import answer_all_questions
from gurney.plans import (
    end_to_end,
    extraction,
    handover,
    history,
    loading,
    maintenance,
    merging,
    refresh,
    replay,
    reporting,
    rollback,
    staging,
    weeks,
)
from gurney.queries.catalog import QUERIES
from gurney.session import build_session
from gurney.sources import pdf, star_csv
from gurney.sources.extracts import read_facility_staging
from gurney.sources.store import Store
from gurney.sources.tables import (
    STAR_TABLES,
    read_table_or_parquet,
    read_star,
    read_tables,
    stream_files,
)
from gurney.streaming import ingest, monitors

# Maps each streaming job name to its function, source table and required dimension tables.
STREAMS = {
    "reports": (ingest.ingest_reports, "report_pages"),
    "staging": (ingest.deduplicate_staging, "raw_installation"),
    "latest-values": (ingest.track_latest_values, "raw_region"),
    "volume": (monitors.track_region_volume, "fact_ed_daily", "dim_installation"),
    "occupancy": (
        monitors.track_weekly_occupancy,
        "fact_ed_daily",
        "dim_installation",
        "dim_region",
    ),
    "alerts": (monitors.alert_on_overload, "fact_ed_daily", "dim_installation"),
    "silence": (monitors.watch_silent_facilities, "fact_ed_daily", "dim_installation"),
}


def _print_rows(df: DataFrame) -> None:
    """Print all rows as tab-separated text, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def _print_or_publish(result_df: DataFrame, name: str, save_in: str | None) -> None:
    if save_in:
        store = Store(result_df.sparkSession, save_in)
        reporting.publish(store, name, result_df)
        _print_locations(store, name)
    else:
        _print_rows(result_df)


def _print_locations(store: Store, *tables: str) -> None:
    for table in tables:
        for location in store.locations(table):
            print(f"{table}\t{location}")


def _decode_reports(spark: SparkSession, archive: str, output: str) -> None:
    """Decode a folder of report PDFs into pages. Requires pdfplumber."""
    ingest.decode_reports(pdf.stream_archive(spark, archive), Store(spark, output))


def _publish_extracts(
    spark: SparkSession, pages: str, extracts: str, rollover: bool
) -> None:
    """Convert decoded pages to dated CSV extracts and print their current locations."""
    _print_rows(
        extraction.run(spark, pages, extracts, rollover).groupBy("status").count()
    )
    _print_locations(Store(spark, extracts), *extraction.EXTRACT_BUILDERS)


def _publish_named_extracts(
    spark: SparkSession, pages: str, extracts: str, rollover: bool
) -> None:
    """Convert decoded pages to CSV extracts with fixed file names and print their manifest."""
    _print_rows(
        handover.hand_over_reports(spark, pages, extracts, rollover).orderBy(
            "file_name"
        )
    )


def _stage_deliveries(spark: SparkSession, deliveries: str, output: str) -> None:
    """Load a table of delivered CSV files into staging."""
    staging.load_deliveries(
        read_table_or_parquet(spark, deliveries, "extract_files"), Store(spark, output)
    )


def _repair_years(spark: SparkSession, staged: str) -> None:
    """Correct staged dates that are one year too late because of the year rollover."""
    _print_rows(
        staging.repair_year_rollover(Store(spark, staged)).groupBy("source").count()
    )


def _load_star(
    spark: SparkSession, staged: str, star: str, ignore_flag_case: bool
) -> None:
    """Build the star schema from staging tables or extracts."""
    raw_df = read_facility_staging(spark, staged, ignore_flag_case=ignore_flag_case)
    loading.load_star(raw_df, Store(spark, star))


def _refresh_star(
    spark: SparkSession,
    staged: str,
    star: str,
    since: date | None,
    ignore_flag_case: bool,
) -> None:
    """Upsert staging tables or extracts into the star schema, overwriting revised values."""
    _print_rows(
        refresh.run(spark, staged, star, since, ignore_flag_case)
        .groupBy("action")
        .count()
    )


def _apply_pending_batches(spark: SparkSession, batches: str, star: str) -> None:
    """Apply pending weekly batches to the star schema, oldest first."""
    refresh.refresh_in_batches(
        read_table_or_parquet(spark, batches, "staging_batches"), Store(spark, star)
    )


def _roll_back_batch(
    spark: SparkSession, batches: str, star: str, loaded_on: date
) -> None:
    """Roll back one weekly batch, leaving the star schema as if it had never been loaded."""
    _print_rows(rollback.run(spark, star, batches, loaded_on).groupBy("action").count())


def _replay_quarantined(spark: SparkSession, corrections: str, star: str) -> None:
    """Replay quarantined rows whose dates can now be repaired into the star schema."""
    corrections_df = read_table_or_parquet(spark, corrections, "date_corrections")
    _print_rows(
        replay.replay_quarantined_rows(corrections_df, Store(spark, star))
        .groupBy("status")
        .count()
    )


def _upsert_installations(
    spark: SparkSession, staged: str, star: str, since: date | None
) -> None:
    """Upsert the installation dimension only."""
    raw_df = read_facility_staging(spark, staged, since)
    _print_rows(
        loading.upsert_installations(raw_df, Store(spark, star))
        .groupBy("action")
        .count()
    )


def _append_facts(
    spark: SparkSession,
    staged: str,
    star: str,
    since: date | None,
    ignore_flag_case: bool,
) -> None:
    """Append staged rows to the fact table without rewriting existing facts."""
    raw_df = read_facility_staging(spark, staged, since, ignore_flag_case)
    print(f"Appended {loading.append_facts(raw_df, Store(spark, star)).count()} facts.")


def _compact_facts(spark: SparkSession, star: str) -> None:
    """Drop duplicate and superseded facts."""
    maintenance.compact_facts(Store(spark, star))


def _migrate_schema(spark: SparkSession, star: str) -> None:
    """Add the total flag to the installation dimension."""
    print(f"Flagged {maintenance.migrate_total_flag(Store(spark, star))} total lines.")


def _merge_name_variants(spark: SparkSession, star: str) -> None:
    """Merge each cluster of installation name variants into a single id."""
    merging.merge_name_variants(Store(spark, star))


def _apply_merge_decisions(spark: SparkSession, decisions: str, star: str) -> None:
    """Merge the installations that staff have marked as duplicates."""
    active_decisions_df = read_table_or_parquet(
        spark, decisions, "merge_decisions"
    ).where("revoked_on IS NULL")
    facts_df = merging.merge_linked(
        active_decisions_df.select("installation_id", "other_id"), Store(spark, star)
    )
    _print_rows(facts_df.groupBy("action").count())


def _undo_revoked_merges(spark: SparkSession, decisions: str, star: str) -> None:
    """Undo the merges whose decisions were revoked."""
    decisions_df = read_table_or_parquet(spark, decisions, "merge_decisions")
    _print_rows(
        merging.split(decisions_df, Store(spark, star)).groupBy("action").count()
    )


def _restore_installations(
    spark: SparkSession, star: str, retired_ids: list[int]
) -> None:
    """Restore the original ids, names and facts of merged installations."""
    _print_rows(
        merging.unmerge_installations(retired_ids, Store(spark, star))
        .groupBy("action")
        .count()
    )


def _fetch_week(
    spark: SparkSession, star: str, first_day: date, save_in: str | None
) -> None:
    """Fetch one reporting week, pivoted to seven day columns per installation and metric."""
    _print_or_publish(weeks.lookup_week(Store(spark, star), first_day), "week", save_in)


def _run_capacity_queries(spark: SparkSession, star: str, save_in: str | None) -> None:
    """Run the standard capacity queries and print or publish the results."""
    _print_or_publish(
        answer_all_questions(read_star(spark, star)).orderBy("question", "position"),
        "answers",
        save_in,
    )


def _build_index(spark: SparkSession, star: str, output: str) -> None:
    """Index the facts for lookup by installation."""
    history.index_facts(read_star(spark, star), Store(spark, output))


def _fetch_history(
    spark: SparkSession, index: str, installation_id: int, save_in: str | None
) -> None:
    """Fetch all loaded values for one installation."""
    _print_or_publish(
        history.lookup_installation_history(Store(spark, index), installation_id),
        "history",
        save_in,
    )


def _export_star(spark: SparkSession, star: str, output: str, plain: bool) -> None:
    """Export the star schema as CSV and print the current file locations."""
    store = Store(spark, output)
    star_csv.export_star(read_star(spark, star), store, plain)
    _print_locations(store, *STAR_TABLES)


def _publish_named_csvs(
    spark: SparkSession, staged: str, any_star: str | None, target: str
) -> None:
    """Publish the extracts and optional star schema as fixed-name CSVs and print their manifest."""
    _print_rows(handover.run(spark, staged, any_star, target).orderBy("file_name"))


def _import_star(spark: SparkSession, export: str, star: str) -> None:
    """Import the three star schema tables from CSV."""
    loading.write_star(star_csv.import_star(Store(spark, export)), Store(spark, star))


def _run_exploratory_analysis(spark: SparkSession, export: str, output: str) -> None:
    """Run the exploratory analysis on a CSV export."""
    summary_df = reporting.run_exploratory_analysis(
        Store(spark, export), Store(spark, output)
    )
    _print_rows(summary_df.orderBy("section", "subject"))


def _run_ranking_pipeline(spark: SparkSession, pages: str, output: str) -> None:
    """Run the end-to-end pipeline from decoded pages to the long-stay ranking."""
    pages_df = read_table_or_parquet(spark, pages, "report_pages")
    _print_rows(end_to_end.rank_long_stays(pages_df, Store(spark, output)))


def _run_stream(
    spark: SparkSession,
    job: str,
    landing: str,
    output: str,
    dimensions: str | None,
    every: str | None,
) -> None:
    """Run a streaming job on the Parquet files in a landing folder."""
    run_job, table, *dimension_tables = STREAMS[job]
    dimension_dfs = read_tables(spark, dimensions or output, *dimension_tables)
    run_job(
        stream_files(spark, landing, table),
        *dimension_dfs,
        Store(spark, output),
        every=every,
    )


def _run_query(
    spark: SparkSession, name: str, folder: str, save_in: str | None
) -> None:
    """Run a query by name and print or publish its result."""
    _print_or_publish(QUERIES[name](spark, folder), name, save_in)


def _locate(spark: SparkSession, folder: str, table: str) -> None:
    """Print the folders that contain a table's current files."""
    print(*Store(spark, folder).locations(table), sep="\n")


def _compact_small_files(spark: SparkSession, folder: str, table: str) -> None:
    """Compact the small files that a stream has appended to a table."""
    maintenance.compact_partitions(Store(spark, folder), table)


def _list_superseded(spark: SparkSession, folder: str) -> None:
    """Print the folders that the current version no longer uses."""
    print(*Store(spark, folder).superseded_folders(), sep="\n")


COMMANDS = {
    "decode": _decode_reports,
    "extract": _publish_extracts,
    "extract-named": _publish_named_extracts,
    "stage": _stage_deliveries,
    "repair-years": _repair_years,
    "load": _load_star,
    "refresh": _refresh_star,
    "catch-up": _apply_pending_batches,
    "withdraw": _roll_back_batch,
    "replay": _replay_quarantined,
    "upsert": _upsert_installations,
    "append": _append_facts,
    "compact": _compact_facts,
    "migrate": _migrate_schema,
    "merge-names": _merge_name_variants,
    "merge": _apply_merge_decisions,
    "split": _undo_revoked_merges,
    "free": _restore_installations,
    "week": _fetch_week,
    "questions": _run_capacity_queries,
    "index": _build_index,
    "history": _fetch_history,
    "export": _export_star,
    "hand-over": _publish_named_csvs,
    "import": _import_star,
    "explore": _run_exploratory_analysis,
    "rank": _run_ranking_pipeline,
    "stream": _run_stream,
    "query": _run_query,
    "locate": _locate,
    "consolidate": _compact_small_files,
    "superseded": _list_superseded,
}
# argparse settings, keyed by the command functions' parameter names.
POSITIONAL_ARGS = {
    "archive": {"help": "folder of report PDFs"},
    "pages": {"help": "decoded pages: a store or Parquet files"},
    "deliveries": {"help": "delivered files: a store or Parquet files"},
    "extracts": {
        "nargs": "?",
        "default": extraction.DEFAULT_FOLDER,
        "help": "default: %(default)s",
    },
    "staged": {
        "help": "store of staging tables or extracts, or a folder of extract files"
    },
    "batches": {"help": "staging with a loaded_on date: a store or Parquet files"},
    "index": {"help": "store that the index command wrote"},
    "corrections": {"help": "corrected dates: a store or Parquet files"},
    "decisions": {"help": "decisions to merge installations: a store or Parquet files"},
    "installation_id": {"type": int},
    "retired_ids": {"type": int, "nargs": "+"},
    "loaded_on": {"type": date.fromisoformat, "help": "day of the batch's load"},
    "first_day": {"type": date.fromisoformat},
    "any_star": {
        "nargs": "?",
        "metavar": "star",
        "help": "store of the star; default: none",
    },
    "target": {"help": "folder to hold the CSV files"},
    "star": {"help": "store of the star"},
    "export": {"help": "exported star, or a folder of <table>.csv"},
    "landing": {"help": "folder in which Parquet files arrive"},
    "output": {"help": "store to publish in"},
    "folder": {"help": "store, or a folder of <table>.parquet"},
    "table": {"help": "name of a table"},
    "job": {"choices": STREAMS},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of %(choices)s"},
}
OPTIONS = {
    "rollover": {
        "action": "store_true",
        "help": "date December days of January reports a year back",
    },
    "since": {
        "type": date.fromisoformat,
        "help": "use only reports of this date or later",
    },
    "ignore_flag_case": {
        "action": "store_true",
        "help": "take TRUE for a total line, like True",
    },
    "plain": {
        "action": "store_true",
        "help": "do not gzip tables too long for a spreadsheet",
    },
    "dimensions": {"help": "store of the star's dimensions; default: the output"},
    "every": {"help": "keep running, at an interval such as '5 minutes'"},
    "save_in": {"help": "store to publish the result in, which suits a large one"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gurney", description="Emergency-department capacity jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        _, *parameters = inspect.signature(handler).parameters
        for parameter in parameters:
            if parameter in OPTIONS:
                subparser.add_argument(
                    "--" + parameter.replace("_", "-"), **OPTIONS[parameter]
                )
            else:
                subparser.add_argument(parameter, **POSITIONAL_ARGS[parameter])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gurney").setLevel(logging.INFO)
    try:
        COMMANDS[arguments.pop("command")](build_session(), **arguments)
    except (FileNotFoundError, IntegrityError) as error:
        sys.exit(f"gurney: {error}")
