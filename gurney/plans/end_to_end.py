"""Checkpointed end-to-end pipeline from decoded reports to the long-stay ranking."""

from pyspark.sql import DataFrame

from gurney.operators.questions import top_long_stay
from gurney.plans.extraction import publish_extracts
from gurney.plans.loading import fingerprint, load_star
from gurney.plans.maintenance import migrate_total_flag
from gurney.session import materialize
from gurney.sources.store import Store


def rank_long_stays(pages: DataFrame, store: Store, k: int = 10) -> DataFrame:
    """Extract dated reports, load and migrate the star schema, and rank facilities by long stays.

    Each stage publishes a completion marker along with its tables. A rerun on the same pages skips
    completed stages; different pages restart from the extraction stage.
    """
    stages = {
        "extract": lambda: publish_extracts(pages, store, accept=["ok"]),
        # The load reads staging several times, so materialize it to parse the CSV only once.
        "load": lambda: load_star(
            materialize(store.read("raw_installation")), store, keep_repeats=False
        ),
        "migrate": lambda: migrate_total_flag(store),
    }
    _, pages_fingerprint = fingerprint(pages)
    finished_stages = (
        store.marks["finished_stages"]
        if store.marks.get("pages") == pages_fingerprint
        else []
    )
    for name, run_stage in stages.items():
        if name not in finished_stages:
            finished_stages = [*finished_stages, name]
            store.mark(pages=pages_fingerprint, finished_stages=finished_stages)
            run_stage()
    return top_long_stay(store.read("fact_ed_daily"), store.read("dim_installation"), k)
