"""Run one of the corpus reports from the command line, and save it as Parquet."""

import argparse

from gurney.llm import queries
from gurney.session import build_session

REPORTS = {
    report.__name__: report
    for report in (
        queries.repeated_passages,
        queries.personal_data_spans,
        queries.rule_verdicts,
        queries.token_totals,
        queries.benchmark_contamination,
        queries.url_verdicts,
        queries.near_duplicate_groups,
        queries.quality_scores,
        queries.source_mix,
        queries.language_model_scores,
        queries.embedding_neighbours,
        queries.benchmark_search,
        queries.importance_sample,
    )
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser("gurney.llm", description=__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("tables", help="folder of <table>.parquet")
    parser.add_argument("output", help="new folder for the result")
    arguments = parser.parse_args()
    REPORTS[arguments.report](build_session(), arguments.tables).write.parquet(
        arguments.output
    )
