"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the session, the previous stage's output, and the table directory. All but the
last preserve their input columns, including extra columns of any name. Empty input produces empty
output, and texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from gurney.llm.decontamination import drop_contaminated
from gurney.llm.execution import settle
from gurney.llm.mixing import mix_corpus, prose_quality
from gurney.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from gurney.llm.personal_data import sanitise
from gurney.llm.quality_rules import filter_passing_documents
from gurney.llm.queries import MIX_BUDGET, SOURCE_WEIGHTS, read_corpus_table
from gurney.session import build_session, new_scratch_folder, scratch_scope


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Only the text is checked, so nulls in other columns and duplicate rows pass through.
    """
    return filter_passing_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each group of texts that share 80% of their five-word shingles.

    Null ids sort last. Duplicate rows are kept once, and blank texts are never grouped.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item of any length. Blank texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the terms that disclose it, and update ``n_chars`` on masked rows.

    No rows are dropped. Rows without personal data are unchanged, including their nulls.
    """
    masked = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        masked = masked.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    document = when(size("spans") > 0, masked).otherwise(col("document"))
    return sanitise(docs).select(document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, numbering copies by ``epoch``.

    Null is treated as a separate source, texts without words are dropped, and duplicate rows are
    counted individually.
    """
    return mix_corpus(docs, SOURCE_WEIGHTS, prose_quality(), MIX_BUDGET)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        output_dir = new_scratch_folder(spark)
        with scratch_scope(spark):
            docs = settle(stage(spark, docs, sf_dir), output_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
