"""Test the operators that mitigate data skew against simple reference implementations."""

from itertools import groupby
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, least, lit, spark_partition_id, when

from gurney.operators import ordering, quantiles, trimming
from gurney.operators.joins import join_lookup
from gurney.plans.maintenance import compact_facts
from gurney.queries import questions
from gurney.sources.tables import create_working_copy
from tests.building import table
from tests.comparing import assert_same_rows, rows_of


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_spreads_skewed_key_across_partitions(cluster_like, how):
    session = cluster_like.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    join_key = when(col("id") % 3 == 0, 55).when(col("id") % 100 > 0, col("id") % 1000)
    skewed_df = session.range(60_000).withColumn("key", join_key)
    lookup_df = session.range(900).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )

    joined_df = join_lookup(skewed_df, lookup_df, "key", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_small_lookup_is_broadcast_without_shuffle(spark, capsys):
    plan = get_query_plan(
        join_lookup(spark.range(10**9), spark.range(10), "id"), capsys
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_row_numbers_and_running_totals_span_partitions(cluster_like):
    df = cluster_like.range(1000).withColumn("weight", least(col("id") % 9, lit(5)))
    order_by = [desc("weight"), "id"]
    expected = sorted(df.collect(), key=lambda row: (-row.weight, row.id))

    numbered_df = ordering.number_rows(df, order_by, "number", after=2**60)
    assert rows_of(numbered_df, "number", "id") == [
        (2**60 + position, row.id) for position, row in enumerate(expected, start=1)
    ]
    totals_df = ordering.with_running_totals(
        df, order_by, {"at": lit(1), "total": col("weight")}
    )
    expected_totals = np.cumsum([row.weight for row in expected])
    assert rows_of(totals_df, "at", "total") == list(
        enumerate(expected_totals, start=1)
    )


def test_repeat_rows_spreads_copies_across_partitions(spark):
    df = table(spark, "name string, n bigint", [("none", 0), ("one", 1), ("many", 95)])
    repeated_df = ordering.repeat_rows(df, "n", chunk=10)
    assert rows_of(repeated_df, "name", "copy") == [
        ("many", n) for n in range(1, 96)
    ] + [("one", 1)]
    assert repeated_df.select(spark_partition_id()).distinct().count() > 2


def make_heavy_tailed_groups(spark):
    rng = np.random.default_rng(1)
    group_sizes = {None: 400, "wide": 1500, "pair": 2, "lone": 1}
    values_by_group = {
        name: (rng.standard_cauchy(n) * 1e5).round(-3)
        for name, n in group_sizes.items()
    }
    rows = [
        (name, value) for name, values in values_by_group.items() for value in values
    ]
    return values_by_group, quantiles.value_counts(
        table(spark, "name string, value double", rows), ["name"]
    )


def test_quartiles_are_exact_across_bands(spark):
    values_by_group, counts_df = make_heavy_tailed_groups(spark)
    summary = quantiles.summarize(counts_df, ["name"]).collect()
    assert {row.name: [row.q1, row.median, row.q3] for row in summary} == {
        name: np.quantile(values, [0.25, 0.5, 0.75]).tolist()
        for name, values in values_by_group.items()
    }


@pytest.mark.parametrize("max_values_in_task", [10**6, 400])
def test_single_task_and_distributed_outlier_trimming_match_reference(
    spark, max_values_in_task
):
    values_by_group, counts_df = make_heavy_tailed_groups(spark)
    trimmed = trimming.trim_outliers(counts_df, ["name"], max_values_in_task).collect()
    assert len(trimmed) == len(values_by_group)
    for name, *actual in trimmed:
        remaining, n_passes = values_by_group[name], 0
        while True:
            q1, q3 = np.quantile(remaining, [0.25, 0.75])
            inliers = remaining[
                (remaining >= q1 - 1.5 * (q3 - q1))
                & (remaining <= q3 + 1.5 * (q3 - q1))
            ]
            if len(inliers) == len(remaining):
                break
            remaining, n_passes = inliers, n_passes + 1
        n_removed = len(values_by_group[name]) - len(remaining)
        assert actual == pytest.approx(
            [
                n_passes,
                n_removed,
                len(remaining),
                min(remaining),
                remaining.mean(),
                max(remaining),
            ]
        )


def test_compaction_clusters_facts_by_metric_for_data_skipping(spark, sample_dir):
    store = create_working_copy(spark, sample_dir, "fact_ed_daily")
    compact_facts(store)
    for file_uri in store.read("fact_ed_daily").inputFiles():
        metrics = (
            pq.ParquetFile(urlparse(file_uri).path)
            .read(["metric"])["metric"]
            .to_pylist()
        )
        assert len(list(groupby(metrics))) == len(set(metrics))


def test_top_long_stay_pushes_down_filters_and_avoids_global_sort(
    spark, sample_dir, capsys
):
    plan = get_query_plan(questions.top_long_stay(spark, sample_dir), capsys)
    assert (
        "EqualTo(metric,patients_24h_plus)" in plan
        and "EqualTo(is_region_total,0)" in plan
    )
    assert "fact_id" not in plan and "stretchers" not in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
