"""Test name matching and clustering against all-pairs comparison. Misspellings are synthetic."""

import unicodedata
from collections import defaultdict
from itertools import combinations
from os.path import commonprefix
from random import Random

import pytest

from gurney.operators.components import connected_components
from gurney.operators.edit_distance import edit_distance_join
from gurney.plans.merging import merge_name_variants
from gurney.queries import quality, star
from tests.building import (
    staged,
    table,
    writes_recorded,
)
from tests.comparing import connect_duckdb, rows_of


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name).lower()
    return "".join(char for char in decomposed if char.isalpha() or char.isdecimal())


def is_spelling_variant(a: str, b: str) -> bool:
    prefix_len = len(commonprefix([a, b]))
    changed_chars = [
        name[prefix_len : prefix_len + 1]
        for name in (a, b)
        if len(name) == max(len(a), len(b))
    ]
    is_total = a.startswith("total") or b.startswith("total")
    return a == b or (
        edit_distance(a, b) == 1 and "".join(changed_chars).isalpha() and not is_total
    )


def pad_region_code(code: str) -> str:
    return f"0{code}" if len(code) == 1 and code.isdigit() else code


def read_known_and_staged_installations(data_dir):
    conn = connect_duckdb(data_dir)
    known = conn.sql("SELECT * EXCLUDE (stretchers) FROM dim_installation").fetchall()
    staged = conn.sql(
        "SELECT installation, region_code FROM raw_installation"
    ).fetchall()
    return known, {(name, pad_region_code(code)) for name, code in staged}


@pytest.mark.parametrize(
    ("max_edits", "max_bucket_pairs"), [(1, 4096), (2, 4096), (1, 3), (2, 20)]
)
def test_edit_distance_join_finds_all_matches_regardless_of_bucket_size(
    spark, max_edits, max_bucket_pairs
):
    rng = Random(max_edits)

    def generate_texts():
        suffixes = (
            "".join(rng.choices("abé𝒜", k=rng.randrange(6))) for _ in range(150)
        )
        return {
            (rng.choice("xxy"), rng.choice(("", "centre")) + suffix)
            for suffix in suffixes
        }

    probes = generate_texts()
    entries = generate_texts()
    expected = [
        (probe_block, probe, entry, edit_distance(probe, entry))
        for probe_block, probe in probes
        for entry_block, entry in entries
        if probe_block == entry_block and edit_distance(probe, entry) <= max_edits
    ]
    input_dfs = (
        table(spark, "block string, text string", rows) for rows in (probes, entries)
    )
    assert rows_of(
        edit_distance_join(*input_dfs, max_edits, max_bucket_pairs)
    ) == sorted(expected)


def test_rows_written_do_not_grow_with_common_prefix_length(spark):
    def count_rows_written(prefix):
        probes_df, entries_df = (
            table(
                spark,
                "block string, text string",
                [("x", f"{prefix}{n:03}") for n in numbers],
            )
            for numbers in (range(0, 1000, 10), range(1000))
        )
        with writes_recorded(lambda df: df.count()) as row_counts:
            edit_distance_join(probes_df, entries_df, 2)
        return sum(row_counts)

    prefix = "".join(Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=240))
    assert count_rows_written(prefix) == count_rows_written(prefix[:15]) < 100_000


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = Random(0).sample(range(200), 200)
    star_edges = [(5000, leaf) for leaf in range(1000, 1300)]
    edges_df = table(
        spark, "a int, b int", [*zip(chain, chain[1:]), *star_edges, (7000, 7000)]
    )
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1001, 1300), 5000], 1000
    )
    assert rows_of(connected_components(edges_df)) == sorted(expected.items())


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_unknown_names_map_to_closest_match(request, spark, data):
    data_dir = request.getfixturevalue(data)
    known, staged = read_known_and_staged_installations(data_dir)
    expected = []
    for name, code in sorted(staged):
        if all(name != known_name for _, known_name, _ in known):
            candidates = [
                (edit_distance(normalize_name(name), normalize_name(n)), i, n)
                for i, n, region in known
                if region == code
            ]
            distance, *match = min(
                (candidate for candidate in candidates if candidate[0] <= 2),
                default=[None] * 3,
            )
            expected.append((name, code, *match, distance))
    assert rows_of(quality.name_variant_matches(spark, data_dir)) == expected


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_clusters_are_connected_components_of_names_within_one_edit(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    known, staged = read_known_and_staged_installations(data_dir)
    names_by_region = defaultdict(set)
    for name, code in staged | {
        (name, pad_region_code(code)) for _, name, code in known if code is not None
    }:
        names_by_region[code].add(name)
    expected = []
    for code, names in names_by_region.items():
        clusters = {name: {name} for name in names}
        for a, b in combinations(names, 2):
            if edit_distance(normalize_name(a), normalize_name(b)) <= 1:
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
        expected += [
            (code, name, min(cluster), len(cluster))
            for name, cluster in clusters.items()
        ]
    assert rows_of(quality.name_variant_clusters(spark, data_dir)) == sorted(expected)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_name_merge_keeps_latest_fact_per_cluster(request, spark, data):
    data_dir = request.getfixturevalue(data)
    known, _ = read_known_and_staged_installations(data_dir)
    names_by_id = {installation_id: name for installation_id, name, _ in known}
    clusters = {installation_id: {installation_id} for installation_id in names_by_id}
    for (id_a, name_a, region_a), (id_b, name_b, region_b) in combinations(known, 2):
        if (
            region_a is not None
            and region_a == region_b
            and is_spelling_variant(normalize_name(name_a), normalize_name(name_b))
        ):
            merged = clusters[id_a] | clusters[id_b]
            clusters.update(dict.fromkeys(merged, merged))
    expected = {}
    for fact_id, original_id, *fact in (
        connect_duckdb(data_dir).sql("FROM fact_ed_daily ORDER BY 1").fetchall()
    ):
        cluster = clusters.get(original_id, {original_id})
        dedup_key = (min(cluster), *fact[:2]) if len(cluster) > 1 else fact_id
        expected[dedup_key] = (
            fact_id,
            min(cluster),
            names_by_id.get(min(cluster)),
            original_id,
            *fact,
        )
    assert rows_of(star.name_merge(spark, data_dir)) == sorted(expected.values())
    assert any(len(cluster) > 1 for cluster in clusters.values())
