"""Tests for URL rules and for trust/distrust scores against exact PageRank, on synthetic sites."""

import re
from random import Random
from unittest.mock import patch

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gurney.llm import url_filter
from gurney.llm.queries import URL_RULES
from gurney.llm.url_filter import ALLOW, BLOCK, Propagation, UrlRule, classify_urls
from tests.building import table, writes_recorded
from tests.comparing import plan_of, rows_of
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES

PAGES_SCHEMA = "page_id long, url string, html string"
SEED_RULES = (UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test"))


def make_linked_pages_df(spark, links: dict[str, list[str]]):
    rows = [
        (
            page_id,
            f"https://{host}/",
            "".join(f'<a href="http://{target}/x">x</a>' for target in targets),
        )
        for page_id, (host, targets) in enumerate(links.items())
    ]
    return table(spark, PAGES_SCHEMA, rows)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://WWW.Example.ORG/es/1?a=/b": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "x://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "http://other.org": ("other.org", "", None, ALLOW),
        "http://com/de/\nx": ("com", "/de/\nx", "com/de/", BLOCK),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
        "http://É.net?u=http://b.org/": ("É.net", "", None, ALLOW),
        "http://m.casino-win.net/": ("m.casino-win.net", "/", None, BLOCK),
        "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", ALLOW),
        "http://roads.net/": ("roads.net", "/", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = table(
        spark, PAGES_SCHEMA, [(page_id, url, None) for page_id, url in enumerate(cases)]
    )
    actual = rows_of(
        classify_urls(pages_df, URL_RULES), "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_blocking_propagates_to_linking_hosts_but_not_link_targets(spark):
    links = {
        "good.test": ["vouched.test"],
        "bad.test": ["victim.test"],
        "farm.test": ["BAD.test", "bad.test", "farm.test"],
        "feeder.test": ["farm.test"],
        "vouched.test": ["bad.test"],
        "victim.test": [],
        "casino.test": [],
    }
    classified_df = classify_urls(make_linked_pages_df(spark, links), SEED_RULES)
    blocked_hosts = rows_of(classified_df.where(col("verdict") == BLOCK), "host")
    assert blocked_hosts == [
        ("bad.test",),
        ("casino.test",),
        ("farm.test",),
        ("feeder.test",),
    ]
    reasons = [reason for _, reason in rows_of(classified_df, "page_id", "decided_by")]
    assert reasons == [*["rule"] * 2, *["propagation"] * 2, *["default"] * 2, "seed"]


def test_scores_solve_the_pagerank_equations(spark):
    rng = Random(0)
    hosts = ["good.test", "bad.test", *(f"h{i}.test" for i in range(28))]
    links = {host: [*rng.sample(hosts, 3), hosts[2]] for host in hosts[:25]}
    links |= dict.fromkeys(hosts[25:], [])
    classified_df = classify_urls(make_linked_pages_df(spark, links), SEED_RULES)
    actual = np.array(
        [row[1:] for row in rows_of(classified_df, "page_id", "trust", "distrust")]
    )

    adjacency = np.array(
        [[dst in links[src] and src != dst for dst in hosts] for src in hosts], float
    )
    for seed, graph in enumerate((adjacency, adjacency.T)):
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(30) - 0.85 * transition_matrix.T, np.eye(30)[seed]
        )
        np.testing.assert_allclose(actual[:, seed], expected, atol=2e-4)


def test_iterations_do_not_shuffle_edges_or_grow_with_seed_count(cluster_like):
    hosts = [f"h{i}.good.test" for i in range(3_000)]
    links = {hosts[0]: hosts} | dict.fromkeys(hosts[1:], hosts[:1])
    propagation = Propagation(damping=0.3)
    with patch.object(url_filter, "EDGES_AT_ONCE", 100), writes_recorded(
        plan_of
    ) as plans:
        classified_df = classify_urls(
            make_linked_pages_df(cluster_like, links),
            SEED_RULES,
            propagation=propagation,
        )
    iteration_plans = [plan for plan in plans if "Bucketed: true" in plan]
    assert len(iteration_plans) == propagation.max_steps == 6
    assert {
        len(re.findall(r"Exchange hashpartitioning\(\S+ piece", plan))
        for plan in iteration_plans
    } == {1}
    np.testing.assert_allclose(
        classified_df.agg(F.sum("trust")).first()[0], 3_000 / 0.7, rtol=1e-3
    )
    assert not cluster_like.catalog.listTables()


def test_scores_propagate_through_thousands_of_neighbours(spark):
    doorways, members = (
        [f"{prefix}{i}.test" for i in range(3000)] for prefix in ("door", "member")
    )
    links = {
        "hub.test": doorways,
        "club.test": [],
        "good.test": members,
        "bad.test": [],
    }
    links |= dict.fromkeys(doorways, ["bad.test"]) | dict.fromkeys(
        members, ["club.test"]
    )
    classified_df = classify_urls(make_linked_pages_df(spark, links), SEED_RULES).where(
        "page_id < 2"
    )
    hub_row, club_row = rows_of(
        classified_df, "page_id", "verdict", "trust", "distrust"
    )
    np.testing.assert_allclose(
        [hub_row[2:], club_row[2:]], [(0, 0.85**2), (0.85**2, 0)], atol=1e-3
    )
    assert (hub_row[1], club_row[1]) == (BLOCK, ALLOW)


def test_classifies_every_edge_case_page(spark):
    long_html = "<a " * 100_000 + "<A class=x HREF='//bad.test'>"
    rows = [(None, None, long_html), (1, "", ""), *[(2, "http://bad.test/", None)] * 2]
    rows.append((3, "http://long.test/" + "x" * 100_000, long_html))
    pages_df = table(spark, PAGES_SCHEMA, rows).withColumns(
        {name: lit(0) for name in CONFLICTING_COLUMN_NAMES}
    )
    actual = rows_of(classify_urls(pages_df, SEED_RULES), "page_id", "verdict")
    assert actual == [(None, ALLOW), (1, ALLOW), (2, BLOCK), (2, BLOCK), (3, BLOCK)]
    assert classify_urls(pages_df.limit(0), []).isEmpty()
