"""Tests for URL rules (hand-computed cases) and host reputation (dense power iteration). All hosts are fictitious."""

import random

import numpy as np
import pytest

from tests.compare import collect_tuples
from tests.llm.corpus import documents, with_conflicting_columns
from tickstrata.llm import plans
from tickstrata.llm.link_graph import host_reputation
from tickstrata.llm.url_filter import extract_hyperlink_edges, classify_urls

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "action string, host string, path string"
EDGES_SCHEMA = "source string, target string"


def page_rank(
    edges: set[tuple[int, int]], seeds: list[int], num_nodes: int, steps: int
) -> np.ndarray:
    adjacency = np.zeros((num_nodes, num_nodes))
    restart = np.zeros(num_nodes)
    for source, target in edges:
        adjacency[target, source] = source != target
    restart[seeds] = 0.15
    scores = restart
    for _ in range(steps):
        scores = restart + 0.85 * adjacency / adjacency.sum(axis=0).clip(1) @ scores
    return scores


def test_trust_propagates_forward_and_distrust_backward(spark):
    rng = random.Random(1)
    edges = [
        (rng.randrange(40), rng.choice([0, rng.randrange(40), rng.randrange(40)]))
        for _ in range(150)
    ]
    rows = [(str(source), str(target)) for source, target in edges] + [
        (None, "1"),
        ("1", None),
    ]
    seeds = [
        ("1", True),
        ("1", True),
        ("2", True),
        ("0", False),
        (None, True),
        ("5", None),
    ]
    links = with_conflicting_columns(
        documents(spark, rows, EDGES_SCHEMA), "host", "share"
    )
    reputation = host_reputation(
        links, documents(spark, seeds, "host string, is_trusted boolean"), steps=6
    )
    scores = np.zeros((40, 2))
    for host, *host_scores in collect_tuples(reputation):
        scores[int(host)] = host_scores
    assert scores[:, 0] == pytest.approx(page_rank(set(edges), [1, 2], 40, 6))
    assert scores[:, 1] == pytest.approx(
        page_rank({edge[::-1] for edge in edges}, [0], 40, 6)
    )


def test_extracts_edges_only_from_anchors_with_a_host(spark):
    html = """<A class=x HREF='HTTPS://B.org/1'> <a href=//c.org?q> <a href="/own"> <img src="http://d.org/">"""
    pages = documents(
        spark,
        [(1, "http://a.org/", html), (2, "http://a.org/", None), (3, None, html)],
        PAGES_SCHEMA,
    )
    assert collect_tuples(extract_hyperlink_edges(pages)) == [
        ("a.org", "b.org"),
        ("a.org", "c.org"),
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://shop.com/x": ("shop.com", "/x", "com/", "allow"),
        "http://shop.com?/x": ("shop.com", "", None, "allow"),
        "https://A.Example.COM/en/1?x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net/es/?u=http://a.com/": ("net", "/es/", "net/es/", "block"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "http://casino.com/": ("casino.com", "/", "com/", "allow"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "block"),
        f"http://{'a.' * 5000}net/fr/": (
            f"{'a.' * 5000}net",
            "/fr/",
            "net/fr/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    edge_case_rules = [
        ("allow", "tie.org", "/"),
        ("block", "TIE.org", "/"),
        ("block", None, "/"),
        ("other", "shop.com", "/"),
    ]
    rules = documents(spark, [*plans.URL_RULES * 2, *edge_case_rules], RULES_SCHEMA)
    pages = documents(
        spark, [(n or None, url, None) for n, url in enumerate(cases)] * 2, PAGES_SCHEMA
    )
    classified = classify_urls(
        with_conflicting_columns(pages, "host", "rules", "verdict"), rules, steps=1
    ).orderBy("page_id")
    assert collect_tuples(classified, "host", "path", "rule", "verdict") == [
        case for case in cases.values() for _ in range(2)
    ]
    assert classify_urls(pages.limit(0), rules.limit(0), steps=1).isEmpty()


def test_unmatched_hosts_are_classified_by_outbound_links(spark):
    def make_page(host: str, *targets: str) -> tuple:
        return (
            0,
            f"http://{host}/",
            "".join(f'<a href="http://{target}/">' for target in targets),
        )

    pages = [
        make_page("good.com", "vouched.org"),
        make_page("vouched.org", "bad.net"),
        make_page("bad.net", "victim.org"),
    ]
    pages += [
        make_page("victim.org"),
        make_page("shill.org", "top-casino.org"),
        make_page("top-casino.org"),
        make_page("alphabets.org"),
    ]
    rules = documents(
        spark, [("allow", "com", "/"), ("block", "bad.net", "/")], RULES_SCHEMA
    )
    blocked = classify_urls(
        documents(spark, pages, PAGES_SCHEMA), rules, steps=3
    ).filter("verdict = 'block'")
    assert sorted(collect_tuples(blocked, "host")) == [
        ("bad.net",),
        ("shill.org",),
        ("top-casino.org",),
    ]
