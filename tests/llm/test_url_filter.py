"""URL filter tests. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from tarnwell.errors import InvalidSetting
from tarnwell.llm.queries import URL_RULES
from tarnwell.llm.url_filter import (
    PropagationConfig,
    host_edges,
    classify_urls,
    propagate_trust,
)
from tests.llm.corpora import collect_by_id

PAGES = "page_id long, url string, html string"
RULES = "verdict string, host string, path string"
LINKS_ONLY = PropagationConfig(passes=3, tie_subdomains=False)


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/x">x</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(frame):
    cases = {
        "https://A.Example.COM/en/1?q=/x#y": (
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
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "ftp://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
        "http://É.com?x=/en/": ("É.com", "", None, "allow"),
        "http://x.net:80/es/\n1": ("x.net:80", "/es/\n1", None, "allow"),
        "http://"
        + "a." * 50_000
        + "net/es/": ("a." * 50_000 + "net", "/es/", "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = frame([(page_id, url, None) for page_id, url in enumerate(cases)], PAGES)
    rules_df = frame(
        [*URL_RULES, URL_RULES[0], ("block", None, "/"), ("allow", "net", "/fr/")],
        RULES,
    )
    classified_df = classify_urls(
        pages_df.selectExpr("*", "1 host", "2 rule"), rules_df, (), LINKS_ONLY
    )
    assert [row[1:5] for row in sorted(classified_df.collect())] == list(cases.values())


def test_host_edges_include_only_anchors_to_other_hosts(frame):
    html = """<A class=x HREF = 'HTTP://B.org?q'>; <a href=//c.org>; <a href="/own">;
        <a href="http://a.org/">; <img src="http://d.org/">; <link href="http://e.org/">;
        <a data-href="http://f.org/">; http://g.org/"""
    edges_df = host_edges(
        frame(
            [(1, "http://a.org/", html), (2, None, html), (3, "http://h.org/", None)],
            PAGES,
        )
    )
    assert sorted(edges_df.collect()) == [("a.org", "b.org"), ("a.org", "c.org")]


def test_scores_match_power_iteration(frame, either_route):
    rng, size = random.Random(7), 70
    edges = {(rng.randrange(size), rng.randrange(size)) for _ in range(90)} | {
        (i, 0) for i in range(1, 60)
    }
    seeds = np.array([[i % 9 == 1, i % 11 == 0] for i in range(size)], float)
    adjacency = np.zeros((size, size))
    expected = 0.15 * seeds
    adjacency[tuple(zip(*edges))] = 1
    for _ in range(3):
        for column, matrix in enumerate((adjacency, adjacency.T)):
            transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
            expected[:, column] = (
                0.15 * seeds[:, column] + 0.85 * expected[:, column] @ transition
            )
    seeds_df = frame(
        [(i, *weights) for i, weights in enumerate(seeds)],
        "host long, trust double, distrust double",
    )
    scores = collect_by_id(
        propagate_trust(
            frame([*edges, *edges], "source long, target long"), seeds_df, LINKS_ONLY
        )
    )
    assert np.allclose([scores.get(i, (i, 0, 0))[1:] for i in range(size)], expected)


def test_hosts_are_penalized_for_outbound_but_not_inbound_spam_links(frame):
    hosts = {
        "big-casino.org": (make_links_html("victim.org"), "block"),
        "feeder.org": (make_links_html("big-casino.org"), "block"),
        "second.org": (make_links_html("feeder.org"), "block"),
        "victim.org": ("", "allow"),
        "casinos-in-history.org": ("", "allow"),
        "news.com": (make_links_html("review.org"), "allow"),
        "review.org": (make_links_html("casino.info"), "allow"),
        "casino.info": ("", "block"),
    }
    rows = [(None, f"http://{host}/", html) for host, (html, _) in hosts.items()]
    classified_df = classify_urls(
        frame(rows * 2, PAGES), frame(URL_RULES, RULES), ("casino",), LINKS_ONLY
    )
    expected = [(host, verdict) for host, (_, verdict) in hosts.items()]
    assert sorted(classified_df.select("host", "verdict").collect()) == sorted(
        expected * 2
    )


def test_subdomains_share_reputation(frame):
    pages_df = frame(
        [
            (1, "http://spam.farm.org/", ""),
            (2, "http://b.farm.org/", ""),
            (3, "http://c.org/", ""),
        ],
        PAGES,
    )
    classified_df = classify_urls(
        pages_df, frame([], RULES), ("spam",), PropagationConfig(passes=6)
    )
    assert [row.verdict for row in sorted(classified_df.collect())] == [
        "block",
        "block",
        "allow",
    ]


def test_accepts_empty_input_and_rejects_invalid_rules(frame):
    assert (
        classify_urls(
            frame([], PAGES), frame(URL_RULES, RULES), (), PropagationConfig(passes=1)
        ).count()
        == 0
    )
    with pytest.raises(InvalidSetting):
        classify_urls(frame([], PAGES), frame([("deny", "com", "/")], RULES))
