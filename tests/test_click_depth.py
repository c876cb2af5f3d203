"""Clicks from a start page against a search in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

from kestrel.plans import click_depth as plan
from kestrel.plans.click_depth import click_depth, click_depth_job
from kestrel.plans.graph import parse_edges
from table_checks import duckdb_rows, spark_rows


def _search(links, start=None):
    targets, sources = defaultdict(set), defaultdict(set)
    for src, dst in links:
        targets[src].add(dst)
        sources[dst].add(src)
    if start is None:
        start = min((page for page in sources if page), key=lambda page: (-len(sources[page]), page), default=None)
    clicks = dict.fromkeys({page for link in links for page in link})
    newest, distance = {start} & clicks.keys(), 0
    while newest:
        clicks.update(dict.fromkeys(newest, distance))
        newest = {page for source in newest for page in targets[source] if clicks[page] is None}
        distance += 1
    return clicks


def _edges(spark, lines):
    return parse_edges(spark.createDataFrame([(line,) for line in lines], "value string"))


def test_table_matches_a_plain_search(spark, sf0001):
    links = [tuple((line.rstrip(" ").split(" ") + [""])[:2]) for (line,) in duckdb_rows(sf0001, "SELECT value FROM link_lines")]
    assert dict(spark_rows(click_depth_job(spark, sf0001))) == _search(links)


def test_small_graphs(spark):
    lines = ["a b", "a b", "b c", "c a", "x a", "b b", "c  z", "y x"]
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("x", "a"), ("b", "b"), ("c", ""), ("y", "x")]
    for start in (None, "a", "c", "", "nowhere"):
        assert dict(spark_rows(click_depth(_edges(spark, lines), start))) == _search(links, start)
    assert spark_rows(click_depth(_edges(spark, []))) == []


def test_long_chains_take_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(plan, "broadcast_if_small", lambda frame: rounds.append(1) or frame)
    chain = [(f"c{i}", f"c{i + 1}") for i in range(1000)]
    # A short cut into the chain's end, a longer way beside a shorter one, and a ring that nothing leads to.
    links = [*chain, ("a", "c0"), ("c1000", "a"), ("a", "b"), ("b", "c1000"), ("c1000", "d"), ("r1", "r2"), ("r2", "r3"), ("r3", "r1"), ("s", "s")]
    links += [("a", "p1"), ("p1", "p2"), ("p2", "p3"), ("p3", "q"), ("a", "t"), ("t", "u"), ("x", "t"), ("x", "u"), ("u", "q"), ("q", "e")]
    edges = _edges(spark, [" ".join(link) for link in links])
    for start in ("a", "c500", "r2", "s"):
        rounds.clear()
        assert dict(spark_rows(plan.click_depth(edges, start))) == _search(links, start)
        assert len(rounds) < 12


def test_generated_graphs(spark):
    rng = random.Random(4)
    for pages, count in ((12, 12), (30, 33), (40, 60)):
        links = [(f"p{rng.randrange(pages)}", f"p{rng.randrange(pages)}") for _ in range(count)]
        assert dict(spark_rows(click_depth(_edges(spark, [" ".join(link) for link in links])))) == _search(links)
