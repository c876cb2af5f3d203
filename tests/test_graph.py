"""Link-graph jobs against their expected-result SQL, plus the rank recurrence on small graphs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duckdb_rows, spark_rows
from kestrel.plans import graph as gr

ORACLE_CASES = [
    (gr.parse_edges_job, gr.PARSE_EDGES_SQL),
    (gr.edge_line_anomalies_job, gr.EDGE_LINE_ANOMALIES_SQL),
    (gr.distinct_edges_job, gr.DISTINCT_EDGES_SQL),
    (gr.adjacency_lists_job, gr.ADJACENCY_LISTS_SQL),
    (gr.edge_groups_job, gr.EDGE_GROUPS_SQL),
    (gr.out_degree_job, gr.OUT_DEGREE_SQL),
    (gr.in_link_counts_job, gr.IN_LINK_COUNTS_SQL),
    (gr.reverse_edges_job, gr.REVERSE_EDGES_SQL),
    (gr.initial_ranks_job, gr.INITIAL_RANKS_SQL),
    (gr.dangling_pages_job, gr.DANGLING_PAGES_SQL),
    (gr.unreferenced_sources_job, gr.UNREFERENCED_SOURCES_SQL),
    (gr.self_loops_job, gr.SELF_LOOPS_SQL),
    (gr.graph_summary_job, gr.GRAPH_SUMMARY_SQL),
    (gr.rank_step_job, gr.RANK_STEP_SQL),
    (gr.page_rank_job, gr.PAGE_RANK_SQL),
    (gr.page_rank_trace_job, gr.PAGE_RANK_TRACE_SQL),
    (gr.top_ranked_pages_job, gr.TOP_RANKED_PAGES_SQL),
    (gr.rank_convergence_job, gr.RANK_CONVERGENCE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duckdb_rows(sf001, sql))


@pytest.mark.parametrize(
    "job,sql", [ORACLE_CASES[1], ORACLE_CASES[12], ORACLE_CASES[15]], ids=["anomalies", "summary", "trace"]
)
def test_odd_tables_match_expected_sql(spark, odd_dir, job, sql):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duckdb_rows(odd_dir, sql))


def _edges(spark, lines):
    return gr.parse_edges(spark.createDataFrame([(v,) for v in lines], "value string"))


def _ranks(spark, lines, rounds):
    return {r.id: round(r.rank, 6) for r in gr.page_rank(spark, _edges(spark, lines), rounds).collect()}


SMALL = ["a b", "a b", "a c", "b a", "s a"]


def test_rank_recurrence_by_hand(spark):
    assert _ranks(spark, SMALL, 0) == {"a": 1.0, "b": 1.0, "s": 1.0}
    assert _ranks(spark, SMALL, 1) == {"a": 1.85, "b": 0.575, "c": 0.575}
    assert _ranks(spark, SMALL, 2) == {"a": 0.63875, "b": 0.93625, "c": 0.93625}
    assert _ranks(spark, SMALL, 10) == {"a": 0.437922, "b": 0.344884, "c": 0.344884}


def test_chain_empties_without_error(spark):
    chain = ["a b", "b c"]
    assert set(_ranks(spark, chain, 1)) == {"b", "c"}
    assert set(_ranks(spark, chain, 2)) == {"c"}
    assert _ranks(spark, chain, 3) == {}
    trace = gr.rank_trace(gr.rank_rounds(spark, _edges(spark, chain), 3)).orderBy("round").collect()
    assert [(t.round, t.pages, t.rank_sum) for t in trace][-1] == (3, 0, 0.0)


def test_edge_splitting_rules(spark):
    rows = _edges(spark, ["a b ", "a b c", "a  b", "x\ty z"]).collect()
    assert [(r.src, r.dst) for r in rows] == [("a", "b"), ("a", "b"), ("a", ""), ("x\ty", "z")]
    with pytest.raises(Exception, match="edge line without two fields"):
        _edges(spark, ["a "]).collect()


def test_duplicate_lines_do_not_change_ranks(spark):
    assert _ranks(spark, SMALL + SMALL + ["a c "], 3) == _ranks(spark, SMALL, 3)


def test_edge_groups_keep_repeats(spark):
    rows = gr.edge_groups(_edges(spark, ["a c", "a b", "a c", "b a"])).orderBy("src").collect()
    assert [(r.src, r.links, r.targets) for r in rows] == [("a", 3, ["b", "c", "c"]), ("b", 1, ["a"])]


def test_anomalies(spark):
    lines = spark.createDataFrame([(v,) for v in ["a b", "a b ", "a  b", "a b c", " a", "a"]], "value string")
    got = sorted(spark_rows(gr.edge_line_anomalies(lines)))
    assert got == sorted([("a  b", 3), ("a b c", 3), (" a", 2), ("a", 1)])


def test_partitioned_rank_path_with_split_sources_matches(spark, sf001):
    # Forces the path for ranks too many to broadcast, with sources split into
    # chunks of three links, so every multi-link source is spread out.
    history = gr.rank_rounds(spark, gr.load_edges(spark, sf001), 10, broadcast_max_rows=0, per_chunk=3, save_every=4)
    assert_same_rows(spark_rows(history[-1]), duckdb_rows(sf001, gr.PAGE_RANK_SQL))
    trace = duckdb_rows(sf001, gr.PAGE_RANK_TRACE_SQL)
    assert_same_rows(spark_rows(gr.rank_trace(history)), trace)


def test_hot_chunks_are_bounded(spark, sf001):
    links = gr.rank_links(gr.distinct_edges(gr.load_edges(spark, sf001)))
    n_links = links.count()
    assert gr.hot_chunks(links, 3).count() <= 2 * n_links / 3


def test_rank_broadcast_decision_bounds_rows_and_bytes(spark):
    lines = spark.createDataFrame([("a b",), ("b c",), ("c a",)], "value string")
    links = gr.rank_links(gr.parse_edges(lines))
    assert gr.ranks_fit_broadcast(links)
    assert not gr.ranks_fit_broadcast(links, max_rows=2)
    assert not gr.ranks_fit_broadcast(links, max_bytes=20)


def test_a_line_of_spaces_has_one_empty_field(spark):
    lines = spark.createDataFrame([("   ",), ("a b",)], "value string")
    assert spark_rows(gr.edge_line_anomalies(lines)) == [("   ", 1)]


def test_a_hot_source_stays_spread_while_it_meets_its_degree(spark):
    # Page "hub" holds a third of the links, and the degree table counts as too big to broadcast.
    lines = [f"hub t{i}" for i in range(3000)] + [f"s{i} t{i % 7}" for i in range(6000)]
    edges = _edges(spark, lines).repartition(6)
    links = gr.rank_links(gr.distinct_edges(edges), degree_max_rows=0, per_chunk=100)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = links.filter("src = 'hub'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 1 and max(t["count"] for t in tasks) < 2000
    assert {r.outdeg for r in links.filter("src = 'hub'").collect()} == {3000.0}
    small = spark_rows(gr.rank_rounds(spark, edges, 2)[-1])
    assert_same_rows(spark_rows(gr.rank_rounds(spark, edges, 2, broadcast_max_rows=0, per_chunk=100)[-1]), small)
