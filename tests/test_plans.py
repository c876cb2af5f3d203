"""Physical-plan properties that keep the jobs distributed at scale."""

from __future__ import annotations

import pytest

from kestrel.plans import graph, movies, people, ratings, text
from kestrel.sources.tables import load_ratings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [
    movies.user_top_report_job,
    movies.movie_rating_stats_job,
    movies.genre_rating_stats_job,
    movies.user_genre_profile_job,
    ratings.user_activity_job,
    ratings.approx_rating_median_job,
    ratings.ratings_sorted_job,
    graph.graph_summary_job,
    graph.edge_groups_job,
    people.numbered_people_job,
    text.word_count_job,
    text.tokenize_lines_job,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_per_user_top_k_is_cut_before_the_shuffle(spark, sf0001):
    m, lk = movies.load_dimensions(spark, sf0001)
    plan = _plan(movies.all_users_top_movies(m, load_ratings(spark, sf0001), lk))
    partial = plan.index("Partial")
    exchange = plan.index("Exchange hashpartitioning(userId")
    assert "WindowGroupLimit" in plan and exchange < partial
    assert plan.count("BroadcastHashJoin") == 2


def test_numbering_keeps_rows_out_of_a_single_partition(spark, sf0001):
    plan = _plan(text.line_numbers_job(spark, sf0001))
    rows_side, offsets_side = plan.split("BroadcastExchange", 1)
    assert "SinglePartition" not in rows_side and "Exchange" not in rows_side


def test_aggregates_combine_before_the_shuffle(spark, sf0001):
    plan = _plan(text.word_count_job(spark, sf0001))
    assert "partial_count" in plan


def test_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(people.adults_job(spark, sf0001))
    # The offsets read only row positions; the rows read only the line text.
    assert "ReadSchema: struct<_tmp_metadata_row_index:bigint>" in plan
    assert "ReadSchema: struct<value:string,_tmp_metadata_row_index:bigint>" in plan
    rows_side = plan.split("BroadcastExchange", 1)[0]
    assert "Filter" in rows_side


def test_broadcast_only_after_a_size_check(spark):
    from kestrel.runtime import broadcast_if_small

    small = spark.range(10).selectExpr("id", "repeat('x', 10) AS s")
    big = spark.range(10).selectExpr("id", "repeat('x', 1000) AS s")
    probe = spark.range(100)
    assert "BroadcastHashJoin" in _plan(probe.join(broadcast_if_small(small, max_bytes=1000), "id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in _plan(probe.join(broadcast_if_small(big, max_bytes=1000), "id"))
        assert "BroadcastHashJoin" not in _plan(probe.join(broadcast_if_small(small, max_rows=5), "id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
