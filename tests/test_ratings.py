"""Ratings-table jobs against their expected-result SQL, plus hand-built edge cases."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from kestrel.sources.commits import commit_names, committed_folder
from table_checks import assert_same_rows, duckdb_rows, spark_rows
from kestrel.plans import ratings as rt
from kestrel.sources.tables import typed_ratings

ORACLE_CASES = [
    (rt.scan_movies_job, rt.SCAN_MOVIES_SQL),
    (rt.scan_ratings_job, rt.SCAN_RATINGS_SQL),
    (rt.scan_links_job, rt.SCAN_LINKS_SQL),
    (rt.rating_histogram_job, rt.RATING_HISTOGRAM_SQL),
    (rt.user_activity_job, rt.USER_ACTIVITY_SQL),
    (rt.ratings_per_year_job, rt.RATINGS_PER_YEAR_SQL),
    (rt.duplicate_rating_rows_job, rt.DUPLICATE_RATING_ROWS_SQL),
    (rt.high_rating_share_job, rt.HIGH_RATING_SHARE_SQL),
    (rt.current_ratings_job, rt.CURRENT_RATINGS_SQL),
    (rt.ratings_quarantine_job, rt.RATINGS_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duckdb_rows(sf001, sql))


@pytest.mark.parametrize("job,sql", ORACLE_CASES[3:], ids=[c[0].__name__ for c in ORACLE_CASES[3:]])
def test_odd_tables_match_expected_sql(spark, odd_dir, job, sql):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duckdb_rows(odd_dir, sql))


def test_ratings_sorted_is_one_gap_free_order(spark, sf001):
    got = spark_rows(rt.ratings_sorted_job(spark, sf001))
    want = duckdb_rows(sf001, rt.RATINGS_SORTED_SQL)
    assert_same_rows(sorted(got), sorted(want), ordered=True)


def _typed(spark, rows):
    return typed_ratings(spark.createDataFrame(rows, "userId string, movieId string, rating string, timestamp string"))


def test_strict_typing(spark):
    # Made-up dirty values of the kinds a ratings export can hold.
    rows = [("1", "2", "4", "100"), ("+1", "034", "4.5.1", "NA"), (" 1", "tt1", "1e5", "5."), (None, "2", "NaN", "-7")]
    got = [tuple(r) for r in _typed(spark, rows).collect()]
    assert got == [(1, 2, 4.0, 100), (1, 34, None, None), (None, None, None, None), (None, 2, None, -7)]


def test_quarantine_reasons_in_order(spark):
    rows = [
        ("1", "2", "4.0", "1"),
        (None, "x", "9", "1"),
        ("1", "2", "five", "1"),
        ("99999999999999999999", "2", "4.0", "1"),
        ("1", "2", "5.5", "1"),
        ("1", "2", "0.0", "1"),
    ]
    raw = spark.createDataFrame(rows, "userId string, movieId string, rating string, timestamp string")
    clean, rejected = rt.quarantine_ratings(raw)
    assert [r.reason for r in rejected.collect()] == [
        "missing", "not_a_number", "not_a_number", "rating_out_of_range", "rating_out_of_range"
    ]
    assert clean.count() == 1


def test_upsert_is_idempotent_and_late_rows_win(spark, tmp_path):
    target = str(tmp_path / "current")
    first = _typed(spark, [("1", "1", "3.0", "10"), ("1", "1", "4.0", "10"), ("1", "2", "2.0", None)])
    rt.upsert_ratings(spark, first, target)
    late = _typed(spark, [("1", "1", "1.0", "20"), ("1", "2", "5.0", "1"), ("1", "1", "5.0", "5")])
    once = sorted(spark_rows(rt.upsert_ratings(spark, late, target)))
    twice = sorted(spark_rows(rt.upsert_ratings(spark, late, target)))
    assert once == twice == [(1, 1, 1.0, 20), (1, 2, 5.0, 1)]


def test_empty_share_is_null(spark):
    empty = _typed(spark, [])
    row = rt.high_rating_share(empty).first()
    assert (row.matching, row.total, row.share) == (0, 0, None)
    assert rt.approx_distinct_raters(empty).first().users == 0


def test_estimates_within_bounds(spark, sf001):
    exact = duckdb_rows(sf001, f"WITH {rt.TYPED_RATINGS} SELECT count(DISTINCT userId) FROM typed_ratings")[0][0]
    est = rt.approx_distinct_raters_job(spark, sf001).first().users
    assert abs(est - exact) <= 0.02 * exact
    sorted_values = duckdb_rows(
        sf001,
        f"WITH {rt.TYPED_RATINGS} SELECT movieId, list(rating ORDER BY rating) FROM typed_ratings "
        "WHERE movieId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId",
    )
    truth = {m: v for m, v in sorted_values}
    for row in rt.approx_rating_median_job(spark, sf001).collect():
        values = truth[row.movieId]
        n = len(values)
        assert row.ratings == n
        ranks = [i + 1 for i, v in enumerate(values) if v == row.median_rating]
        assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1


def test_ratings_sorted_plan_keeps_rows_distributed(spark, sf001):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = rt.ratings_sorted_job(spark, sf001)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # Every range of the order was sorted and stored by a task of its own.
    assert len(placed.inputFiles()) > 1
    plan = placed._jdf.queryExecution().executedPlan().toString()
    # Only the small per-partition offsets table may pass through one partition;
    # it is the broadcast side, printed after the row side.
    rows_side, offsets_side = plan.split("BroadcastExchange", 1)
    assert "SinglePartition" not in rows_side
    assert "SinglePartition" in offsets_side


def test_per_year_ignores_session_time_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = spark_rows(rt.ratings_per_year_job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(got, duckdb_rows(sf001, rt.RATINGS_PER_YEAR_SQL))


def test_upsert_keeps_earlier_versions(spark, tmp_path):
    target = str(tmp_path / "current")
    rt.upsert_ratings(spark, _typed(spark, [("1", "1", "3.0", "10")]), target)
    rt.upsert_ratings(spark, _typed(spark, [("1", "1", "4.0", "11")]), target)
    first, second = commit_names(spark, target)
    assert spark_rows(spark.read.parquet(committed_folder(spark, target, first))) == [(1, 1, 3.0, 10)]
    assert spark_rows(rt.current_table(spark, target)) == [(1, 1, 4.0, 11)]


def test_upsert_ignores_what_a_crashed_merge_left(spark, tmp_path):
    target = tmp_path / "current"
    rt.upsert_ratings(spark, _typed(spark, [(str(u), "1", "3.0", "10") for u in range(1000)]), str(target))
    # A merge that wrote some rows but never committed, and one that wrote none.
    _typed(spark, [("7", "7", "1.0", "99")]).write.parquet(str(target / "rows-half"))
    (target / "rows-none" / "_temporary").mkdir(parents=True)
    merged = rt.upsert_ratings(spark, _typed(spark, [("5000", "1", "4.0", "10")]), str(target))
    assert merged.count() == 1001
    assert merged.where("userId = 7 and movieId = 7").count() == 0


def test_racing_merges_lose_no_row(spark, tmp_path):
    target = str(tmp_path / "current")
    merge = lambda u: rt.upsert_ratings(spark, _typed(spark, [(str(u), "1", "3.0", "10")]), target)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(merge, range(4)))
    assert sorted(r["userId"] for r in rt.current_table(spark, target).collect()) == [0, 1, 2, 3]


def test_csv_to_json_keeps_every_value_under_its_own_name(spark, tmp_path):
    # Made-up rows with outer spaces, an empty text, a line break, quotes and a null.
    rows = [(" NA ", "5", "", "a\nb"), ('say "x"', None, "\\", "1,2")]
    source = spark.createDataFrame(rows, "movieId string, userId string, rating string, note string")
    source.write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, nullValue="-", escape='"').csv(str(tmp_path / "csv"))
    got = rt.csv_to_json(spark, str(tmp_path / "csv"), str(tmp_path / "json"), nullValue="-")
    assert sorted(spark_rows(got.select("movieId", "userId", "rating", "note"))) == sorted(rows)


def test_a_small_merge_writes_its_own_rows_alone(spark, tmp_path):
    target = str(tmp_path / "table")
    rt.upsert_ratings(spark, _typed(spark, [(str(u), "1", "3.0", "10") for u in range(5000)]), target)
    rt.upsert_ratings(spark, _typed(spark, [("7", "1", "4.0", "11"), ("7", "1", "2.0", "9")]), target)
    newest = committed_folder(spark, target, commit_names(spark, target)[-1])
    assert spark_rows(spark.read.parquet(newest)) == [(7, 1, 4.0, 11)]
    assert rt.current_table(spark, target).count() == 5000


def test_whole_tables_take_the_place_of_merges(spark, tmp_path):
    target = str(tmp_path / "table")
    for i in range(8):
        merged = rt.upsert_ratings(spark, _typed(spark, [(str(i % 5), "1", "3.0", str(i)), ("9", "9", "1.0", "5")]), target, max_merges=3)
        expected = {(u % 5, 1, 3.0, u) for u in range(max(0, i - 4), i + 1)} | {(9, 9, 1.0, 5)}
        assert set(spark_rows(merged)) == expected
        assert len(rt._merges(spark, target)) <= 4
