"""Movie-ratings jobs against their expected-result SQL, plus hand-built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duckdb_rows, spark_rows
from kestrel.plans import movies as mv
from kestrel.sources.tables import typed_links, typed_movies, typed_ratings

ORACLE_CASES = [
    (mv.user_top_report_job, mv.USER_TOP_REPORT_SQL),
    (mv.user_rating_count_job, mv.USER_RATING_COUNT_SQL),
    (mv.movie_ratings_joined_job, mv.MOVIE_RATINGS_JOINED_SQL),
    (mv.movie_rating_stats_job, mv.MOVIE_RATING_STATS_SQL),
    (mv.top_rated_movies_job, mv.TOP_RATED_MOVIES_SQL),
    (mv.genre_rating_stats_job, mv.GENRE_RATING_STATS_SQL),
    (mv.movies_per_genre_job, mv.MOVIES_PER_GENRE_SQL),
    (mv.user_genre_profile_job, mv.USER_GENRE_PROFILE_SQL),
    (mv.unlinked_movies_job, mv.UNLINKED_MOVIES_SQL),
    (mv.orphan_ratings_job, mv.ORPHAN_RATINGS_SQL),
    (mv.movie_link_urls_job, mv.MOVIE_LINK_URLS_SQL),
    (mv.uniform_column_job, mv.UNIFORM_COLUMN_SQL),
    (mv.ratings_by_genre_year_job, mv.RATINGS_BY_GENRE_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duckdb_rows(sf001, sql))


@pytest.mark.parametrize("job,sql", ORACLE_CASES[:4], ids=[c[0].__name__ for c in ORACLE_CASES[:4]])
def test_odd_tables_match_expected_sql(spark, odd_dir, job, sql):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duckdb_rows(odd_dir, sql))


def test_user_top_movies_saves_json_and_refuses_to_overwrite(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    saved = mv.user_top_movies_job(spark, sf001, 5, out)
    expected = duckdb_rows(sf001, mv.USER_TOP_MOVIES_SQL)
    assert_same_rows(spark_rows(saved), expected)
    assert saved.columns == mv.TOP_MOVIES_SCHEMA.names
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        mv.user_top_movies_job(spark, sf001, 5, out)


def test_all_users_top_movies(spark, sf001, tmp_path):
    saved = mv.all_users_top_movies_job(spark, sf001, str(tmp_path / "all"))
    assert_same_rows(spark_rows(saved), duckdb_rows(sf001, mv.ALL_USERS_TOP_MOVIES_SQL))
    assert (tmp_path / "all" / "topratings" / "user" / "5" / "part-00000.json").is_file()


def _tables(spark, movies, ratings, links):
    m = typed_movies(spark.createDataFrame(movies, "movieId string, title string, genres string"))
    r = typed_ratings(spark.createDataFrame(ratings, "userId string, movieId string, rating string, timestamp string"))
    lk = typed_links(spark.createDataFrame(links, "movieId string, imdbId string, tmdbId string"))
    return m, r, lk


def test_ties_at_the_cut_take_smallest_movie_ids(spark):
    movies = [(str(i), f"T{i}", "Drama") for i in range(1, 13)]
    ratings = [("5", str(i), "5.0", "100") for i in range(12, 0, -1)]
    links = [(str(i), f"{i:07d}", str(i)) for i in range(1, 13)]
    top = mv.user_top_movies(*_tables(spark, movies, ratings, links), 5)
    assert [r.movieId for r in top.collect()] == list(range(1, 11))


def test_unlinked_best_movie_drops_before_the_cut(spark):
    movies = [(str(i), f"T{i}", "Drama") for i in range(1, 12)]
    ratings = [("5", str(i), "5.0" if i == 1 else "3.0", "1") for i in range(1, 12)]
    links = [(str(i), "0000042", None) for i in range(2, 12)]
    m, r, lk = _tables(spark, movies, ratings, links)
    top = mv.user_top_movies(m, r, lk, 5)
    assert sorted(x.movieId for x in top.collect()) == list(range(2, 12))
    assert mv.user_rating_count(m, r, 5).first()["ratings"] == 11
    report = mv.top_report(top).collect()
    assert report[0].url == "http://www.imdb.com/title/tt0000042/"


def test_unknown_user_and_null_imdb(spark):
    m, r, lk = _tables(spark, [("1", "A", "X")], [("5", "1", "4", "1")], [("1", None, "x")])
    assert mv.user_top_movies(m, r, lk, 77).count() == 0
    row = mv.top_report(mv.user_top_movies(m, r, lk, 5)).first()
    assert row.url is None and row.rating == 4.0
    assert mv.user_top_movies(m, r, lk, 5).first().tmdbId is None


def test_plan_pushes_the_user_filter_below_the_join_and_fuses_top_k(spark, sf001):
    movies, links = mv.load_dimensions(spark, sf001)
    from kestrel.sources.tables import load_ratings

    top = mv.user_top_movies(movies, load_ratings(spark, sf001), links, 5)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_uniform_column_is_in_range(spark, sf001):
    rows = mv.uniform_column_job(spark, sf001).agg(F.min("u"), F.max("u")).first()
    assert -1.0 <= rows[0] and rows[1] < 1.0


def test_a_repeated_genre_counts_once(spark):
    m, r, _ = _tables(spark, [("1", "A", "Drama|Drama|War")], [("5", "1", "4", "1"), ("6", "1", "2", "1")], [])
    assert sorted(spark_rows(mv.movies_per_genre(m))) == [("Drama", 1), ("War", 1)]
    assert sorted(spark_rows(mv.genre_rating_stats(m, r))) == [("Drama", 2, 3.0), ("War", 2, 3.0)]


def test_all_users_top_ten_with_a_hot_user(spark):
    # Made-up ratings: user 1 holds a third of all rows, with many ties.
    movies = [(str(m), f"T{m}", "Drama") for m in range(1, 201)]
    links = [(str(m), f"{m:07d}", str(m)) for m in range(1, 201) if m % 9 != 0]
    ratings = []
    for i in range(3000):
        user = 1 if i % 3 == 0 else 2 + i % 40
        ratings.append((str(user), str(1 + i * 7 % 200), f"{(i * 13 % 10 + 1) / 2:.1f}", str(1000 + i % 17)))
    m, r, lk = _tables(spark, movies, ratings, links)
    got = sorted((row.userId, row.rank, row.movieId, row.rating, row.timestamp) for row in mv.all_users_top_movies(m, r, lk).collect())
    linked = {int(x[0]) for x in links}
    per_user: dict[int, list] = {}
    for u, mid, rating, ts in ratings:
        if int(mid) in linked:
            per_user.setdefault(int(u), []).append((-float(rating), int(mid), int(ts)))
    want = []
    for u, rows in per_user.items():
        for rank, (neg, mid, ts) in enumerate(sorted(rows)[:10], start=1):
            want.append((u, rank, mid, -neg, ts))
    assert got == sorted(want)
