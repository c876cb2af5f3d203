"""Live movie scores: re-ratings across micro-batches, repeats and restarts."""

from __future__ import annotations

import random

from kestrel.plans.ratings import latest_per_pair
from kestrel.sources.tables import load_movies
from kestrel.streaming import scores
from table_checks import assert_same_rows, duckdb_rows, spark_rows

MOVIES = "movieId bigint, title string"


def _arrive(spark, folder, rows):
    texts = [tuple(None if value is None else str(value) for value in row) for row in rows]
    spark.createDataFrame(texts, scores.RAW_RATINGS).coalesce(1).write.mode("append").parquet(folder)


def test_each_user_counts_once_whatever_arrives_first(spark, tmp_path):
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    movies = spark.createDataFrame([(1, "One"), (2, "Two"), (2, "Two"), (3, "Three"), (None, "None")], MOVIES)
    _arrive(spark, source, [(1, 1, 4.0, 10), (2, 1, 2.0, 10), (1, 2, 3.0, 10), (1, 9, 5.0, 10), (None, 1, 5.0, 10)])
    assert_same_rows(spark_rows(scores.follow_ratings(spark, movies, source, work)), [(1, "One", 2, 3.0), (2, "Two", 1, 3.0)])
    # A newer rating, an older one that arrives late, a repeated one, and one that becomes null.
    _arrive(spark, source, [(1, 1, 5.0, 20), (2, 1, 1.0, 5), (2, 1, 2.0, 10), (1, 2, "bad", 20)])
    assert_same_rows(spark_rows(scores.follow_ratings(spark, movies, source, work)), [(1, "One", 2, 3.5)])
    # Nothing new, then a batch whose scores are already committed, as after a crash.
    assert_same_rows(spark_rows(scores.follow_ratings(spark, movies, source, work)), [(1, "One", 2, 3.5)])
    scores._score_batch(work)(spark.createDataFrame([("7", "1", "1.0", "99")], scores.RAW_RATINGS), 1)
    assert_same_rows(spark_rows(scores.movie_scores(spark, movies, work)), [(1, "One", 2, 3.5)])


def test_scores_follow_every_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scores, "WHOLE_EVERY", 3)
    rng = random.Random(2)
    movies = spark.createDataFrame([(m, f"T{m}") for m in range(6)], MOVIES)
    rows = []
    for number in range(5):
        new = [(rng.randrange(5), rng.randrange(8), rng.choice([1.0, 2.5, 4.0, None]), rng.randrange(50)) for _ in range(12)]
        rows += new
        scores._score_batch(str(tmp_path))(
            spark.createDataFrame([tuple(v if v is None else str(v) for v in row) for row in new], scores.RAW_RATINGS), number
        )
        current = latest_per_pair(spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint")).collect()
        stars = {m: [r["rating"] for r in current if r["movieId"] == m and r["rating"] is not None] for m in range(6)}
        want = [(m, f"T{m}", len(found), sum(found) / len(found)) for m, found in stars.items() if found]
        assert_same_rows(spark_rows(scores.movie_scores(spark, movies, str(tmp_path))), want)


def test_given_tables_match_sql(spark, odd_dir, tmp_path):
    source = str(tmp_path / "in")
    spark.read.parquet(f"{odd_dir}/ratings.parquet").repartition(3).write.parquet(source)
    got = scores.follow_ratings(spark, load_movies(spark, odd_dir), source, str(tmp_path / "work"), files_per_batch=1)
    assert_same_rows(spark_rows(got), duckdb_rows(odd_dir, scores.LIVE_MOVIE_SCORES_SQL))
