"""Scores of movies kept current while ratings stream in, each user counting once.

Each micro-batch is merged into a current-ratings table, where a re-rating takes
the place of the user's earlier one, whichever arrives first. Then the movies in
the batch are scored again from that table, and their scores committed under the
batch's number. A batch that is repeated after a crash merges the same rows and
finds its number taken, so it changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from kestrel.plans.ratings import current_table, upsert_ratings
from kestrel.plans.typed_sql import TYPED_MOVIES, TYPED_RATINGS
from kestrel.runtime import broadcast_if_small
from kestrel.sources.commits import commit_folder, commit_names, committed_folder
from kestrel.sources.tables import RATINGS_FIELDS, typed_ratings
from kestrel.streaming.words import run_to_end

RAW_RATINGS = StructType([StructField(name, StringType()) for name in RATINGS_FIELDS])
# Every so many micro-batches all movies are scored, which spares readers the older folders.
WHOLE_EVERY = 16
_SCORES = "movieId bigint, ratings bigint, avg_rating double, batch bigint"


def _score_batch(work_dir: str):
    def score(batch: DataFrame, number: int) -> None:
        spark, table, name = batch.sparkSession, f"{work_dir}/scores", f"{number:012d}"
        if name in commit_names(spark, table):
            return
        rated = typed_ratings(batch)
        current = upsert_ratings(spark, rated, f"{work_dir}/current")
        if number % WHOLE_EVERY:
            current = current.join(broadcast_if_small(rated.select("movieId").distinct()), "movieId", "left_semi")
        # A movie whose last rating became null gets a count of 0, which replaces its earlier score.
        scores = current.groupBy("movieId").agg(F.count("rating").alias("ratings"), F.avg("rating").alias("avg_rating"))
        folder = f"scores-{uuid.uuid4().hex}"
        scores.withColumn("batch", F.lit(number).cast("bigint")).write.parquet(f"{table}/{folder}")
        commit_folder(spark, table, name, folder)

    return score


def start_movie_scores(
    spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Follow the Parquet files of raw ratings in ``source_dir``; state, scores and progress are kept in ``work_dir``.

    With ``available_now`` false, the query waits for more files until it is stopped.
    """
    reader = spark.readStream.schema(RAW_RATINGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(_score_batch(work_dir)).option("checkpointLocation", f"{work_dir}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def movie_scores(spark: SparkSession, movies: DataFrame, work_dir: str) -> DataFrame:
    """The scores as of the last finished micro-batch: title, number of users and mean rating of each rated movie in ``movies``."""
    table = f"{work_dir}/scores"
    names = commit_names(spark, table)
    first = max((i for i, name in enumerate(names) if int(name) % WHOLE_EVERY == 0), default=0)
    folders = [committed_folder(spark, table, name) for name in names[first:]]
    scores = spark.read.schema(_SCORES).parquet(*folders) if folders else spark.createDataFrame([], _SCORES)
    newest = scores.groupBy("movieId").agg(F.max(F.struct("batch", "ratings", "avg_rating")).alias("newest")).select("movieId", "newest.*")
    titles = movies.groupBy("movieId").agg(F.min("title").alias("title"))
    return newest.filter("ratings > 0").join(titles, "movieId").select("movieId", "title", "ratings", "avg_rating")


def follow_ratings(spark: SparkSession, movies: DataFrame, source_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Take in the files that are in ``source_dir`` now, from where an earlier run stopped, and return the scores."""
    run_to_end(start_movie_scores(spark, source_dir, work_dir, files_per_batch))
    return movie_scores(spark, movies, work_dir)


LIVE_MOVIE_SCORES_SQL = f"""
WITH {TYPED_RATINGS}, {TYPED_MOVIES},
latest AS (SELECT * FROM typed_ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY "timestamp" DESC NULLS LAST, rating DESC NULLS LAST) = 1),
titles AS (SELECT movieId, min(title) AS title FROM typed_movies GROUP BY movieId)
SELECT movieId, title, count(rating) AS ratings, avg(rating) AS avg_rating
FROM latest JOIN titles USING (movieId) WHERE rating IS NOT NULL GROUP BY movieId, title
"""
