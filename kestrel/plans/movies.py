"""Movie-ratings jobs: a user's top ten, reports, per-movie and per-genre statistics.

Movies and links are dimensions (one copy for the whole data set); ratings is
the fact table and may hold one movie in a tenth of its rows. Dimensions are
broadcast after a check of their rows and bytes, so the hot movie never lands in one
shuffle partition; above the bounds, adaptive execution splits skewed joins.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from kestrel.functions.hashing import uniform_from_key
from kestrel.operators.topk import top_k, top_k_per_group
from kestrel.plans.ratings import MAX_SECONDS, utc_year
from kestrel.plans.typed_sql import TYPED_LINKS, TYPED_MOVIES, TYPED_RATINGS
from kestrel.runtime import broadcast_if_small, run_dir, stored
from kestrel.sources.keyed_files import write_json_per_key
from kestrel.sources.sinks import read_json, write_json
from kestrel.sources.tables import load_links, load_movies, load_ratings, read_raw, table_path

IMDB_PREFIX = "http://www.imdb.com/title/tt"

TOP_MOVIES_SCHEMA = StructType(
    [
        StructField("movieId", LongType()),
        StructField("title", StringType()),
        StructField("genres", StringType()),
        StructField("userId", LongType()),
        StructField("rating", DoubleType()),
        StructField("timestamp", LongType()),
        StructField("imdbId", StringType()),
        StructField("tmdbId", LongType()),
    ]
)


def top_order() -> list[F.Column]:
    """Best rating first; ties by movie, then by time, nulls last in each."""
    return [F.desc_nulls_last("rating"), F.asc_nulls_last("movieId"), F.asc_nulls_last("timestamp")]


def imdb_url(imdb_id) -> F.Column:
    """The IMDb page of an id kept as text, leading zeros included; null for a null id."""
    imdb_id = F.col(imdb_id) if isinstance(imdb_id, str) else imdb_id
    return F.when(imdb_id.isNotNull(), F.concat(F.lit(IMDB_PREFIX), imdb_id, F.lit("/")))


def genre_list(genres="genres") -> F.Column:
    """A movie's distinct genres: its genres text split at ``|``; ``(no genres listed)`` is one name."""
    genres = F.col(genres) if isinstance(genres, str) else genres
    return F.array_distinct(F.split(genres, r"\|", -1))


# --- one user's top ten -----------------------------------------------------


def rated_by_user(movies: DataFrame, ratings: DataFrame, user_id: int) -> DataFrame:
    """The user's ratings of movies that exist, with title and genres (repeats kept)."""
    mine = ratings.filter(F.col("userId") == F.lit(int(user_id)).cast("bigint"))
    return movies.join(mine, "movieId")


def user_top_movies(movies: DataFrame, ratings: DataFrame, links: DataFrame, user_id: int = 5, k: int = 10) -> DataFrame:
    """A user's ``k`` best-rated movies that have a links row, all eight columns.

    The link join comes before the cut, so a movie without links never takes
    a place; repeat ratings of one movie are not merged.
    """
    return top_of_rated(rated_by_user(movies, ratings, user_id), links, k)


def top_of_rated(rated: DataFrame, links: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of a user's rated movies that have a links row."""
    return top_k(rated.join(links, "movieId"), top_order(), k)


def user_rating_count(movies: DataFrame, ratings: DataFrame, user_id: int = 5) -> DataFrame:
    """How many of the user's ratings point at existing movies, before the link join."""
    counted = rated_by_user(movies, ratings, user_id).agg(F.count(F.lit(1)).alias("ratings"))
    return counted.select(F.lit(int(user_id)).cast("bigint").alias("userId"), "ratings")


def top_report(top: DataFrame) -> DataFrame:
    """Printable rows of a top list: place, title, stars and IMDb page.

    ``top`` is already cut to k rows, so numbering it in one window is bounded.
    """
    position = F.row_number().over(Window.orderBy(*top_order())).cast("int")
    return top.select(position.alias("position"), "title", "rating", imdb_url("imdbId").alias("url"))


def all_users_top_movies(movies: DataFrame, ratings: DataFrame, links: DataFrame, k: int = 10) -> DataFrame:
    """Every user's ``k`` best-rated linked movies, with ``rank`` 1 to k per user.

    The ratings meet one table of linked movies. When that is too big to
    broadcast, the single join lets adaptive execution split a hot movie,
    which it cannot do between two joins on the same key.
    """
    linked = broadcast_if_small(movies.join(links, "movieId"))
    enriched = ratings.filter(F.col("userId").isNotNull()).join(linked, "movieId")
    ranked = top_k_per_group(enriched, ["userId"], top_order(), k, rank_name="rank")
    return ranked.select(*TOP_MOVIES_SCHEMA.names, F.col("rank").cast("int").alias("rank"))


def load_dimensions(spark: SparkSession, data_dir: str):
    """Typed movies and links, each marked for broadcast when its size allows."""
    return broadcast_if_small(load_movies(spark, data_dir)), broadcast_if_small(load_links(spark, data_dir))


def run_user_top_movies(spark: SparkSession, data_dir: str, output_root: str, user_id: int = 5, k: int = 10) -> DataFrame:
    """Compute a user's top list and save it as JSON Lines under ``topratings/user/<id>``.

    The number of the user's ratings of existing movies is saved beside it,
    under ``ratingcounts/user/<id>``. Fails when the list's folder exists.
    Returns the saved list, read back.
    """
    movies, links = load_dimensions(spark, data_dir)
    # One scan of the ratings: the user's few rows serve both the count and the list.
    rated = rated_by_user(movies, load_ratings(spark, data_dir), user_id).persist(StorageLevel.MEMORY_AND_DISK)
    root, folder = output_root.rstrip("/"), f"user/{int(user_id)}"
    target = f"{root}/topratings/{folder}"
    write_json(top_of_rated(rated, links, k).coalesce(1), target, "errorifexists")
    count = rated.agg(F.lit(int(user_id)).cast("bigint").alias("userId"), F.count(F.lit(1)).alias("ratings"))
    write_json(count, f"{root}/ratingcounts/{folder}", "errorifexists")
    rated.unpersist()
    return read_json(spark, target, TOP_MOVIES_SCHEMA)


def run_all_users_top_movies(spark: SparkSession, data_dir: str, output_root: str, k: int = 10) -> DataFrame:
    """Every user's top list, each user's rows saved as one JSON Lines file under ``topratings/user/<id>``.

    The lists are first stored as one table and returned from there, which
    spares listing one folder per user to read them back.
    """
    movies, links = load_movies(spark, data_dir), load_links(spark, data_dir)
    top = stored(all_users_top_movies(movies, load_ratings(spark, data_dir), links, k), "top_lists")
    write_json_per_key(top, f"{output_root.rstrip('/')}/topratings", F.concat(F.lit("user/"), "userId"), ["rank"])
    return top


# --- whole-table joins and statistics ----------------------------------------


def movie_ratings_joined(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each rating with its movie's title and genres; unknown movies drop out."""
    return movies.join(ratings, "movieId")


def movie_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per movie with a non-null rating: count, mean, minimum and maximum rating."""
    per_movie = ratings.filter(F.col("rating").isNotNull()).groupBy("movieId").agg(
        F.count("rating").alias("ratings"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    return movies.select("movieId", "title").join(per_movie, "movieId")


def top_rated_movies(movies: DataFrame, ratings: DataFrame, k: int = 10, min_ratings: int = 50) -> DataFrame:
    """The ``k`` movies with the best mean rating among those with at least ``min_ratings`` ratings."""
    stats = movie_rating_stats(movies, ratings).filter(F.col("ratings") >= min_ratings)
    order = [F.desc("avg_rating"), F.asc("movieId")]
    ranked = top_k(stats.select("movieId", "title", "ratings", "avg_rating"), order, k, rank_name="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "movieId", "title", "ratings", "avg_rating")


def genre_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating count and mean per genre; a movie counts toward each of its genres.

    Ratings are first reduced per movie, so the genre explosion multiplies
    one row per movie instead of every rating.
    """
    per_movie = ratings.filter(F.col("rating").isNotNull()).groupBy("movieId").agg(
        F.count("rating").alias("n"), F.sum("rating").alias("total")
    )
    genres = movies.select("movieId", F.explode(genre_list()).alias("genre"))
    per_genre = genres.join(per_movie, "movieId").groupBy("genre").agg(
        F.sum("n").alias("ratings"), F.sum("total").alias("total")
    )
    return per_genre.select("genre", "ratings", (F.col("total") / F.col("ratings")).alias("avg_rating"))


def ratings_by_genre_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre and UTC calendar year: count and mean of non-null ratings.

    Timestamps that are null, negative or not in seconds are left out, as in
    the per-year count. Ratings are reduced per (movie, year) before the
    genres multiply them.
    """
    ts = F.col("timestamp")
    placed = ratings.filter(ts.isNotNull() & (ts >= 0) & (ts < MAX_SECONDS) & F.col("rating").isNotNull())
    per_movie_year = placed.groupBy("movieId", utc_year(ts).alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    genres = movies.select("movieId", F.explode(genre_list()).alias("genre"))
    per_genre = per_movie_year.join(genres, "movieId").groupBy("genre", "year").agg(
        F.sum("n").alias("ratings"), F.sum("total").alias("total")
    )
    return per_genre.select("genre", "year", "ratings", (F.col("total") / F.col("ratings")).alias("avg_rating"))


def movies_per_genre(movies: DataFrame) -> DataFrame:
    """How many movies rows carry each genre."""
    return movies.select(F.explode(genre_list()).alias("genre")).groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies")
    )


def user_genre_profile(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user and genre of the rated movies: count and mean of non-null ratings.

    Each rating is reduced per (user, movie) first, then spread over the
    movie's genres, so the explosion works on reduced rows.
    """
    per_pair = ratings.filter(F.col("userId").isNotNull() & F.col("rating").isNotNull()).groupBy(
        "userId", "movieId"
    ).agg(F.count("rating").alias("n"), F.sum("rating").alias("total"))
    genres = movies.select("movieId", F.explode(genre_list()).alias("genre"))
    per_genre = per_pair.join(genres, "movieId").groupBy("userId", "genre").agg(
        F.sum("n").alias("ratings"), F.sum("total").alias("total")
    )
    return per_genre.select("userId", "genre", "ratings", (F.col("total") / F.col("ratings")).alias("avg_rating"))


def unlinked_movies(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Movies without a links row; they can never enter a top list."""
    return movies.join(links.select("movieId"), "movieId", "left_anti").select("movieId", "title")


def orphan_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings whose non-null movieId matches no movie; repeats stay."""
    known = ratings.filter(F.col("movieId").isNotNull())
    return known.join(movies.select("movieId"), "movieId", "left_anti").select(
        "userId", "movieId", "rating", "timestamp"
    )


def movie_link_urls(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Every linked movie with its IMDb page and TMDb id."""
    joined = movies.join(links, "movieId")
    return joined.select("movieId", "title", imdb_url("imdbId").alias("imdb_url"), "tmdbId")


def uniform_column(raw_movies: DataFrame) -> DataFrame:
    """Each movie with a repeatable value in [-1, 1) from its movieId text."""
    return raw_movies.select("movieId", uniform_from_key("movieId").alias("u"))


# --- jobs over a data set folder ---------------------------------------------
# Each NAME_job(spark, data_dir) reads the tables it needs from a data set
# folder of one Parquet table per name and runs NAME above on them.


def user_top_movies_job(spark: SparkSession, data_dir: str, user_id: int = 5, output_root: str | None = None) -> DataFrame:
    return run_user_top_movies(spark, data_dir, output_root or run_dir(spark, "user_top_movies"), user_id)


def user_top_report_job(spark: SparkSession, data_dir: str, user_id: int = 5) -> DataFrame:
    movies, links = load_dimensions(spark, data_dir)
    return top_report(user_top_movies(movies, load_ratings(spark, data_dir), links, user_id))


def user_rating_count_job(spark: SparkSession, data_dir: str, user_id: int = 5) -> DataFrame:
    movies = broadcast_if_small(load_movies(spark, data_dir))
    return user_rating_count(movies, load_ratings(spark, data_dir), user_id)


def all_users_top_movies_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    return run_all_users_top_movies(spark, data_dir, output_root or run_dir(spark, "all_users_top_movies"))


def movie_ratings_joined_job(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = broadcast_if_small(load_movies(spark, data_dir))
    return movie_ratings_joined(movies, load_ratings(spark, data_dir))


def movie_rating_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = broadcast_if_small(load_movies(spark, data_dir))
    return movie_rating_stats(movies, load_ratings(spark, data_dir))


def top_rated_movies_job(spark: SparkSession, data_dir: str, k: int = 10, min_ratings: int = 50) -> DataFrame:
    movies = broadcast_if_small(load_movies(spark, data_dir))
    return top_rated_movies(movies, load_ratings(spark, data_dir), k, min_ratings)


def genre_rating_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = broadcast_if_small(load_movies(spark, data_dir))
    return genre_rating_stats(movies, load_ratings(spark, data_dir))


def ratings_by_genre_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = broadcast_if_small(load_movies(spark, data_dir))
    return ratings_by_genre_year(movies, load_ratings(spark, data_dir))


def movies_per_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies_per_genre(load_movies(spark, data_dir))


def user_genre_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = broadcast_if_small(load_movies(spark, data_dir))
    return user_genre_profile(movies, load_ratings(spark, data_dir))


def unlinked_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unlinked_movies(load_movies(spark, data_dir), load_links(spark, data_dir))


def orphan_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = broadcast_if_small(load_movies(spark, data_dir))
    return orphan_ratings(movies, load_ratings(spark, data_dir))


def movie_link_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_link_urls(load_movies(spark, data_dir), load_links(spark, data_dir))


def uniform_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return uniform_column(read_raw(spark, table_path(spark, data_dir, "movies"), ("movieId", "title", "genres")))


# --- expected-result SQL (DuckDB, over the raw tables) -------------------------------

_TOP_ORDER_SQL = "rating DESC NULLS LAST, movieId ASC NULLS LAST, \"timestamp\" ASC NULLS LAST"

USER_TOP_MOVIES_SQL = f"""
WITH {TYPED_RATINGS}, {TYPED_MOVIES}, {TYPED_LINKS}
SELECT m.movieId, m.title, m.genres, r.userId, r.rating, r."timestamp", l.imdbId, l.tmdbId
FROM typed_movies m JOIN typed_ratings r ON m.movieId = r.movieId
JOIN typed_links l ON m.movieId = l.movieId
WHERE r.userId = 5
ORDER BY {_TOP_ORDER_SQL}
LIMIT 10
"""

USER_TOP_REPORT_SQL = f"""
WITH {TYPED_RATINGS}, {TYPED_MOVIES}, {TYPED_LINKS},
top AS ({USER_TOP_MOVIES_SQL})
SELECT CAST(row_number() OVER (ORDER BY {_TOP_ORDER_SQL}) AS INTEGER) AS position, title, rating,
       CASE WHEN imdbId IS NOT NULL THEN '{IMDB_PREFIX}' || imdbId || '/' END AS url
FROM top
"""

USER_RATING_COUNT_SQL = f"""
WITH {TYPED_RATINGS}, {TYPED_MOVIES}
SELECT CAST(5 AS BIGINT) AS userId, CAST(count(*) AS BIGINT) AS ratings
FROM typed_movies m JOIN typed_ratings r ON m.movieId = r.movieId
WHERE r.userId = 5
"""

ALL_USERS_TOP_MOVIES_SQL = f"""
WITH {TYPED_RATINGS}, {TYPED_MOVIES}, {TYPED_LINKS},
joined AS (
  SELECT m.movieId, m.title, m.genres, r.userId, r.rating, r."timestamp", l.imdbId, l.tmdbId
  FROM typed_movies m JOIN typed_ratings r ON m.movieId = r.movieId
  JOIN typed_links l ON m.movieId = l.movieId
  WHERE r.userId IS NOT NULL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY userId ORDER BY {_TOP_ORDER_SQL}) AS INTEGER) AS rank
  FROM joined)
SELECT * FROM ranked WHERE rank <= 10
"""

MOVIE_RATINGS_JOINED_SQL = f"""
WITH {TYPED_RATINGS}, {TYPED_MOVIES}
SELECT m.movieId, m.title, m.genres, r.userId, r.rating, r."timestamp"
FROM typed_movies m JOIN typed_ratings r ON m.movieId = r.movieId
"""

MOVIE_RATING_STATS_SQL = f"""
WITH {TYPED_RATINGS}, {TYPED_MOVIES}
SELECT m.movieId, m.title, CAST(count(r.rating) AS BIGINT) AS ratings, avg(r.rating) AS avg_rating,
       min(r.rating) AS min_rating, max(r.rating) AS max_rating
FROM typed_movies m JOIN typed_ratings r ON m.movieId = r.movieId
WHERE r.rating IS NOT NULL
GROUP BY m.movieId, m.title
"""

TOP_RATED_MOVIES_SQL = f"""
WITH stats AS ({MOVIE_RATING_STATS_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, movieId) AS INTEGER) AS rank,
       movieId, title, ratings, avg_rating
FROM stats WHERE ratings >= 50
ORDER BY avg_rating DESC, movieId
LIMIT 10
"""

GENRE_RATING_STATS_SQL = f"""
WITH {TYPED_RATINGS}, {TYPED_MOVIES},
genres AS (SELECT movieId, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM typed_movies)
SELECT g.genre, CAST(count(r.rating) AS BIGINT) AS ratings, avg(r.rating) AS avg_rating
FROM genres g JOIN typed_ratings r ON g.movieId = r.movieId
WHERE r.rating IS NOT NULL
GROUP BY g.genre
"""

MOVIES_PER_GENRE_SQL = """
SELECT genre, CAST(count(*) AS BIGINT) AS movies
FROM (SELECT unnest(list_distinct(string_split(genres, '|'))) AS genre FROM movies)
GROUP BY genre
"""

USER_GENRE_PROFILE_SQL = f"""
WITH {TYPED_RATINGS}, {TYPED_MOVIES},
genres AS (SELECT movieId, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM typed_movies)
SELECT r.userId, g.genre, CAST(count(r.rating) AS BIGINT) AS ratings, avg(r.rating) AS avg_rating
FROM genres g JOIN typed_ratings r ON g.movieId = r.movieId
WHERE r.rating IS NOT NULL AND r.userId IS NOT NULL
GROUP BY r.userId, g.genre
"""

UNLINKED_MOVIES_SQL = f"""
WITH {TYPED_MOVIES}, {TYPED_LINKS}
SELECT m.movieId, m.title FROM typed_movies m
WHERE NOT EXISTS (SELECT 1 FROM typed_links l WHERE l.movieId = m.movieId)
"""

ORPHAN_RATINGS_SQL = f"""
WITH {TYPED_RATINGS}, {TYPED_MOVIES}
SELECT r.userId, r.movieId, r.rating, r."timestamp" FROM typed_ratings r
WHERE r.movieId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM typed_movies m WHERE m.movieId = r.movieId)
"""

MOVIE_LINK_URLS_SQL = f"""
WITH {TYPED_MOVIES}, {TYPED_LINKS}
SELECT m.movieId, m.title,
       CASE WHEN l.imdbId IS NOT NULL THEN '{IMDB_PREFIX}' || l.imdbId || '/' END AS imdb_url,
       l.tmdbId
FROM typed_movies m JOIN typed_links l ON m.movieId = l.movieId
"""

UNIFORM_COLUMN_SQL = """
SELECT movieId,
       CAST(('0x' || substr(md5(movieId), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 * 2 - 1 AS u
FROM movies
"""

RATINGS_BY_GENRE_YEAR_SQL = f"""
WITH {TYPED_RATINGS}, {TYPED_MOVIES},
genres AS (SELECT movieId, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM typed_movies)
SELECT g.genre, CAST(year(DATE '1970-01-01' + CAST(floor(r."timestamp" / 86400) AS INTEGER)) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS ratings, avg(r.rating) AS avg_rating
FROM genres g JOIN typed_ratings r ON g.movieId = r.movieId
WHERE r.rating IS NOT NULL AND r."timestamp" IS NOT NULL AND r."timestamp" >= 0 AND r."timestamp" < 10000000000
GROUP BY 1, 2
"""
