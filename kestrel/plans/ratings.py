"""Ratings-table jobs: typed scans, validation, profiles, upserts, ordering, estimates.

All aggregates here are plain ``groupBy``/``agg`` calls, so Spark combines
partial results on the map side before the shuffle; a movie or user that
holds a large share of the rows is reduced locally first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from kestrel.functions.numbers import is_decimal_text, is_integer_text
from kestrel.operators.numbering import with_sorted_positions
from kestrel.plans.typed_sql import DECIMAL_FULL, INTEGER_FULL, TYPED_LINKS, TYPED_MOVIES, TYPED_RATINGS
from kestrel.runtime import run_dir
from kestrel.sources.commits import commit_folder, commit_names, committed_folder
from kestrel.sources.csv_records import read_quoted_csv
from kestrel.sources.sinks import write_parquet
from kestrel.sources.tables import (
    RATINGS_FIELDS,
    load_links,
    load_movies,
    load_raw_ratings,
    load_ratings,
    read_csv_header,
    typed_ratings,
)

# Seconds since 1970 below this are taken as second-resolution timestamps;
# larger values (such as milliseconds) are not placed in a year.
MAX_SECONDS = 10_000_000_000
SECONDS_PER_DAY = 86_400
RATING_MIN, RATING_MAX = 0.5, 5.0


# --- typed scans ----------------------------------------------------------------


def scan_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_movies(spark, data_dir)


def scan_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_ratings(spark, data_dir)


def scan_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_links(spark, data_dir)


# --- validation -----------------------------------------------------------------


def _fits_long(c: Column) -> Column:
    return is_integer_text(c) & c.try_cast("bigint").isNotNull()


def rejection_reason(raw: DataFrame) -> Column:
    """The first failed check of a raw ratings row, or null for a valid row.

    ``missing`` when a field is null, ``not_a_number`` when an id or the
    timestamp is not 64-bit integer text or the rating is not a decimal
    number, ``rating_out_of_range`` outside 0.5 to 5.0.
    """
    u, m, r, t = (F.col(c) for c in RATINGS_FIELDS)
    rating = r.try_cast("double")
    return (
        F.when(u.isNull() | m.isNull() | r.isNull() | t.isNull(), F.lit("missing"))
        .when(~(_fits_long(u) & _fits_long(m) & _fits_long(t) & is_decimal_text(r)), F.lit("not_a_number"))
        .when((rating < RATING_MIN) | (rating > RATING_MAX), F.lit("rating_out_of_range"))
    )


def quarantine_ratings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw ratings into (clean typed rows, failing rows as stored with their reason)."""
    checked = raw.select(*RATINGS_FIELDS, rejection_reason(raw).alias("reason"))
    clean = typed_ratings(checked.filter(F.col("reason").isNull()).select(*RATINGS_FIELDS))
    rejected = checked.filter(F.col("reason").isNotNull())
    return clean, rejected


def ratings_quarantine_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Write clean typed ratings and rejected rows to two tables; return the rejected rows."""
    root = output_root or run_dir(spark, "ratings_quarantine")
    clean, rejected = quarantine_ratings(load_raw_ratings(spark, data_dir))
    write_parquet(clean, f"{root}/clean_ratings")
    write_parquet(rejected, f"{root}/quarantined_ratings")
    return spark.read.parquet(f"{root}/quarantined_ratings")


# --- profiles -------------------------------------------------------------------


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per typed rating value; null ratings form one group."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("count"))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: row count, first and last timestamp, mean rating."""
    return ratings.filter(F.col("userId").isNotNull()).groupBy("userId").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.avg("rating").alias("avg_rating"),
    )


def utc_year(seconds: Column) -> Column:
    """Calendar year in UTC of epoch seconds, independent of the session time zone."""
    return F.year(F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int")))


def ratings_per_year(ratings: DataFrame) -> DataFrame:
    """Ratings per UTC calendar year; null, negative and millisecond timestamps left out."""
    ts = F.col("timestamp")
    placed = ratings.filter(ts.isNotNull() & (ts >= 0) & (ts < MAX_SECONDS))
    return placed.groupBy(utc_year(ts).alias("year")).agg(F.count(F.lit(1)).alias("ratings"))


def duplicate_rating_rows(raw: DataFrame) -> DataFrame:
    """Raw rows stored more than once, with their number of copies (nulls equal nulls)."""
    counted = raw.groupBy(*RATINGS_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") > 1)


def high_rating_share(ratings: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Rows with a rating at or above ``threshold``, all rows, and their ratio."""
    totals = ratings.agg(
        F.count_if(F.col("rating") >= F.lit(float(threshold))).alias("matching"),
        F.count(F.lit(1)).alias("total"),
    )
    share = F.try_divide(F.col("matching").cast("double"), F.col("total").cast("double"))
    return totals.select("matching", "total", share.alias("share"))


def ratings_sorted(ratings: DataFrame) -> DataFrame:
    """Every rating in one global order, best first, numbered 1 to n."""
    order = [
        F.desc_nulls_last("rating"),
        F.asc_nulls_last("movieId"),
        F.asc_nulls_last("timestamp"),
        F.asc_nulls_last("userId"),
    ]
    placed = with_sorted_positions(ratings.select(*RATINGS_FIELDS), order, "position")
    return placed.select("position", *RATINGS_FIELDS)


# --- current ratings (upsert) -----------------------------------------------------


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """One row per (userId, movieId): the greatest timestamp wins, then the greatest rating.

    Nulls lose in both comparisons. ``max`` over a struct is an ordinary
    aggregate, so it combines partially on the map side.
    """
    keyed = ratings.filter(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    best = keyed.groupBy("userId", "movieId").agg(F.max(F.struct("timestamp", "rating")).alias("w"))
    return best.select("userId", "movieId", F.col("w.rating").alias("rating"), F.col("w.timestamp").alias("timestamp"))


CURRENT_SCHEMA = StructType(
    [
        StructField("userId", LongType()),
        StructField("movieId", LongType()),
        StructField("rating", DoubleType()),
        StructField("timestamp", LongType()),
    ]
)


# A table with more merges than this since it was last written whole is written whole again.
MAX_MERGES = 16
_WHOLE = "-whole"


def _merges(spark: SparkSession, table_path: str) -> list[str]:
    """The commits that make up a table: the newest whole one, if any, and the merges since."""
    names = commit_names(spark, table_path)
    return names[max((i for i, name in enumerate(names) if name.endswith(_WHOLE)), default=0) :]


def current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of a current-ratings table, one per (userId, movieId); none where there is no table yet."""
    folders = [committed_folder(spark, table_path, name) for name in _merges(spark, table_path)]
    if not folders:
        return spark.createDataFrame([], CURRENT_SCHEMA)
    rows = spark.read.schema(CURRENT_SCHEMA).parquet(*folders)
    return latest_per_pair(rows) if len(folders) > 1 else rows


def upsert_ratings(spark: SparkSession, updates: DataFrame, table_path: str, max_merges: int = MAX_MERGES) -> DataFrame:
    """Merge ``updates`` into the current-ratings table at ``table_path`` and return the table.

    A merge writes its own rows alone, to a new folder, and commits it. Readers
    let the rows of all merges compete per (userId, movieId) by
    :func:`latest_per_pair`, so neither the order of merges nor a repeated one
    changes the table, and one that dies half-way leaves it as it was. After
    more than ``max_merges`` the table is written whole, which spares readers
    the older folders; merges that commit meanwhile still count.
    """
    folder = f"rows-{uuid.uuid4().hex}"
    latest_per_pair(updates.select(*RATINGS_FIELDS)).write.parquet(f"{table_path}/{folder}")
    while True:
        version = sum(not name.endswith(_WHOLE) for name in commit_names(spark, table_path))
        if commit_folder(spark, table_path, f"{version:012d}", folder):
            break
    merges = _merges(spark, table_path)
    if len(merges) > max_merges:
        # Folders never change once committed, so exactly these merges are in it.
        read = spark.read.schema(CURRENT_SCHEMA).parquet(*[committed_folder(spark, table_path, name) for name in merges])
        whole = f"whole-{uuid.uuid4().hex}"
        latest_per_pair(read).write.parquet(f"{table_path}/{whole}")
        commit_folder(spark, table_path, merges[-1] + _WHOLE, whole)
    return current_table(spark, table_path)


def current_ratings_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = target or f"{run_dir(spark, 'current_ratings')}/current_ratings"
    return upsert_ratings(spark, load_ratings(spark, data_dir), target)


# --- estimates --------------------------------------------------------------------

# Relative standard deviation of the distinct-count sketch; a 2% bound then
# holds at four standard deviations.
DISTINCT_RSD = 0.005
# Rank accuracy of the median sketch: rank error at most n / accuracy.
MEDIAN_ACCURACY = 10_000


def approx_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Estimated number of distinct non-null users (HyperLogLog++)."""
    return ratings.agg(F.approx_count_distinct("userId", DISTINCT_RSD).cast("bigint").alias("users"))


def approx_rating_median(ratings: DataFrame) -> DataFrame:
    """Per movie: exact number of non-null ratings and an approximate median rating."""
    rated = ratings.filter(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    return rated.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.percentile_approx("rating", 0.5, MEDIAN_ACCURACY).alias("median_rating"),
    )


# --- conversion ---------------------------------------------------------------------


def csv_to_json(spark: SparkSession, csv_path: str, json_path: str, mode: str = "errorifexists", **options) -> DataFrame:
    """Convert any CSV table to JSON Lines, every value kept as its text.

    The header names the columns and nothing is typed or trimmed; quoted values
    may hold line breaks, and a quote inside them is doubled. Null fields are
    omitted from the written lines. ``mode`` is the caller's choice of save
    mode: the default fails when ``json_path`` exists, ``overwrite`` replaces
    earlier output. ``options`` go to the CSV reader, such as the ``nullValue``
    of the file. Returns the written rows, read back with the same schema.
    """
    # Files that quote or encode in another way are read by one task each.
    usual = not {"quote", "escape", "encoding", "charset", "comment"} & set(options)
    rows = read_quoted_csv(spark, csv_path, **options) if usual else read_csv_header(spark, csv_path, **{"multiLine": True, "escape": '"'} | options)
    rows.write.mode(mode).json(json_path)
    return spark.read.schema(rows.schema).json(json_path)


# --- jobs over a data set folder ---------------------------------------------------
# Each NAME_job(spark, data_dir) reads the tables it needs from a data set
# folder of one Parquet table per name and runs NAME above on them.


def rating_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_histogram(load_ratings(spark, data_dir))


def user_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity(load_ratings(spark, data_dir))


def ratings_per_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_per_year(load_ratings(spark, data_dir))


def duplicate_rating_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_rating_rows(load_raw_ratings(spark, data_dir))


def high_rating_share_job(spark: SparkSession, data_dir: str, threshold: float = 4.0) -> DataFrame:
    return high_rating_share(load_ratings(spark, data_dir), threshold)


def ratings_sorted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_sorted(load_ratings(spark, data_dir))


def approx_distinct_raters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_raters(load_ratings(spark, data_dir))


def approx_rating_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_rating_median(load_ratings(spark, data_dir))


# --- expected-result SQL (DuckDB, over the raw tables) -------------------------------------

SCAN_MOVIES_SQL = f"WITH {TYPED_MOVIES} SELECT * FROM typed_movies"
SCAN_RATINGS_SQL = f"WITH {TYPED_RATINGS} SELECT * FROM typed_ratings"
SCAN_LINKS_SQL = f"WITH {TYPED_LINKS} SELECT * FROM typed_links"

_FITS_LONG = "(regexp_full_match({c}, '" + INTEGER_FULL + "') AND TRY_CAST({c} AS BIGINT) IS NOT NULL)"

RATINGS_QUARANTINE_SQL = f"""
SELECT userId, movieId, rating, "timestamp", reason FROM (
  SELECT *, CASE
    WHEN userId IS NULL OR movieId IS NULL OR rating IS NULL OR "timestamp" IS NULL THEN 'missing'
    WHEN NOT ({_FITS_LONG.format(c='userId')} AND {_FITS_LONG.format(c='movieId')}
              AND {_FITS_LONG.format(c='"timestamp"')}
              AND regexp_full_match(rating, '{DECIMAL_FULL}')) THEN 'not_a_number'
    WHEN TRY_CAST(rating AS DOUBLE) < 0.5 OR TRY_CAST(rating AS DOUBLE) > 5.0 THEN 'rating_out_of_range'
  END AS reason FROM ratings)
WHERE reason IS NOT NULL
"""

RATING_HISTOGRAM_SQL = f"""
WITH {TYPED_RATINGS}
SELECT rating, CAST(count(*) AS BIGINT) AS count FROM typed_ratings GROUP BY rating
"""

USER_ACTIVITY_SQL = f"""
WITH {TYPED_RATINGS}
SELECT userId, CAST(count(*) AS BIGINT) AS ratings, min("timestamp") AS first_ts,
       max("timestamp") AS last_ts, avg(rating) AS avg_rating
FROM typed_ratings WHERE userId IS NOT NULL GROUP BY userId
"""

RATINGS_PER_YEAR_SQL = f"""
WITH {TYPED_RATINGS}
SELECT CAST(year(DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER)) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS ratings
FROM typed_ratings
WHERE "timestamp" IS NOT NULL AND "timestamp" >= 0 AND "timestamp" < 10000000000
GROUP BY 1
"""

CURRENT_RATINGS_SQL = f"""
WITH {TYPED_RATINGS}
SELECT userId, movieId, rating, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId
                               ORDER BY "timestamp" DESC NULLS LAST, rating DESC NULLS LAST) AS pick
  FROM typed_ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL)
WHERE pick = 1
"""

DUPLICATE_RATING_ROWS_SQL = """
SELECT userId, movieId, rating, "timestamp", CAST(count(*) AS BIGINT) AS copies
FROM ratings GROUP BY ALL HAVING count(*) > 1
"""

HIGH_RATING_SHARE_SQL = f"""
WITH {TYPED_RATINGS}
SELECT CAST(count(*) FILTER (WHERE rating >= 4.0) AS BIGINT) AS matching,
       CAST(count(*) AS BIGINT) AS total,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE rating >= 4.0) AS DOUBLE) / count(*) END AS share
FROM typed_ratings
"""

RATINGS_SORTED_SQL = f"""
WITH {TYPED_RATINGS}
SELECT CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST, movieId ASC NULLS LAST,
                               "timestamp" ASC NULLS LAST, userId ASC NULLS LAST) AS BIGINT) AS position,
       userId, movieId, rating, "timestamp"
FROM typed_ratings
"""
