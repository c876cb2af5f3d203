"""Typed views of the movie-ratings tables.

The movies, ratings and links tables are born as CSV files whose numbers are
text. Their declared schemas are bound **by position**, not by header name,
and numbers are typed strictly: text that is not a plain number becomes null
instead of failing the job or being guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kestrel.functions.numbers import required, to_double, to_long

MOVIES_FIELDS = ("movieId", "title", "genres")
RATINGS_FIELDS = ("userId", "movieId", "rating", "timestamp")
LINKS_FIELDS = ("movieId", "imdbId", "tmdbId")


def string_schema(names: tuple[str, ...] | list[str]) -> StructType:
    """A schema of nullable string columns, one per name."""
    return StructType([StructField(n, StringType(), True) for n in names])


def bind_by_position(raw: DataFrame, names: tuple[str, ...] | list[str]) -> DataFrame:
    """Rename the columns of ``raw`` to ``names`` by position, ignoring header names."""
    if len(raw.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns {list(names)}, found {raw.columns}")
    return raw.toDF(*names)


def read_csv_text(spark: SparkSession, path: str, names, **options) -> DataFrame:
    """Read a CSV file with a header as text columns named by position.

    With a declared schema the reader skips the header line without matching
    its names, so ``names`` binds by position. Extra reader options pass through.
    """
    reader = spark.read.option("header", True).schema(string_schema(names))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_csv_header(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a CSV file named by its header line; every column stays text."""
    reader = spark.read.option("header", True)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def conform_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """View ``df`` as the record ``schema``, matching columns by name.

    Every field must exist in ``df``; values are cast to the field's type and
    a null in a non-nullable field fails the job. Extra columns are dropped.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} are missing from {df.columns}")
    out = []
    for field in schema.fields:
        value = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            value = required(value, F.col(field.name), f"null in required field {field.name}")
        out.append(value.alias(field.name))
    return df.select(*out)


def read_raw(spark: SparkSession, path: str, names) -> DataFrame:
    """Read a CSV-born table stored as CSV (``*.csv``, quotes inside a value doubled) or as Parquet text columns."""
    if path.endswith(".csv"):
        return read_csv_text(spark, path, names, escape='"')
    return bind_by_position(spark.read.parquet(path), names)


def typed_movies(raw: DataFrame) -> DataFrame:
    """``movieId bigint, title string, genres string``; a movieId that is not a number is null."""
    m = bind_by_position(raw, MOVIES_FIELDS)
    return m.select(to_long("movieId").alias("movieId"), F.col("title"), F.col("genres"))


def typed_ratings(raw: DataFrame) -> DataFrame:
    """``userId bigint, movieId bigint, rating double, timestamp bigint``; bad numbers are null.

    Valid but odd values (a rating of 5.5, a millisecond timestamp) are kept.
    """
    r = bind_by_position(raw, RATINGS_FIELDS)
    return r.select(
        to_long("userId").alias("userId"),
        to_long("movieId").alias("movieId"),
        to_double("rating").alias("rating"),
        to_long("timestamp").alias("timestamp"),
    )


def typed_links(raw: DataFrame) -> DataFrame:
    """``movieId bigint, imdbId string, tmdbId bigint``; imdbId keeps its leading zeros."""
    m = bind_by_position(raw, LINKS_FIELDS)
    return m.select(to_long("movieId").alias("movieId"), F.col("imdbId"), to_long("tmdbId").alias("tmdbId"))


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of table ``name`` in a data set folder: Parquet, else CSV, else plain text, whichever is there."""
    base = f"{data_dir.rstrip('/')}/{name}"
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    store = new_path(base).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for ending in (".parquet", ".csv", ".txt"):
        if store.exists(new_path(base + ending)):
            return base + ending
    return f"{base}.parquet"


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed movies of a data set folder."""
    return typed_movies(read_raw(spark, table_path(spark, data_dir, "movies"), MOVIES_FIELDS))


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings of a data set folder."""
    return typed_ratings(read_raw(spark, table_path(spark, data_dir, "ratings"), RATINGS_FIELDS))


def load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed movie links of a data set folder."""
    return typed_links(read_raw(spark, table_path(spark, data_dir, "movie_links"), LINKS_FIELDS))


def load_raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings rows as stored, all four fields text."""
    return read_raw(spark, table_path(spark, data_dir, "ratings"), RATINGS_FIELDS)
