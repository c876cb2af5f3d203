"""Text files as one row per line (``value string``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.tables import table_path


def read_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Lines of the text files at ``path``, spread over at least ``min_partitions`` tasks.

    File splitting decides the partitions; only when it yields fewer than
    asked are the lines redistributed, which costs one shuffle.
    """
    lines = spark.read.text(path)
    if min_partitions and lines.rdd.getNumPartitions() < min_partitions:
        lines = lines.repartition(min_partitions)
    return lines


def load_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lines of table ``name`` of a data set folder, stored as a text file or as Parquet with a ``value`` column."""
    path = table_path(spark, data_dir, name)
    return read_lines(spark, path) if path.endswith(".txt") else spark.read.parquet(path)
