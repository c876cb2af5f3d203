"""Gap-free row numbers without moving all rows into one partition.

A global ``row_number()`` over an unpartitioned window sends every row to one
task. Instead, each row is located by (file, split, position inside the
split); one small table of per-split row counts, ordered by path and split
start, gives every split its offset, and the offset is joined back. The small
table has one row per split (or per partition), so it is bounded by the
layout of the input, not by its row count.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.runtime import DEFAULT_BROADCAST_MAX_BYTES, DEFAULT_BROADCAST_MAX_ROWS, broadcast_if_small, stored

_FILE, _SPLIT, _POS = "_kestrel_file", "_kestrel_split", "_kestrel_pos"


# Bytes of one offsets row besides its file path: split, first position, offset.
_OFFSET_ROW_BYTES = 40


def _number_located(
    located: DataFrame, columns: list[str], name: str, max_splits: int | None = None, max_bytes: int | None = None
) -> DataFrame:
    """Turn (file, split, position) into 1-based numbers in (file, split, position) order.

    ``max_splits`` and ``max_bytes`` bound the offsets table from the layout
    (files listed, partitions planned); under the broadcast bounds the
    offsets are broadcast without first measuring them.
    """
    splits = located.groupBy(_FILE, _SPLIT).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_POS).alias("_first")
    )
    before = Window.orderBy(_FILE, _SPLIT).rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        _FILE, _SPLIT, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    known = max_splits is not None and max_bytes is not None
    if known and max_splits <= DEFAULT_BROADCAST_MAX_ROWS and max_bytes <= DEFAULT_BROADCAST_MAX_BYTES:
        offsets = F.broadcast(offsets)
    else:
        offsets = broadcast_if_small(offsets)
    joined = located.join(offsets, [_FILE, _SPLIT])
    number = (F.col("_offset") + F.col(_POS) - F.col("_first") + 1).cast("bigint")
    return joined.select(number.alias(name), *columns)


def numbered_parquet(spark: SparkSession, path: str, columns: list[str] | None = None, name: str = "id") -> DataFrame:
    """Rows of a Parquet table numbered 1 to n in stored order, files in path order.

    Uses each row's index inside its file, so the numbers do not depend on
    how the files are split into tasks.
    """
    return _numbered_scan(spark.read.parquet(path), columns, name)


def first_parquet_rows(spark: SparkSession, path: str, n: int, columns: list[str] | None = None, name: str = "id") -> DataFrame:
    """The first ``n`` rows of :func:`numbered_parquet`; files after those that hold them are not opened.

    Takes the files in path order, twice as many each time, until their
    footers promise ``n`` rows.
    """
    scan = spark.read.parquet(path)
    # Rows name local files with one slash, the list of files with three.
    files = sorted(re.sub("^file:///", "file:/", file) for file in scan.inputFiles())

    def first(count: int) -> DataFrame:
        return scan.filter(F.col("_metadata.file_path").isin(files[:count]))

    taken = 1
    while taken < len(files) and first(taken).count() < n:
        taken *= 2
    return _numbered_scan(first(taken), columns, name).filter(F.col(name) <= n)


def _numbered_scan(scan: DataFrame, columns: list[str] | None, name: str) -> DataFrame:
    columns = list(columns or scan.columns)
    located = scan.select(
        *columns,
        F.col("_metadata.file_path").alias(_FILE),
        F.lit(0).cast("bigint").alias(_SPLIT),
        F.col("_metadata.row_index").alias(_POS),
    )
    files = scan.inputFiles()
    size = sum(len(f.encode()) + _OFFSET_ROW_BYTES for f in files)
    return _number_located(located, columns, name, max_splits=len(files), max_bytes=size)


def numbered_text(spark: SparkSession, path: str, name: str = "id", **options) -> DataFrame:
    """Lines of text files numbered 1 to n in file order, files in path order.

    Every split is read by one task in order, so a monotonically increasing
    id is consecutive inside a split; the split is named by its file and start.
    """
    reader = spark.read
    for key, value in options.items():
        reader = reader.option(key, value)
    scan = reader.text(path)
    located = scan.select(
        "value",
        F.col("_metadata.file_path").alias(_FILE),
        F.col("_metadata.file_block_start").alias(_SPLIT),
        F.monotonically_increasing_id().alias(_POS),
    )
    return _number_located(located, ["value"], name)


def numbered_lines(spark: SparkSession, path: str, name: str = "id") -> DataFrame:
    """Lines of a text file (``*.txt``) or of a Parquet table's ``value`` column, numbered 1 to n in stored order."""
    if path.endswith(".txt"):
        return numbered_text(spark, path, name)
    return numbered_parquet(spark, path, ["value"], name)


def with_sorted_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """All rows in one global order with their 1-based place, sorted in parallel.

    The sort range-partitions the rows; per-partition counts then give each
    partition its offset. The sorted rows are stored in the shared folder, so
    the sort runs once for both the counts and the rows, and a lost executor
    cannot change either. Rows that tie on every sort key may trade places,
    which only matters when they differ in a column outside ``order``.
    """
    columns = df.columns
    conf = df.sparkSession.conf
    partitions = max(
        int(conf.get("spark.sql.shuffle.partitions")),
        int(conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) or 0),
    )
    placed = df.orderBy(*order).select(
        *columns,
        F.lit("").alias(_FILE),
        F.spark_partition_id().cast("bigint").alias(_SPLIT),
        F.monotonically_increasing_id().alias(_POS),
    )
    tagged = stored(placed, "sorted")
    # The sort has at most one range partition per shuffle partition.
    return _number_located(tagged, columns, name, max_splits=partitions, max_bytes=partitions * _OFFSET_ROW_BYTES)
