"""Read CSV files whose quoted values hold line breaks with many tasks per file.

Where a line of such a file stands tells only the text before it whether the line
starts a record or continues a quoted value: an odd number of quotes before it means
the latter. So the quotes of each part of a file are counted first. Their running sum
tells each part how it starts, and then all parts are cut into records at once. Only
a record that lies across parts is put together afterwards.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.sources.tables import read_csv_header

# Files are cut on executors, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PIECES = "file string, part bigint, place int, header boolean, text string"
# Where a piece belongs: a whole record, or the first, a middle or the last piece of one that lies across parts.
WHOLE, FIRST, MIDDLE, LAST = range(4)


def _cutter(starts_inside: dict[tuple[str, int], bool]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, open_lines, continues, inside, at_header = None, [], False, False, False

        def pieces(lines: list[tuple[int, bool, str]]) -> pa.RecordBatch:
            place, header, text = zip(*lines) if lines else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array([key[0]] * len(lines), pa.string()), pa.array([key[1]] * len(lines), pa.int64()),
                 pa.array(place, pa.int32()), pa.array(header, pa.bool_()), pa.array(text, pa.string())],
                names=["file", "part", "place", "header", "text"],
            )

        def unfinished() -> pa.RecordBatch:
            """What is left at the end of a part."""
            return pieces([(MIDDLE if continues else FIRST, at_header, "\n".join(open_lines))] if open_lines else [])

        for batch in batches:
            files, parts, lines = batch.columns
            new = np.flatnonzero(np.append(True, (np.diff(parts.to_numpy()) != 0) | (pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False))))
            for begin, end in zip(new, [*new[1:], len(lines)]):
                here = (files[int(begin)].as_py(), parts[int(begin)].as_py())
                if here != key:
                    if key:
                        yield unfinished()
                    if here not in starts_inside:
                        raise RuntimeError(f"{here[0]} was split differently while it was read; read it again")
                    key, open_lines, continues, inside, at_header = here, [], starts_inside[here], starts_inside[here], here[1] == 0
                some = lines.slice(begin, end - begin)
                closed = (inside + np.cumsum(pc.count_substring(some, '"').to_numpy())) % 2 == 0
                done, text = [], some.to_pylist()
                for line, is_closed in zip(text, closed.tolist()):
                    open_lines.append(line)
                    if is_closed:
                        done.append((LAST if continues else WHOLE, at_header, "\n".join(open_lines)))
                        open_lines, continues, at_header = [], False, False
                inside = not closed[-1]
                yield pieces(done)
        if key:
            yield unfinished()

    return cut


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(header, text): the records of UTF-8 CSV files, line breaks in quoted values included.

    ``header`` marks the first record of each file. Quotes may stand only around
    values and, doubled, within them. Empty lines between records are left out.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), "value"
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.groupBy("file", "part").agg(F.sum(quotes).alias("quotes")).select("file", "part", (F.sum("quotes").over(before) % 2 == 1).alias("inside"))
    # One entry for each part of a file, as Spark's own list of parts has.
    starts_inside = {(r["file"], r["part"]): bool(r["inside"]) for r in counted.collect()}
    pieces = lines.mapInArrow(_cutter(starts_inside), _PIECES)
    if not any(starts_inside.values()):
        records = pieces.select("header", "text")
    else:
        # Numbers the records that lie across parts by their first pieces; each part has two pieces at most.
        number = F.sum((F.col("place") == FIRST).cast("int")).over(Window.partitionBy("file").orderBy("part", F.col("place") == FIRST))
        joined = (
            pieces.where(F.col("place") != WHOLE).withColumn("number", number).groupBy("file", "number")
            .agg(F.bool_or("header").alias("header"), F.array_sort(F.collect_list(F.struct("part", "text"))).alias("pieces"))
            .select("header", F.array_join("pieces.text", "\n").alias("text"))
        )
        records = pieces.where(F.col("place") == WHOLE).select("header", "text").union(joined)
    return records.select("header", F.regexp_replace("text", "\r$", "").alias("text")).where(F.trim("text") != "")


def read_quoted_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read CSV files with a header as text columns; quoted values may hold line breaks, and doubled quotes.

    ``options`` go to Spark's CSV parser. The first file's header names the columns.
    """
    options = {"multiLine": True, "escape": '"'} | options
    *names, last = read_csv_header(spark, path, **options).columns
    schema = ", ".join("`" + name.replace("`", "``") + "` string" for name in (*names, last.removesuffix("\r")))
    text = {key: str(value).lower() if isinstance(value, bool) else str(value) for key, value in options.items()}
    parsed = csv_records(spark, path).where(~F.col("header")).select(F.from_csv("text", schema, text).alias("r"))
    return parsed.select("r.*")

