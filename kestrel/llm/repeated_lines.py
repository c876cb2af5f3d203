"""Lines that repeat across documents: keep each one only in its first document.

A line counts by its key: white space stripped at both ends, A-Z lower-cased.
Keys shorter than ten characters are never dropped. Hashes of the keys are
range-partitioned and sorted by document and position within a partition, so
one pass meets the first occurrence of each key before its repeats. The result
is a compressed keep bitmap per document, a few bytes instead of the text.

A key that holds more than one line in 200 would overload its partition. There
are fewer than 200 such keys in any table, so their first documents are found by
an aggregate that combines within each task, and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import WHITE_SPACE, column
from kestrel.runtime import read_table, stored

MIN_KEY_LENGTH = 10
# A key with more than 1/HOT_SHARE of all lines is handled apart.
HOT_SHARE = 200
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_KEY = ["hash_a", "hash_b"]


def split_lines(text: Column) -> Column:
    """The lines of a text, split at each line feed; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line as it is compared: stripped of outer white space, A-Z lower-cased."""
    stripped = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(stripped) == F.char_length(stripped)
    return F.when(ascii_only, F.lower(stripped)).otherwise(F.translate(stripped, _UPPER, _UPPER.lower()))


def _line_hashes(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        column(docs, "doc_id").alias("doc_id"), F.posexplode(split_lines(column(docs, "text"))).alias("position", "line")
    )
    keys = lines.where("doc_id is not null").select("doc_id", "position", line_key(F.col("line")).alias("key"))
    # Two hashes from different seeds: 96 bits keep distinct lines apart at any size.
    return keys.where(F.char_length("key") >= MIN_KEY_LENGTH).select(
        F.xxhash64("key").alias("hash_a"), F.hash("key").alias("hash_b"), "doc_id", "position"
    )


def _hot_keys(lines: DataFrame) -> DataFrame:
    """Keys with more than a fixed share of all lines and their first document; fewer than HOT_SHARE rows.

    A key can only be that frequent if its slot of the hash is, and the slots
    are few, so counting them first leaves few lines to count by key.
    """
    slot = F.pmod("hash_a", F.lit(4096)).alias("slot")
    slots = {r["slot"]: r["count"] for r in lines.groupBy(slot).count().collect()}
    limit = sum(slots.values()) // HOT_SHARE
    busy = [s for s, n in slots.items() if n > limit]
    return (
        lines.where(slot.isin(busy) if busy else F.lit(False))
        .groupBy(*_KEY).agg(F.count(F.lit(1)).alias("lines"), F.min("doc_id").alias("first_doc"))
        .where(F.col("lines") > limit).drop("lines")
    )


def line_bitmaps(docs: DataFrame) -> DataFrame:
    """(doc_id, dropped) of each document that loses lines.

    ``dropped`` lists only the 64-line stretches that lose lines, each as its
    number and a bitmap whose bit i stands for line ``64 * number + i``.
    """
    lines = stored(_line_hashes(docs), "line-hashes")
    hot = stored(_hot_keys(lines), "hot-lines")
    same = [lines[c] == hot[c] for c in _KEY]
    hot_repeats = lines.join(F.broadcast(hot), same).where("doc_id > first_doc").select("doc_id", "position")

    by_key = Window.partitionBy(*_KEY).orderBy("doc_id", "position").rowsBetween(Window.unboundedPreceding, 0)
    repeats = (
        lines.join(F.broadcast(hot), same, "left_anti")
        .repartitionByRange(*_KEY)
        .sortWithinPartitions(*_KEY, "doc_id", "position")
        .withColumn("first_doc", F.first("doc_id").over(by_key))
        .where("doc_id > first_doc").select("doc_id", "position")
    )
    stretch = F.shiftright("position", 6).alias("number")
    bit = F.expr("shiftleft(1L, position & 63)")
    return (
        repeats.union(hot_repeats).groupBy("doc_id", stretch).agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("number", "bits"))).alias("dropped"))
    )


def _with_dropped_bits(docs: DataFrame) -> tuple[DataFrame, Column]:
    """The documents joined with their bitmaps, and the column of 64-line bitmaps up to the last that has a bit set.

    Here a line finds its bits by index, which keeps the work in proportion to the lines.
    """
    bitmaps = line_bitmaps(docs)
    numbers = bitmaps["dropped"]["number"]
    at = lambda n: F.get(bitmaps["dropped"]["bits"], (F.array_position(numbers, n) - 1).cast("int"))
    words = bitmaps.select(
        "doc_id",
        F.transform(F.sequence(F.lit(0), F.array_max(numbers)), lambda n: F.coalesce(at(n), F.lit(0))).alias("bits"),
    )
    return docs.join(words, column(docs, "doc_id") == words["doc_id"], "left"), words["bits"]


def _kept_text(text: Column, bits: Column) -> Column:
    dropped = lambda i: F.getbit(F.get(bits, F.shiftright(i, 6)), i.bitwiseAND(F.lit(63)))
    kept = F.filter(split_lines(text), lambda _, i: F.coalesce(dropped(i), F.lit(0)) == 0)
    return F.when(bits.isNull(), text).otherwise(F.array_join(kept, "\n"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with each repeated line kept only in the smallest ``doc_id`` that holds it.

    Other columns and the order of lines stay as they are. A document that
    loses nothing keeps its text as it is, null included; one that loses every
    line has an empty text. Rows that repeat a doc_id count as one document. A
    row without a doc_id neither loses lines nor makes others lose them.
    """
    joined, bits = _with_dropped_bits(docs)
    text = _kept_text(column(docs, "text"), bits).alias("text")
    return joined.select(*[text if c == "text" else column(docs, c) for c in docs.columns])


def repeated_lines_job(spark, data_dir: str) -> DataFrame:
    """Per document of a data set: its lines, how many repeat an earlier document's, and a digest of the text left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    joined, bits = _with_dropped_bits(docs)
    n_dropped = F.aggregate(bits, F.lit(0), lambda n, word: n + F.bit_count(word))
    return joined.select(
        docs["doc_id"],
        F.size(split_lines(docs["text"])).cast("bigint").alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0)).cast("bigint").alias("n_dropped"),
        F.sha2(F.coalesce(_kept_text(docs["text"], bits), F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )
