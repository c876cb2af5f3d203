"""Find the phrases of a corpus whose words belong together, with stripes.

A stripe is a prefix of zero to three words with a counter of the words that follow
it. Tasks count their own stripes; those of one prefix then meet and are added up
word by word. The sum holds everything that scoring needs: its entries are the
phrases one word longer, the entry that a prefix has in the stripe of its own prefix
is its total, and its largest entry tells how much of the prefix lies in one longer
phrase.

Prefixes grow by a word a pass. A phrase can only be frequent when both phrases one
word shorter are, so later passes look at those alone, through a bit map of fixed
size. The map may let rare phrases through, which are counted and left out; it never
holds back a frequent one. The stripes of very frequent prefixes are cut into parts by the
following word, so that no task gets a whole one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.tables import column
from kestrel.runtime import broadcast_if_small, read_table, stored

MIN_COUNT = 30
LONGEST = 4
BEST = 2_000
# A candidate goes when a longer one has at least this percentage of its occurrences.
COVERED = 80
# Scores are in units of one 2,000,000th.
SCALE = 2_000_000

# Text is counted this many bytes at a time, cut between pieces.
_CHUNK = 8_000_000
_MAP_BITS = 1 << 26
# Prefixes with more than this share of all words are cut into parts; there are at most as many as its inverse.
_HOT_SHARE = 1 / 2000
_PARTS = 64

# Capitals become small, all signs that end a piece the same one, and both blanks the same.
_FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"." * 9)
_STRIPES = "lang string, prefix string, part int, next array<string>, counts array<bigint>"


def _hashes(lang: str, words: list[str]) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _paired(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    return mixed ^ mixed >> np.uint64(29)


def _in_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes % np.uint64(8 * len(bits))
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _chunks(batch: pa.RecordBatch, size: int) -> Iterator[tuple[str, pa.StringArray]]:
    """The words of a batch by language, a full stop behind each piece. Each text must end in one."""
    for lang in pc.unique(batch.column(0)).to_pylist():
        texts = batch.filter(pc.equal(batch.column(0), lang)).column(1).cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = memoryview(texts.buffers()[2])[ends[0] : ends[-1]]
        left = b""
        for start in range(0, len(data), size):
            text = left + bytes(data[start : start + size]).translate(_FOLDED)
            cut = text.rfind(b".") + 1
            text, left = text[:cut], text[cut:]
            if text:
                yield lang, pc.ascii_split_whitespace(pa.array([text.replace(b".", b" . ")], pa.large_binary()).cast(pa.large_string())).flatten()


def _counter(length: int, allowed, hot: np.ndarray | None):
    """Counts the stripes that hold phrases of ``length`` words, as far as both phrases one word shorter are allowed."""
    chunk = _CHUNK

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words in _chunks(batch, chunk):
                coded = words.dictionary_encode()
                ids, vocabulary = coded.indices.to_numpy().astype(np.int64), coded.dictionary.cast(pa.string())
                names = vocabulary.to_pylist()
                # Splitting leaves an empty name at the ends of a chunk.
                hashes, is_word = _hashes(lang, names), np.array([name not in ("", ".") for name in names], bool)
                if length == 2:
                    is_word &= _in_map(allowed.value, hashes)
                here = is_word[ids]
                places = np.flatnonzero(np.logical_and.reduce([here[k : len(here) - length + 1 + k] for k in range(length)]))
                if length > 2:
                    shorter = lambda at: reduce(_paired, (hashes[ids[at + k]] for k in range(length - 1)))
                    places = places[_in_map(allowed.value, shorter(places))]
                    places = places[_in_map(allowed.value, shorter(places + 1))]
                codes = ids[places]
                for k in range(1, length):
                    codes = (codes if k == 1 else np.unique(codes, return_inverse=True)[1]) * len(names) + ids[places + k]

                # Equal codes are equal phrases; in their order, the phrases of one prefix are together.
                codes, first, counts = np.unique(codes, return_index=True, return_counts=True)
                places = places[first]
                following, prefixes = ids[places + length - 1], codes // len(names) if length > 1 else np.zeros(len(codes), np.int64)
                split = np.isin(reduce(_paired, (hashes[ids[places + k]] for k in range(length - 1))), hot) if length > 1 else True
                parts = np.where(split, hashes[following] % np.uint64(_PARTS), 0).astype(np.int32)
                order = np.lexsort((parts, prefixes))
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(prefixes[order]) != 0) | (np.diff(parts[order]) != 0)
                begins = np.flatnonzero(new)
                offsets, heads = pa.array(np.append(begins, len(order)).astype(np.int32)), places[order][begins]
                prefix = [vocabulary.take(pa.array(ids[heads + k])) for k in range(length - 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(heads), pa.string()),
                     pc.binary_join_element_wise(*prefix, " ") if prefix else pa.array([""] * len(heads), pa.string()),
                     pa.array(parts[order][begins]),
                     pa.ListArray.from_arrays(offsets, vocabulary.take(pa.array(following[order]))),
                     pa.ListArray.from_arrays(offsets, pa.array(counts[order]))],
                    names=["lang", "prefix", "part", "next", "counts"],
                )

    return count


def _merged(texts: DataFrame, length: int, allowed=None, hot: np.ndarray | None = None) -> DataFrame:
    """(lang, prefix, next, f): all stripes of one prefix added up word by word."""
    stripes = texts.mapInArrow(_counter(length, allowed, hot), _STRIPES).repartition("lang", "prefix", "part")
    # Words are grouped where their stripe lies, so stripes move once.
    return (
        stripes.select("lang", "prefix", "part", F.inline(F.arrays_zip("next", "counts")))
        .groupBy("lang", "prefix", "part", "next").agg(F.sum("counts").alias("f")).drop("part")
    )


def _bit_map(phrases: DataFrame) -> np.ndarray:
    """Marks phrases of equally many words in a map of fixed size."""
    size = _MAP_BITS

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = _phrase_hashes(batch) % np.uint64(size)
            yield pd.DataFrame({"cell": (at >> np.uint64(5)).astype(np.int64), "bits": np.int64(1) << (at & np.uint64(31)).astype(np.int64)})

    found = phrases.select("lang", "prefix", "next").mapInPandas(cells, "cell bigint, bits bigint").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toPandas()
    bits = np.zeros(size // 32, "<u4")
    bits[found["cell"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return bits.view(np.uint8)


def _phrase_hashes(phrases: pd.DataFrame) -> np.ndarray:
    """Hashes of phrases of equally many words, as the counting tasks have them."""
    hashes = np.zeros(len(phrases), np.uint64)
    for lang, rows in phrases.groupby("lang", sort=False).indices.items():
        some = phrases.iloc[rows]
        words = [*(zip(*some["prefix"].str.split(" ")) if some["prefix"].iloc[0] else ()), some["next"]]
        hashes[rows] = reduce(_paired, (_hashes(lang, w) for w in words))
    return hashes


def _hot(phrases: DataFrame, words: int) -> np.ndarray:
    """Hashes of the phrases that have a large share of all words; only so many can have one."""
    return _phrase_hashes(phrases.where(F.col("f") > max(MIN_COUNT, words * _HOT_SHARE)).select("lang", "prefix", "next").toPandas())


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """The frequent phrases of one to four words, and the number of words by language.

    The first has lang, prefix (all words but the last, empty for one), next (the last) and f.
    """
    spark = docs.sparkSession
    # The added full stop keeps the words of two texts apart.
    texts = docs.select(
        F.coalesce(column(docs, "lang").cast("string"), F.lit("und")).alias("lang"),
        F.concat(F.coalesce(column(docs, "text").cast("string"), F.lit("")), F.lit(".")).alias("text"),
    )
    words = stored(_merged(texts, 1), "words")
    sizes = stored(words.groupBy("lang").agg(F.sum("f").alias("n")), "sizes")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    levels = [words.where(F.col("f") >= min_count)]
    for length in range(2, LONGEST + 1):
        allowed = spark.sparkContext.broadcast(_bit_map(levels[-1]))
        merged = _merged(texts, length, allowed, _hot(levels[-1], total))
        levels.append(stored(merged.where(F.col("f") >= min_count), "phrases"))
    return reduce(DataFrame.unionByName, levels), sizes


def scored_phrases(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of the candidates that no longer one covers.

    Reads rows as ``phrase_counts`` returns them. Counts may be of any size that fits a bigint.
    """
    words = F.when(F.col("prefix") == "", F.array("next")).otherwise(F.concat(F.split("prefix", " "), F.array("next")))
    named = phrases.select("lang", words.alias("words"), F.array_join(words, " ").alias("phrase"), "prefix", "f")
    wide = lambda name: F.col(name).cast("decimal(38,0)")
    # A phrase that holds another one has a part that is just one word longer, and at least as frequent.
    longest = named.where(F.size("words") > 2)
    tail = F.array_join(F.slice("words", 2, LONGEST), " ")
    most = longest.select("lang", F.explode(F.array("prefix", tail)).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("most"))
    candidates = (
        named.where(F.size("words") > 1).join(most, ["lang", "phrase"], "left")
        .where(F.coalesce(wide("most") * 100 < wide("f") * COVERED, F.lit(True)))
    )
    cuts = candidates.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.lit(LONGEST)), " ").alias("rest"),
    )
    totals = broadcast_if_small(stored(named.where(F.size("words") < LONGEST).select("lang", "phrase", "f"), "phrase-totals"))
    known = cuts.join(totals.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"]).join(
        totals.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]
    )
    score = F.expr(f"cast({SCALE} * cast(a AS decimal(28,0)) AS decimal(38,0)) div (cast(l AS decimal(38,0)) + r)").cast("bigint")
    return (
        known.select("lang", "phrase", "a", F.struct(score.alias("score"), "cut", "l", "r").alias("at"))
        .groupBy("lang", "phrase", "a").agg(F.min("at").alias("at")).select("lang", "phrase", "a", "at.l", "at.r", "at.score")
    )


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, best: int = BEST) -> DataFrame:
    """The best phrases of two to four words of each language: lang, rank, phrase, a, l, r, n, score.

    Reads ``lang`` (null: ``und``) and ``text`` (null: empty). Words are
    separated by blanks and tabs, and phrases don't reach over ``.,;:!?`` or the
    end of a line. ``a`` counts the phrase and ``n`` all words of the language;
    ``l`` and ``r`` count the two parts at the cut where they belong together
    least. Phrases below ``min_count``, or mostly found within one longer
    candidate, are left out. Languages without such phrases have no rows.
    """
    phrases, sizes = phrase_counts(docs, min_count)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored_phrases(phrases).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark, data_dir: str) -> DataFrame:
    """The best phrases of each language of a data set."""
    return collocations(read_table(spark, data_dir, "documents"))
