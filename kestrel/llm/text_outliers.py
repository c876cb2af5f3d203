"""Quality rules for whole texts: fixed base rules, then robust multivariate outliers.

Every text gets counts of words, characters, symbols, repeated lines and
repeated passages. Texts that pass the base rules are judged against others of
their language and source. The minimum covariance determinant method estimates
the centre and covariance of each group from its most central three quarters:
from each of several starts, it measures every text's Mahalanobis distance, keeps
the nearest texts, estimates again from them, and repeats; the estimate with the
smallest determinant counts. Junk therefore does not widen the limits that are to
catch it. Texts too far from the centre go.

The fewer texts a source has, the more its estimate leans on that of its language,
and that of a rare language on all texts. Nothing changes at a certain size, so one
text more or less does not turn the verdict on others.

Everything is SQL functions. The texts are read once; the later passes read the
stored counts, a few numbers per document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.repeated_lines import split_lines
from kestrel.llm.tables import WHITE_SPACE, column, rows_with_id
from kestrel.runtime import read_table, stored

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A group with this many texts counts as much as the larger group that it is part of.
EVEN_SIZE = 200
CENTRAL_SHARE = 0.75
# Starting spreads, as multiples of the least ones: one for groups that are alike, one for varied ones.
STARTS = (1.0, 4.0)
STEPS = 3
# Makes the covariance of the central three quarters of a four-dimensional normal sample that of the whole.
CONSISTENCY = 1.49
# Squared distance that one in a million texts of a four-dimensional normal group exceeds.
MAX_DISTANCE = 33.4
# Least spread of each measure, for groups where nearly all texts have the same value.
LEAST_SPREAD = {"length_shift": 1.0, "symbols": 0.3, "repeated_lines": 0.15, "repeated_words": 0.15}
MEASURES = list(LEAST_SPREAD)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text, none for null."""
    stripped = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(stripped) > 0, F.split(stripped, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>"))


def _repeated_words(words_of_text: Column) -> Column:
    """How many words lie in a window of eight that occurs again in the same text."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        starts = _let(
            ordered,
            lambda w: F.array_sort(
                F.transform(
                    F.filter(
                        w,
                        lambda x, i: F.coalesce(F.get(w, i - 1)["hash"] == x["hash"], F.lit(False))
                        | F.coalesce(F.get(w, i + 1)["hash"] == x["hash"], F.lit(False)),
                    ),
                    lambda x: x["start"],
                )
            ),
        )
        reach = lambda s: F.transform(
            s, lambda start, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(s, i + 1) - start, F.lit(WINDOW_WORDS)))
        )
        return F.aggregate(_let(starts, reach), F.lit(0), lambda total, n: total + n)

    hashes = _let(
        words_of_text,
        lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW_WORDS + 1), lambda i: F.xxhash64(F.slice(w, i, WINDOW_WORDS))),
    )
    # Few texts repeat a passage, so most stop at the cheap comparison of sizes.
    counted = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0)))
    return F.when(F.size(words_of_text) > WINDOW_WORDS, counted).otherwise(F.lit(0))


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts that the quality rules use, for every whole text."""
    text = column(docs, "text")
    lines = F.filter(split_lines(text), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    split = docs.select(
        column(docs, "doc_id").alias("doc_id"), column(docs, "lang").cast("string").alias("lang"),
        column(docs, "source").cast("string").alias("source"),
        F.transform(
            F.array(F.struct(words(text).alias("words"), lines.alias("lines"))),
            lambda t: F.struct(
                F.size(t["words"]).alias("n_words"),
                _let(
                    F.array_join(t["words"], ""),
                    lambda joined: F.struct(
                        F.char_length(joined).alias("chars"),
                        (F.char_length(joined) - F.char_length(F.translate(joined, "#*$%&|<>", ""))).alias("symbols"),
                    ),
                ).alias("joined"),
                F.size(t["lines"]).alias("n_lines"),
                (F.size(t["lines"]) - F.size(F.array_distinct(t["lines"]))).alias("n_dup_lines"),
                _repeated_words(t["words"]).alias("n_repeat_words"),
            ),
        )[0].alias("counts"),
    )
    count = lambda name: F.col(f"counts.{name}").cast("bigint")
    return split.select(
        "doc_id", "lang", "source", count("n_words").alias("n_words"), count("joined.chars").alias("word_chars"),
        count("joined.symbols").alias("n_symbols"), count("n_dup_lines").alias("n_dup_lines"),
        count("n_repeat_words").alias("n_repeat_words"), count("n_lines").alias("n_lines"),
    )


def _measures(counts: DataFrame) -> DataFrame:
    """The transformed vector of each text that passes the base rules, and the groups that it is part of.

    The first measure is how far the mean word length is from the median of the
    language, over the spread to expect of a text with so many words, so short
    texts are not rejected for their chance variation. The median of a rare
    language leans on that of all texts.
    """
    key = lambda *names: F.to_json(F.struct(*names), {"ignoreNullFields": "false"})
    length = F.col("word_chars") / F.col("n_words")
    texts = counts.where("not base_failed").select("*", key("lang", "source").alias("own"), key("lang").alias("language"), length.alias("length"))
    median = F.percentile_approx("length", 0.5, 1000)
    overall = texts.agg(median).first()[0]
    weight = F.count(F.lit(1)) / (F.count(F.lit(1)) + EVEN_SIZE)
    typical = stored(texts.groupBy("language").agg((weight * median + (1 - weight) * F.lit(overall)).alias("typical")), "word-lengths")
    return texts.join(typical, "language").select(
        "doc_id", "own", "language",
        ((F.col("length") - F.col("typical")) / F.col("typical") / F.sqrt(0.25 / F.col("n_words") + F.lit(0.001))).alias("length_shift"),
        F.log1p(100 * F.col("n_symbols") / F.col("word_chars")).alias("symbols"),
        (F.col("n_dup_lines") / F.col("n_lines")).alias("repeated_lines"),
        (F.col("n_repeat_words") / F.col("n_words")).alias("repeated_words"),
    )


_SIZE = range(len(MEASURES))
_CENTRE = [f"centre_{i}" for i in _SIZE]
_COVARIANCE = [f"cov_{i}_{j}" for i in _SIZE for j in range(i + 1)]


def _estimate(texts: DataFrame, keys: list[str], scale: float) -> DataFrame:
    """Per group: the mean of each measure and their covariance, with the least variance on its diagonal."""
    covariance = [
        (F.covar_pop(MEASURES[i], MEASURES[j]) * scale + (LEAST_SPREAD[MEASURES[i]] ** 2 if i == j else 0.0)).alias(f"cov_{i}_{j}")
        for i in _SIZE for j in range(i + 1)
    ]
    return texts.groupBy(*keys).agg(*[F.avg(m).alias(c) for m, c in zip(MEASURES, _CENTRE)], *covariance)


def _with_roots(model: DataFrame) -> DataFrame:
    """Adds the Cholesky factor of each covariance; the product of its diagonal is the root of the determinant."""
    for i in _SIZE:
        for j in range(i + 1):
            rest = F.col(f"cov_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"root_{i}_{k}") * F.col(f"root_{j}_{k}")
            # Rounding can't take a root below the least spread, which the covariance contains.
            root = F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD[MEASURES[i]] ** 2))) if i == j else rest / F.col(f"root_{j}_{j}")
            model = model.withColumn(f"root_{i}_{j}", root)
    return model


def _distances(texts: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """The texts with the squared Mahalanobis distance of each from the centre of its group."""
    placed = texts.join(_with_roots(model), key)
    for i, name in enumerate(MEASURES):
        rest = F.col(name) - F.col(_CENTRE[i])
        for j in range(i):
            rest = rest - F.col(f"root_{i}_{j}") * F.col(f"part_{j}")
        placed = placed.withColumn(f"part_{i}", rest / F.col(f"root_{i}_{i}"))
    total = sum((F.col(f"part_{i}") * F.col(f"part_{i}") for i in range(1, len(MEASURES))), F.col("part_0") * F.col("part_0"))
    return placed.withColumn("distance", total)


def _group_models(texts: DataFrame) -> DataFrame:
    """The estimate with the smallest determinant for each source of a language, each language and the whole table.

    ``texts`` has a row for each group that a text is part of.
    """
    medians = texts.groupBy("group").agg(F.count(F.lit(1)).alias("size"), *[F.percentile_approx(m, 0.5, 1000).alias(c) for m, c in zip(MEASURES, _CENTRE)])
    # All starts advance together, each as a group of its own.
    start = F.explode(F.array(*[F.lit(s) for s in STARTS])).alias("start")
    spread = lambda i, j: F.col("start") ** 2 * LEAST_SPREAD[MEASURES[i]] ** 2 if i == j else F.lit(0.0)
    named = F.struct("group", "start").alias("run")
    model = stored(
        medians.select("group", "size", *_CENTRE, start).select(named, *_CENTRE, *[spread(i, j).alias(f"cov_{i}_{j}") for i in _SIZE for j in range(i + 1)]),
        "group-models",
    )
    runs = texts.select("group", *MEASURES, start).select(named, *MEASURES)
    for _ in range(STEPS):
        placed = stored(_distances(runs, model, "run").select("run", *MEASURES, "distance"), "distances")
        limit = stored(placed.groupBy("run").agg(F.percentile_approx("distance", CENTRAL_SHARE, 1000).alias("limit")), "limits")
        model = stored(_estimate(placed.join(limit, "run").where("distance <= limit"), ["run"], CONSISTENCY), "group-models")
    determinant = F.lit(1.0)
    for i in _SIZE:
        determinant = determinant * F.col(f"root_{i}_{i}")
    best = _with_roots(model).groupBy("run.group").agg(F.min(F.struct(determinant.alias("determinant"), "run.start", *_CENTRE, *_COVARIANCE)).alias("best"))
    return stored(best.select("group", "best.*").join(medians.select("group", "size"), "group"), "best-models")


def _leaning(part: DataFrame, whole: DataFrame, key: str) -> DataFrame:
    """The models of ``part``, each mixed with that of the larger group in column ``key`` by its size."""
    weight = F.col("part.size") / (F.col("part.size") + EVEN_SIZE)
    mixed = [(weight * F.col(f"part.{c}") + (1 - weight) * F.col(f"whole.{c}")).alias(c) for c in _CENTRE + _COVARIANCE]
    others = [c for c in part.columns if c not in _CENTRE + _COVARIANCE]
    joined = part.alias("part").join(whole.alias("whole"), F.col(f"part.{key}") == F.col("whole.group"))
    return joined.select(*[F.col(f"part.{c}").alias(c) for c in others], *mixed)


def outlier_distances(counts: DataFrame) -> DataFrame:
    """(doc_id, distance) of the texts that pass the base rules, from ``text_counts`` with ``base_failed``."""
    texts = stored(_measures(counts), "measures")
    member = lambda name: F.struct(name.alias("group"))
    groups = texts.select(*MEASURES, F.inline(F.array(member(F.col("own")), member(F.col("language")), member(F.lit("all")))))
    models = _group_models(groups)
    parents = stored(texts.select("own", "language").distinct(), "groups")
    whole = models.where("group = 'all'")
    languages = _leaning(
        models.join(parents.select("language").distinct(), F.col("group") == F.col("language"), "left_semi").withColumn("above", F.lit("all")), whole, "above"
    )
    sources = _leaning(models.join(parents.select(F.col("own").alias("group"), "language"), "group"), languages, "language")
    own = stored(sources.select(F.col("group").alias("own"), *_CENTRE, *_COVARIANCE), "own-models")
    return _distances(texts, own, "own").select("doc_id", "distance")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per document: its counts, base_failed, the distance from its group (null if base_failed) and kept.

    A null or empty text has no words and fails the base rules. Rows that repeat
    a doc_id are judged one by one and all go if one of them does. A null
    language or source is a group of its own.
    """
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts = stored(text_counts(docs).withColumn("base_failed", base), "text-counts")
    distances = outlier_distances(counts).groupBy("doc_id").agg(F.max("distance").alias("distance"))
    judged = counts.join(distances, counts["doc_id"].eqNullSafe(distances["doc_id"]), "left")
    return judged.select(
        counts["doc_id"], "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(~F.col("base_failed"), F.col("distance")).alias("distance"),
        (~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)).alias("kept"),
    )


def quality_verdicts_job(spark, data_dir: str) -> DataFrame:
    """Judge every text of a data set."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))


def without_outliers(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules; columns stay as they are, and rows without a doc_id go."""
    verdicts = quality_verdicts(docs).groupBy("doc_id").agg(F.bool_and("kept").alias("kept"))
    return rows_with_id(docs, verdicts.where("kept").select("doc_id"))
