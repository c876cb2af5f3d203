"""Score texts for toxicity with gradient-boosted trees over a few dense features.

Features are densities of a lexicon's words, how near they stand to a second
person, and the rates of capitals, exclamation marks and disguised spelling. The
lexicon is a short list of insults plus word beginnings that labelled toxic
texts use far more often than others. Those are learned in folds: a training
text is measured with terms from the other folds, so that the trees see how well
the terms do on new texts. Isotonic regression on a fold that the trees have not
seen turns their output into a probability.

The model is fitted on at most MAX_TRAINING labelled texts; every text is scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import column
from kestrel.runtime import read_table, stored

MAX_TRAINING = 20_000
MAX_TERMS = 5_000
FOLDS = 5
STEM = 5
# Terms count when toxic texts use them at least this many times as often.
MIN_RATIO = 8.0

# Insults in English, German, French and Spanish.
INSULTS = frozenset(
    "asshole bastard bitch clown cretin disgusting dumb fool freak garbage idiot imbecile jerk loser moron pathetic pig "
    "scum stupid trash ugly vermin worthless "
    "abschaum arschloch blödmann depp dummkopf idiotin schwachkopf trottel versager wertlos "
    "abruti connard crétin débile imbécile minable ordure salaud "
    "basura cabrón escoria estúpido gilipollas idiota inútil payaso".split()
)
SECOND_PERSON = frozenset("you your yours yourself you're u ur du dich dir dein deine ihr euch tu toi te ton ta tes vous votre tú ti tus usted".split())
# Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGE = "\"'.,;:!?()[]{}<>-"
_DISGUISED = re.compile(r"\w[\d@$!*._-]+\w")
_CAPITAL = re.compile(r"[A-ZÄÖÜÀ-Ý]")
_NEAR = 4


def _hits(text: str, weights: dict[str, float]) -> list[float]:
    """The features of one text; ``weights`` maps word beginnings to their strength as signs of toxicity."""
    words = [w.strip(_EDGE) for w in _WORD.findall(text.lower())]
    n = len(words)
    places, strengths, terms, insults, disguised = [], [], set(), 0, 0
    for i, word in enumerate(words):
        weight = weights.get(word[:STEM], 0.0)
        known = word in INSULTS
        if not word.isalpha() and _DISGUISED.search(word):
            plain = "".join(c for c in word.translate(DISGUISES) if c.isalpha())
            hidden = plain in INSULTS
            disguised += hidden
            known = known or hidden
        if known or weight:
            places.append(i)
            strengths.append(max(weight, 2.0 if known else 0.0))
            terms.add(word[:STEM])
            insults += known
    near = sum(any(w in SECOND_PERSON for w in words[max(0, i - _NEAR) : i + _NEAR + 1]) for i in places)
    letters = max(1, len(text))
    per = 100 / (n + 20)
    return [
        len(places) * per, insults * per, sum(strengths) * per, max(strengths, default=0.0), float(len(terms)), float(insults > 0) + float(insults > 1),
        near * per, len(_CAPITAL.findall(text)) / letters,
        text.count("!") * 100 / letters, disguised * per,
    ]


def _featured(weights: list[dict[str, float]]):
    """Adds the features; a row's ``fold`` picks its weights."""

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = [_hits(text or "", weights[fold]) for text, fold in zip(batch["text"], batch["fold"])]
            yield batch.drop(columns="text").assign(features=features)

    return featured


def _lexicon(texts: DataFrame) -> list[dict[str, float]]:
    """Per fold, the word beginnings that signal toxicity in the other folds; last, those of all folds."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0))
    stems = F.array_distinct(F.transform(words, lambda w: F.substring(w, 1, STEM)))
    counts = lambda: [F.count_if((F.col("toxic") == t) & (F.col("fold") == f)).alias(f"n_{t}_{f}") for t in (0, 1) for f in range(FOLDS)]
    sizes = texts.agg(*counts()).first()
    toxic = sum((F.col(f"n_1_{f}") for f in range(1, FOLDS)), F.col("n_1_0"))
    other = sum((F.col(f"n_0_{f}") for f in range(1, FOLDS)), F.col("n_0_0"))
    share = lambda n, t: n / max(1, sum(sizes[f"n_{t}_{f}"] for f in range(FOLDS)))
    found = (
        texts.select("toxic", "fold", F.explode(stems).alias("stem")).groupBy("stem").agg(*counts())
        .where((toxic >= 3) & (share(toxic, 1) >= MIN_RATIO / 2 * share(other, 0))).orderBy(toxic.desc(), "stem").limit(MAX_TERMS).collect()
    )
    lexicons = []
    for left_out in [*range(FOLDS), None]:
        folds = [f for f in range(FOLDS) if f != left_out]
        total = {t: sum(sizes[f"n_{t}_{f}"] for f in folds) + 1 for t in (0, 1)}
        weights = {}
        for row in found:
            n = {t: sum(row[f"n_{t}_{f}"] for f in folds) for t in (0, 1)}
            ratio = ((n[1] + 0.5) / total[1]) / ((n[0] + 0.5) / total[0])
            if n[1] >= 2 and ratio >= MIN_RATIO:
                weights[row["stem"]] = float(np.log(ratio))
        lexicons.append(weights)
    return lexicons


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score (0 to 1, higher is likelier toxic) and predicted (score >= 0.5).

    Learns from ``labels.toxic`` of documents that are not held out: those whose
    crc32 of the doc_id as text is not a multiple of 5. Only the text enters a
    score; a null text counts as empty. Where no training text is toxic, or all
    are, every score is the share of toxic ones.
    """
    number = column(docs, "doc_id").cast("bigint")
    held_out: Column = F.coalesce(F.crc32(number.cast("string").cast("binary")) % 5 == 0, F.lit(False))
    texts = docs.select(number.alias("doc_id"), column(docs, "text").cast("string").alias("text"), held_out.alias("held_out"))
    known = labels.select(column(labels, "doc_id").alias("labelled"), column(labels, "toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    chosen = known.dropDuplicates(["labelled"]).where(F.crc32(F.col("labelled").cast("string").cast("binary")) % 5 != 0)
    chosen = chosen.orderBy(F.xxhash64("labelled"), "labelled").limit(MAX_TRAINING)
    training = stored(
        texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
        .select("text", "toxic", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS)).cast("int").alias("fold")),
        "toxicity-training",
    )
    toxic_share = training.agg(F.avg("toxic")).first()[0] or 0.0
    if toxic_share in (0.0, 1.0):
        return texts.select("doc_id", "held_out", F.lit(toxic_share).alias("score"), F.lit(int(toxic_share)).alias("predicted"))

    lexicons = _lexicon(training)
    measured = stored(
        training.mapInPandas(_featured(lexicons), "toxic int, fold int, features array<double>")
        .select(F.col("toxic").cast("double").alias("label"), "fold", array_to_vector("features").alias("features")),
        "toxicity-features",
    )
    # With very few labels, a part may lack texts of one kind; then both steps learn from all of them.
    kinds = measured.select("label", (F.col("fold") == 0).alias("calibrates")).distinct().count()
    fitted, calibrating = ("fold != 0", "fold = 0") if kinds == 4 else ("true", "true")
    trees = GBTClassifier(maxDepth=3, maxIter=25, stepSize=0.2, subsamplingRate=0.8, seed=1).fit(measured.where(fitted).coalesce(4))
    chance = vector_to_array("probability")[1]
    calibration = trees.transform(measured).where(calibrating).select("label", chance.alias("chance"))
    isotonic = IsotonicRegression(featuresCol="chance").fit(calibration)

    scored = trees.transform(
        texts.withColumn("fold", F.lit(FOLDS)).mapInPandas(_featured(lexicons), "doc_id bigint, held_out boolean, fold int, features array<double>")
        .select("doc_id", "held_out", array_to_vector("features").alias("features"))
    ).select("doc_id", "held_out", chance.alias("chance"))
    # The calibrated value has steps; a little of the trees' own output keeps texts within a step in order.
    score = F.least(F.greatest(0.98 * F.col("prediction") + 0.02 * F.col("chance"), F.lit(0.0)), F.lit(1.0))
    return isotonic.transform(scored).select("doc_id", "held_out", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_job(spark, data_dir: str) -> DataFrame:
    """Score every document of a data set."""
    return toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
