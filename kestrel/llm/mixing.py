"""Mix sources to target weights by pivotal dependent rounding.

Sources get target sizes in words from their weights. A source's target over
its size is the number of copies to take of each of its documents. The whole
part is taken as it is. For the fraction, documents meet in pairs: probability
moves at random from one to the other until one of the two is 0 or 1, which
settles it, and the other goes on to meet the next. Each document keeps its
expected number of copies, while the sum hardly varies.

Pairs are formed in descending order of size within bounded groups of a source.
Each group leaves at most one document unsettled; those meet in groups again,
level by level, so no task ever holds a whole source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import column
from kestrel.operators.numbering import with_sorted_positions
from kestrel.runtime import broadcast_if_small, read_table, stored

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
# Documents that are rounded together in one group, so that a large source fills several tasks.
GROUP_ROWS = 5_000

_ROUNDED = "doc_id bigint, source string, size bigint, whole bigint, chance double, chunk bigint"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target, documents) from (source, size) rows.

    Sources in code point order, null last, take ``weights`` in turn. Targets
    share the total size by weight; a target stops at ``most`` times the size
    of its source, and the others share what that leaves. Without any words, all targets are 0.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    placed = with_sorted_positions(sources, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = stored(placed.select("source", "source_size", "documents", weight.alias("weight")), "source-weights")
    limit = F.col("source_size") * most
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    per_weight, stopped = 0.0, -1
    while True:
        over = F.col("weight") * F.lit(per_weight) > limit
        now, taken, sharing = weighed.agg(
            F.count_if(over), F.coalesce(F.sum(F.when(over, limit)), F.lit(0)), F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0))
        ).first()
        # Stopping more sources only raises the share of the others, so an unchanged count is final.
        if now == stopped or not sharing or not total:
            break
        per_weight, stopped = (total - taken) / sharing, now if per_weight else -1
    target = F.least(F.col("weight") * F.lit(float(per_weight)), limit.cast("double"))
    return weighed.select("source", "source_size", "documents", target.alias("target"))


def settle(chances: list[float], draws: np.ndarray) -> list[float]:
    """Move probability between neighbours until all but at most one are 0 or 1."""
    out, open_at = list(chances), None
    for i, draw in enumerate(draws):
        if not 0 < out[i] < 1:
            continue
        if open_at is None:
            open_at = i
            continue
        a, b = out[open_at], out[i]
        both = a + b
        if both < 1:
            winner, loser = (open_at, i) if draw * both < a else (i, open_at)
            out[winner], out[loser] = both, 0.0
            open_at = winner
        else:
            winner, loser = (open_at, i) if draw * (2 - both) < 1 - b else (i, open_at)
            out[winner], out[loser] = 1.0, both - 1
            open_at = loser
        # A chance within rounding error of a whole number is settled.
        if min(out[open_at], 1 - out[open_at]) < 1e-9:
            out[open_at], open_at = float(round(out[open_at])), None
    return out


def _rounding(seed: int, last: bool):
    def round_group(docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values(["size", "doc_id"], ascending=[False, True])
        name = np.frombuffer(str(docs["source"].iloc[0]).encode(), np.uint8)
        draws = np.random.default_rng([seed, int(docs["chunk"].iloc[0]), *name]).random(len(docs) + 1)
        chances = settle(docs["chance"].tolist(), draws[:-1])
        if last:
            chances = [float(draws[-1] < c) if 0 < c < 1 else c for c in chances]
        return docs.assign(chance=chances)

    return round_group


def copies_to_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Per row: doc_id, source, size in words, source_size, target of its source and the copies to take.

    Reads ``doc_id``, ``source`` and ``text``. The same rows and seed give the
    same copies however the rows are partitioned. A null text has no words; a
    document without words is never taken. Null is a source like any other.
    """
    text = column(docs, "text")
    sizes = stored(
        docs.select(
            column(docs, "doc_id").cast("bigint").alias("doc_id"), column(docs, "source").cast("string").alias("source"),
            F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("bigint").alias("size"),
        ),
        "sizes",
    )
    targets = stored(source_targets(sizes), "targets")
    small = broadcast_if_small(targets)
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    groups = F.ceil(F.col("documents") / GROUP_ROWS)
    rows = (
        sizes.join(small, sizes["source"].eqNullSafe(small["source"]))
        .select(
            "doc_id", sizes["source"], "size", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("chance"),
            F.pmod(F.xxhash64("doc_id"), groups).alias("chunk"),
        )
    )
    chunks = -(-(targets.agg(F.max("documents")).first()[0] or 0) // GROUP_ROWS)
    settled, level = None, 0
    while True:
        last = chunks <= 1
        rounded = stored(rows.groupBy("source", "chunk").applyInPandas(_rounding(seed + level, last), _ROUNDED), "rounded")
        done = rounded.where("chance in (0, 1)")
        settled = done if settled is None else settled.union(done)
        if last:
            break
        rows = rounded.where("chance not in (0, 1)").withColumn("chunk", F.floor(F.col("chunk") / GROUP_ROWS))
        chunks, level = -(-chunks // GROUP_ROWS), level + 1
    return settled.join(small, settled["source"].eqNullSafe(small["source"])).select(
        "doc_id", settled["source"], "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("bigint")).alias("copies")
    )


def mixed_sources_job(spark, data_dir: str) -> DataFrame:
    """How many words of each document of a data set the mix takes, repeats counted."""
    return copies_to_mix(read_table(spark, data_dir, "documents")).withColumn("taken", F.col("copies") * F.col("size"))


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents as often as the mix takes them; columns stay as they are.

    Rows that repeat a doc_id are taken alike, as often as the most wanted of them. Rows without one go.
    """
    copies = copies_to_mix(docs, seed).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    times = copies.select("doc_id", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")).alias("copy"))
    return docs.join(times, column(docs, "doc_id") == times["doc_id"]).select(*[column(docs, c) for c in docs.columns])
