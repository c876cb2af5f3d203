"""Connected components of a link table, by joins that no hot node can overload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.runtime import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (columns ``a``, ``b``); component is its smallest reachable id.

    Each round, every id and the id that it points at take the smallest label
    found across a link, then skip to their label's own label, so long chains
    halve. A label table has one row per id and is stored after each round,
    so every join shuffles both sides and splits a node with very many links.
    """
    both = stored(
        links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links"
    )
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("label"))
    labels, before = stored(labels, "labels"), None
    while True:
        # Labels only ever fall, so an unchanged sum means that none fell.
        total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels.select("id", F.col("label").alias("component"))
        before = total
        here, there = labels.toDF("a", "label_a"), labels.toDF("b", "label_b")
        across = both.join(there, "b").join(here, "a").where("label_b < label_a")
        offers = across.select(F.explode(F.array("a", "label_a")).alias("id"), F.col("label_b").alias("label"))
        lowered = stored(labels.union(offers).groupBy("id").agg(F.min("label").alias("label")), "labels")
        above = lowered.toDF("label", "next")
        labels = stored(lowered.join(above, "label").select("id", F.col("next").alias("label")), "labels")
