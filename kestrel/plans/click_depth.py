"""How many clicks each page of a link graph is from a start page.

Pages with one link in and one link out form chains that can only be followed
from end to end. Each chain is first replaced by one link of its length, found
by pointers that jump twice as far each time, so a chain of a thousand pages
takes ten jumps instead of a thousand rounds.

A breadth-first search then covers the remaining pages. In each round, one
distributed join takes the pages found last along the links that leave them.
Pages found are kept as one folder per round in the shared folder, so no round
repeats the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.topk import top_k
from kestrel.plans.graph import distinct_edges, in_link_counts, load_edges
from kestrel.runtime import broadcast_if_small, run_dir, stored


def most_linked_page(links: DataFrame) -> str | None:
    """The non-empty page with the most distinct sources, the smallest in code-point order among equals."""
    named = in_link_counts(links).filter(F.col("id") != "")
    best = top_k(named, [F.desc("in_links"), F.asc("id")], 1).first()
    return best and best["id"]


def chained_pages(links: DataFrame, start: str | None) -> DataFrame:
    """Each page but ``start`` with one distinct link in and one out, with the page ``head`` before its chain.

    ``steps`` is the number of links from ``head`` to the page. Pages whose chain
    closes to a ring have no page before it; their ``head`` is in the ring as well.
    """
    one_in = links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n"), F.min("src").alias("head")).filter("n = 1")
    one_out = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n")).filter("n = 1")
    chained = stored(one_in.join(one_out.select("id"), "id").filter(F.col("id") != F.lit(start)).select("id", "head"), "chained")
    inside = chained.select(F.col("id").alias("head"), F.lit(True).alias("inside"))
    pages = chained.join(inside, "head", "left").select(
        "id", "head", F.lit(1).cast("bigint").alias("steps"), F.coalesce("inside", F.lit(False)).alias("inside")
    )
    pages = stored(pages, "chained")
    # Only pages of rings are still inside a chain after this many jumps.
    for _ in range(chained.count().bit_length()):
        moving = pages.filter("inside")
        if moving.isEmpty():
            break
        jumps = pages.select(
            F.col("id").alias("head"), F.col("head").alias("to"), F.col("steps").alias("more"), F.col("inside").alias("still")
        )
        moved = moving.join(jumps, "head").select("id", "to", F.col("steps") + F.col("more"), "still")
        pages = stored(pages.filter("not inside").union(moved), "chained")
    return pages.select("id", "head", "steps")


def click_depth(edges: DataFrame, start: str | None = None) -> DataFrame:
    """Every page with ``clicks``, the least number of links from ``start``; null where no chain of links leads.

    ``start`` is by default the most linked page. There are about as many rounds
    as the farthest page is links away once chains count as one link, and each
    reads the links once.
    """
    spark = edges.sparkSession
    links = stored(distinct_edges(edges), "links")
    start = most_linked_page(links) if start is None else start
    pages = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))).distinct()

    chained = chained_pages(links, start)
    ends = links.join(chained.select(F.col("id").alias("dst")), "dst", "left_anti")
    ends = ends.join(chained.withColumnRenamed("id", "src"), "src", "left").select(
        F.coalesce("head", "src").alias("src"), "dst", (F.coalesce("steps", F.lit(0)) + 1).alias("length")
    )
    ends = stored(ends, "shortened-links")

    folder, number = run_dir(spark, "clicks"), 0
    found = pages.filter(F.col("id") == F.lit(start)).select("id", F.lit(0).cast("bigint").alias("clicks"))
    while True:
        found.write.parquet(f"{folder}/round={number}")
        newest = spark.read.schema("id string, clicks bigint").parquet(f"{folder}/round={number}")
        # A way of fewer but longer links may be found first, so a page can be found again with fewer clicks.
        reached = spark.read.schema("id string, clicks bigint").parquet(folder).groupBy("id").agg(F.min("clicks").alias("clicks"))
        if newest.isEmpty():
            break
        onward = ends.join(broadcast_if_small(newest.withColumnRenamed("id", "src")), "src")
        onward = onward.groupBy(F.col("dst").alias("id")).agg(F.min(F.col("clicks") + F.col("length")).alias("clicks"))
        known = reached.withColumnRenamed("clicks", "known")
        found = onward.join(known, "id", "left").filter("known is null or clicks < known").select("id", "clicks")
        number += 1
    along = chained.join(reached.withColumnRenamed("id", "head"), "head").select("id", F.col("clicks") + F.col("steps"))
    return pages.join(reached.union(along), "id", "left").select("id", F.col("clicks").cast("int").alias("clicks"))


def click_depth_job(spark: SparkSession, data_dir: str, start: str | None = None) -> DataFrame:
    return click_depth(load_edges(spark, data_dir), start)
