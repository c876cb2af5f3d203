"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors of one label again and again: a random direction,
cut at the median of the vectors' projections. Vectors close to a cut go to
both sides, so near-copies rarely part, and a pair parted in one tree meets in
another. All trees grow together, one level at a time over the whole table,
until no node holds more than LEAF vectors. Vectors are compared by exact cosine
within leaves, and a pair that shares several leaves counts in the first one.

Equal vectors are one vector with a count. A dense cluster that no cut can
divide stays one large leaf and is compared in blocks, so no task holds it whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.tables import column
from kestrel.runtime import read_table, stored

MIN_COSINE = 0.98
TREES = 4
LEAF = 1000
# Vectors go to both sides within this many typical projected distances of the farthest linked pair.
SPILL = 1.0
# A node whose part keeps more than this share of its vectors cannot be divided further.
STUCK = 0.85

_NODE = "id bigint, copies bigint, vector array<double>, node bigint, parent_size bigint"


def _vectors(embeddings: DataFrame) -> DataFrame:
    """Distinct usable vectors of each label: their smallest id, number of copies and a key for their copies."""
    vector = F.col("vector")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists(vector, lambda x: x != 0)
    return embeddings.select(
        column(embeddings, "vec_id").cast("bigint").alias("vec_id"), column(embeddings, "label").cast("string").alias("label"),
        column(embeddings, "embedding").cast("array<double>").alias("vector"),
    ).select(
        "vec_id", "label", "vector",
        F.when(usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.sha2(F.to_json(F.struct("label", "vector")).cast("binary"), 256)).alias("copy_key"),
    )


def _project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        projection = np.zeros(len(batch))
        for node, rows in batch.groupby("node", sort=False).indices.items():
            vectors = np.stack(batch["vector"].to_numpy()[rows])
            direction = np.random.default_rng(node & (2**63 - 1)).standard_normal(vectors.shape[1])
            projection[rows] = vectors @ (direction / np.linalg.norm(direction)) / np.linalg.norm(vectors, axis=1)
        yield batch.assign(projection=projection)


def _split(nodes: DataFrame) -> DataFrame:
    """The vectors of each node in its two parts, those near the cut in both."""
    projected = stored(nodes.mapInPandas(_project, _NODE + ", projection double"), "projected")
    cuts = stored(
        projected.groupBy("node").agg(F.percentile_approx("projection", 0.5, 1000).alias("cut"), F.count(F.lit(1)).alias("size")), "cuts"
    )
    margin = SPILL * (2 - 2 * MIN_COSINE) ** 0.5 / F.sqrt(F.size("vector"))
    away = F.col("projection") - F.col("cut")
    sides = F.when(away < -margin, F.array(F.lit(0))).when(away > margin, F.array(F.lit(1))).otherwise(F.array(F.lit(0), F.lit(1)))
    return (
        projected.join(cuts, "node").select("id", "copies", "vector", "node", F.col("size").alias("parent_size"), F.explode(sides).alias("side"))
        .select("id", "copies", "vector", F.xxhash64("node", "side").alias("node"), "parent_size")
    )


def _leaves(vectors: DataFrame) -> DataFrame:
    """(id, copies, vector, node, size) of every leaf of every tree that each vector is in."""
    tree = F.explode(F.sequence(F.lit(1), F.lit(TREES)))
    nodes = vectors.select("id", "copies", "vector", "label", tree.alias("tree")).select(
        "id", "copies", "vector", F.xxhash64("label", F.size("vector"), "tree").alias("node"), F.lit(None).cast("bigint").alias("parent_size")
    )
    leaves = None
    while True:
        nodes = stored(nodes, "nodes")
        sizes = stored(nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size")), "node-sizes")
        sized = nodes.join(sizes, "node")
        done = (F.col("size") <= LEAF) | F.coalesce(F.col("size") > STUCK * F.col("parent_size"), F.lit(False))
        level = sized.where(done).select("id", "copies", "vector", "node", "size")
        leaves = level if leaves is None else leaves.union(level)
        nodes = stored(sized.where(~done).select("id", "copies", "vector", "node", "parent_size"), "nodes")
        if nodes.isEmpty():
            return leaves
        nodes = _split(nodes)


def _compare(leaf: pd.DataFrame) -> pd.DataFrame:
    """Per vector: the copies of others that it links with here for the first time, and the smallest id that it reaches."""
    ids, copies, here = leaf["id"].to_numpy(), leaf["copies"].to_numpy(), leaf["node"].iloc[0]
    vectors = np.stack(leaf["vector"].to_numpy())
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = vectors @ vectors.T >= MIN_COSINE
    np.fill_diagonal(linked, False)
    if leaf["i"].iloc[0] != leaf["j"].iloc[0]:
        linked &= leaf["own"].to_numpy()[:, None] != leaf["own"].to_numpy()[None, :]
    reached = ids.copy()
    while True:
        lower = np.minimum(reached, np.where(linked, reached[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == reached).all():
            break
        reached = lower
    # Pairs that share a leaf with a smaller number have been counted there.
    others = leaf["leaves"].map(lambda nodes: [n for n in nodes if n < here])
    owner = np.repeat(np.arange(len(leaf)), others.map(len))
    if len(owner):
        names, code = np.unique(np.concatenate([np.asarray(o, np.int64) for o in others]), return_inverse=True)
        member = np.zeros((len(leaf), len(names)), np.float32)
        member[owner, code] = 1
        linked &= member @ member.T == 0
    links = linked @ copies
    rows = (links > 0) | (reached != ids)
    return pd.DataFrame({"id": ids[rows], "links": links[rows], "reached": reached[rows]})


def similar_embeddings(embeddings: DataFrame) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept (it is the smallest id of its component).

    Reads ``vec_id``, ``embedding`` and ``label``. Two vectors link when their
    labels are equal and their cosine is at least 0.98. A vector that is null,
    zero or has null or non-finite components links with nothing, as does one
    without a label or an id, or of another length. Rows that repeat a vec_id
    count as copies of each other.
    """
    rows = stored(_vectors(embeddings), "vectors")
    distinct = stored(
        rows.where("copy_key is not null").groupBy("copy_key")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")),
        "distinct-vectors",
    )
    leaves = stored(_leaves(distinct), "leaves")
    shared = leaves.groupBy("id").agg(F.sort_array(F.collect_list("node")).alias("leaves"))
    sides = F.ceil(F.col("size") / LEAF).cast("int")
    own = F.pmod(F.xxhash64("id"), sides.cast("bigint")).cast("int")
    found = stored(
        leaves.join(shared, "id")
        .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), sides - 1)).alias("other"))
        .select("id", "copies", "vector", "node", "leaves", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .groupBy("node", "i", "j").applyInPandas(_compare, "id bigint, links bigint, reached bigint"),
        "links",
    )
    components = connected_components(found.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    summary = stored(
        distinct.select("copy_key", "id", "copies").join(links, "id", "left").join(components, "id", "left")
        .select("copy_key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")),
        "summary",
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(summary, "copy_key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def similar_embeddings_job(spark, data_dir: str) -> DataFrame:
    """Group the near-copies among all embeddings of a data set."""
    return similar_embeddings(read_table(spark, data_dir, "embeddings"))
