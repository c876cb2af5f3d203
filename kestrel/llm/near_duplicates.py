"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped candidates.

1. Each document gets 128 MinHash slots from a single hash of its shingles: a
   slot holds the smallest hash that falls in its bin. An empty bin copies a
   full one, drawn by a hash of the bin alone (optimal densification), so two
   sets agree in any slot with a probability equal to their similarity.
2. Documents with equal sets form one class, and only its smallest id goes on.
3. Four slots make a band. At a similarity of 0.75 two documents miss each
   other in all 32 bands about 5 times in a million.
4. In a bucket every document is compared with the smallest id alone, so
   candidates grow with the documents and not with the square of a bucket.
   Every link is confirmed on the full shingle sets.
5. A bucket whose documents are by then all connected is settled. In the
   others, documents of different components are compared too: small buckets
   pair by pair where the slots agree often enough, large ones in blocks that
   return no more links than they have documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.shingles import mix, shingle_sets
from kestrel.llm.tables import column, rows_with_id
from kestrel.runtime import broadcast_if_small, read_table, stored

SLOTS = 128
BAND_SLOTS = 4
SIMILARITY_PERCENT = 75
# Buckets up to this size are compared pair by pair, larger ones in blocks of BLOCK documents a side.
SMALL_BUCKET = 32
BLOCK = 512
# Slots that must agree before a pair's full sets are compared: five standard deviations below 0.75 of them.
AGREEING_SLOTS = 71

_BITS = np.uint64(64 - SLOTS.bit_length() + 1)
_BINS = np.arange(SLOTS, dtype=np.uint64)
# Row b: the order in which bin b looks for a full bin to copy.
_PROBES = np.argsort(mix(mix(_BINS + np.uint64(1))[:, None] + _BINS[None, :]), axis=1)

_SKETCH = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("print_a", pa.int64()), ("print_b", pa.int64()),
     ("bands", pa.list_(pa.int64()))]
)
_SETS = pa.schema([("doc_id", pa.int64()), ("shingles", pa.list_(pa.int64()))])


def minhash_slots(sets: list[np.ndarray]) -> np.ndarray:
    """The low 16 bits of each slot's smallest hash, for sorted non-empty sets; one row per set."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    cell = owner * SLOTS + (values >> _BITS).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    slots = np.zeros(len(sets) * SLOTS, np.uint16)
    full = np.zeros(len(sets) * SLOTS, bool)
    slots[cell[first]] = values[first].astype(np.uint16)
    full[cell[first]] = True
    slots, full = slots.reshape(-1, SLOTS), full.reshape(-1, SLOTS)
    row, empty = np.nonzero(~full)
    for part in np.array_split(np.arange(len(row)), len(row) // 50_000 + 1):
        r, probes = row[part], _PROBES[empty[part]]
        source = probes[np.arange(len(r)), full[r[:, None], probes].argmax(axis=1)]
        slots[r, empty[part]] = slots[r, source]
    return slots


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0] + [len(a) for a in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            sets = list(shingle_sets(part.column(1)))
            full = [s for s in sets if len(s)]
            bands = iter(minhash_slots(full).view(np.uint64) if full else [])
            none = np.zeros(0, np.uint64)
            prints = np.array(
                [[mix(s).sum(dtype=np.uint64), mix(s + np.uint64(1)).sum(dtype=np.uint64)] for s in sets], np.uint64
            ).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0]),
                 pa.array(prints[:, 1]), _lists([next(bands) if len(s) else none for s in sets])],
                schema=_SKETCH,
            )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            yield pa.RecordBatch.from_arrays([part.column(0), _lists(list(shingle_sets(part.column(1))))], schema=_SETS)


def _agreeing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        if len(pairs):
            a, b = (np.stack(pairs[c].to_numpy()).view(np.uint16) for c in ("bands_a", "bands_b"))
            yield pairs.loc[(a == b).sum(axis=1) >= AGREEING_SLOTS, ["a", "b"]]


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(a, "a").join(b, "b")
        .withColumn("shared", shared)
        .where(100 * F.col("shared") >= SIMILARITY_PERCENT * (F.size("set_a") + F.size("set_b") - F.col("shared")))
        .select("a", "b")
    )


def _block_links(docs: pd.DataFrame) -> pd.DataFrame:
    """Links that join different components among the documents of one block, without redundant ones."""
    docs = docs.drop_duplicates("id").reset_index(drop=True)
    ids, sizes = docs["id"].to_numpy(), docs["shingles"].map(len).to_numpy()
    _, code, count = np.unique(np.concatenate(docs["shingles"].to_numpy()), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(docs)), sizes)
    frequent = count > 1
    place = np.cumsum(frequent) - 1
    owner, code = owner[frequent[code]], place[code[frequent[code]]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    shared = np.zeros((len(docs), len(docs)), np.float32)
    width = 4096
    for start in range(0, int(frequent.sum()), width):
        lo, hi = np.searchsorted(code, [start, start + width])
        held = np.zeros((len(docs), width), np.float32)
        held[owner[lo:hi], code[lo:hi] - start] = 1
        shared += held @ held.T
    # A float32 count is exact up to 2^24 shared shingles.
    shared = shared.astype(np.int64)
    a, b = np.nonzero(np.triu(100 * shared >= SIMILARITY_PERCENT * (sizes[:, None] + sizes[None, :] - shared), 1))
    group = pd.factorize(docs["component"])[0]
    links = []
    for x, y in zip(a, b):
        if group[x] != group[y]:
            links.append((ids[x], ids[y]))
            group[group == group[y]] = group[x]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _unsettled_links(members: DataFrame, labels: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between documents that share a bucket but not yet a component."""
    key = ["band", "value"]
    placed = stored(
        members.join(labels, "id", "left").select(*key, "id", F.coalesce("component", "id").alias("component")), "placed"
    )
    mixed = stored(
        placed.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high").select(*key, "size"),
        "mixed",
    )
    rest = stored(placed.join(mixed, key), "unsettled")

    small = rest.where(F.col("size") <= SMALL_BUCKET)
    one = small.select(*key, F.col("id").alias("a"), F.col("component").alias("component_a"))
    two = small.select(*key, F.col("id").alias("b"), F.col("component").alias("component_b"))
    pairs = one.join(two, key).where("a < b and component_a != component_b").select("a", "b").distinct()
    bands = sketches.select("doc_id", "bands")
    likely = (
        pairs.join(bands.toDF("a", "bands_a"), "a").join(bands.toDF("b", "bands_b"), "b")
        .mapInPandas(_agreeing, "a bigint, b bigint")
    )

    sides = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), sides.cast("bigint")).cast("int")
    blocks = (
        rest.where(F.col("size") > SMALL_BUCKET)
        .select(*key, "id", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), sides - 1)).alias("other"))
        .select(*key, "id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .join(sets.withColumnRenamed("doc_id", "id"), "id")
        .groupBy(*key, "i", "j").applyInPandas(_block_links, "a bigint, b bigint")
    )
    return _similar(likely, sets).union(blocks)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept (it is the smallest id of its component).

    Reads ``doc_id`` and ``text``. Documents without a word are alone in their
    component. Rows that repeat a doc_id are one document and share its
    outcome. A row without a doc_id links with nothing and is kept.
    """
    texts = docs.select(column(docs, "doc_id").cast("bigint").alias("doc_id"), column(docs, "text").alias("text"))
    sketches = stored(texts.mapInArrow(_sketch, "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, bands array<bigint>"), "sketches")
    prints = ["print_a", "print_b", "n_shingles"]
    classes = stored(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*prints).agg(F.min("doc_id").alias("first")), "classes"
    )
    firsts = rows_with_id(sketches, classes.select("first")).dropDuplicates(["doc_id"])
    banded = firsts.select(F.col("doc_id").alias("id"), F.posexplode("bands").alias("band", "value"))
    shared = stored(
        banded.groupBy("band", "value").agg(F.min("id").alias("centre"), F.max("id").alias("last")).where("centre < last"),
        "buckets",
    )
    members = stored(banded.join(shared.drop("last"), ["band", "value"]), "members")

    ids = broadcast_if_small(members.select("id").distinct())
    sets = stored(rows_with_id(texts, ids).mapInArrow(_full_sets, "doc_id bigint, shingles array<bigint>").dropDuplicates(["doc_id"]), "shingles")
    star = members.where("id != centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(_similar(star, sets), "links")
    labels = connected_components(links)
    more = stored(_unsettled_links(members, labels, firsts, sets), "links")
    labels = connected_components(links.union(more))

    grouped = stored(
        classes.join(labels, classes["first"] == labels["id"], "left")
        .select(*prints, F.coalesce("component", "first").alias("component_id")),
        "groups",
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketches.join(grouped, prints, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicates_job(spark, data_dir: str) -> DataFrame:
    """Group the near-copies among all documents of a data set."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those that nearly repeat one with a smaller id; columns stay as they are."""
    repeats = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id")
    return rows_with_id(docs, repeats, anti=True)
