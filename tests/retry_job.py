"""Runs numbering and global ordering while the first attempt of some tasks fails.

Started in its own process by test_task_retries.py, because task retries need
a session created with a retry count.
"""

from __future__ import annotations

import json
import sys
import tempfile

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from kestrel.operators.numbering import numbered_text, with_sorted_positions
from kestrel.plans.graph import page_rank, parse_edges


@F.pandas_udf(BooleanType())
def fail_first_attempt(values: pd.Series) -> pd.Series:
    # A made-up task failure for the test: even partitions fail once.
    ctx = TaskContext.get()
    if ctx.attemptNumber() == 0 and ctx.partitionId() % 2 == 0:
        raise RuntimeError("injected task failure")
    return pd.Series([True] * len(values))


def main(folder: str) -> None:
    spark = (
        SparkSession.builder.master("local[4,3]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.files.maxPartitionBytes", "3000")
        .getOrCreate()
    )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="retry-ckpt-"))
    numbered = numbered_text(spark, folder).filter(fail_first_attempt(F.col("value")))
    lines = [(r.id, r.value) for r in numbered.collect()]
    rows = spark.range(2000).select((F.col("id") * 7919 % 1000).alias("k"), (F.col("id") % 3).alias("g"))
    rows = rows.filter(fail_first_attempt(F.col("k")))
    placed = with_sorted_positions(rows, [F.asc("g"), F.desc("k")])
    positions = [(r.position, r.g, r.k) for r in placed.collect()]
    edge_lines = spark.createDataFrame([(f"p{i % 50} p{i * 13 % 50}",) for i in range(400)], "value string")
    edges = parse_edges(edge_lines.repartition(4).filter(fail_first_attempt(F.col("value"))))
    ranks = {r.id: r.rank for r in page_rank(spark, edges, rounds=4, save_every=2).collect()}
    print(json.dumps({"lines": lines, "positions": positions, "ranks": ranks}))


if __name__ == "__main__":
    main(sys.argv[1])
