"""Token counts by source, language and tokenizer version, kept up to date by signed changes.

The counts are additive, so a change of the corpus is a small table of sums to
add: an inserted document counts +1 with its tokens, a deleted one -1, and a
revised one both, with its old and its new text. Each batch of changes is
reduced to one row per group and committed under its batch name exactly once: a
batch that is repeated after a crash changes nothing. Totals are the sum of the
committed batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import column
from kestrel.llm.token_ids import VOCABULARY, encoder, tokenizer_folder
from kestrel.sources.commits import commit_folder, commit_names, committed_folder

GROUP = ["source", "lang", "tokenizer"]
_COUNTED = "source string, lang string, sign int, tokens bigint"
_SUMS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def _counter(folder: str, vocabulary: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(folder, vocabulary)
        for batch in batches:
            tokens = [len(encoding.encode_to_numpy(text.as_py() or "")) for text in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tokens, pa.int64())], ["source", "lang", "sign", "tokens"])

    return count


def count_changes(changes: DataFrame, tokenizers: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """Sum signed changes (``source``, ``lang``, ``text``, ``sign``: 1 or -1) to one row per group.

    A null text has no tokens but still counts as a document; a null source or language is a group of its own.
    """
    rows = changes.select(
        column(changes, "source").cast("string").alias("source"), column(changes, "lang").cast("string").alias("lang"),
        column(changes, "sign").cast("int").alias("sign"), column(changes, "text").cast("string").alias("text"),
    )
    counted = rows.mapInArrow(_counter(tokenizer_folder(tokenizers), vocabulary), _COUNTED)
    return (
        counted.withColumn("tokenizer", F.lit(vocabulary)).groupBy(*GROUP)
        .agg(F.sum("sign").cast("bigint").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).cast("bigint").alias("tokens"))
    )


def commit_changes(
    spark: SparkSession, table: str, batch: str, changes: DataFrame, tokenizers: str | None = None, vocabulary: str = VOCABULARY
) -> bool:
    """Add a batch of changes to the counts in folder ``table``; False if a batch of this name is already in."""
    if batch in commit_names(spark, table):
        return False
    folder = f"changes-{uuid.uuid4().hex}"
    count_changes(changes, tokenizers, vocabulary).write.parquet(f"{table.rstrip('/')}/{folder}")
    return commit_folder(spark, table, batch, folder)


def token_totals(spark: SparkSession, table: str) -> DataFrame:
    """documents and tokens per source, language and tokenizer over all committed batches; empty groups are left out."""
    folders = [committed_folder(spark, table, name) for name in commit_names(spark, table)]
    changes = spark.read.schema(_SUMS).parquet(*folders) if folders else spark.createDataFrame([], _SUMS)
    return (
        changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents != 0 or tokens != 0")
    )
