"""Turn a documents table into packed training sequences.

Each stage takes the documents that the one before it kept. All but the last
return the columns of documents:

1. quality rules: texts that fail the rules or lie far from their group go;
2. line dedup: lines that other documents hold too stay only in the first one;
3. near-duplicates: one document of each group of near-copies stays;
4. mixing: documents are repeated or left out to bring sources to their weights;
5. packing: the rest is tokenized and packed into sequences of equal length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.mixing import mix_sources
from kestrel.llm.near_duplicates import drop_near_duplicates
from kestrel.llm.packing import pack_documents
from kestrel.llm.repeated_lines import without_repeated_lines
from kestrel.llm.text_outliers import without_outliers
from kestrel.runtime import read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_outliers(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of a data set; each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
