"""Convert a folder of CSV tables to JSON Lines and report what was written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.ratings import csv_to_json


def column_report(rows: DataFrame, table_name: str) -> DataFrame:
    """Per text column of ``rows``: all rows, those with a value, and the code points of those values."""
    columns = [(name, F.col("`" + name.replace("`", "``") + "`")) for name in rows.columns]
    totals = [F.count(F.lit(1)).alias("row_count")]
    for i, (_, value) in enumerate(columns):
        totals.append(F.count(value).alias(f"values_{i}"))
        totals.append(F.coalesce(F.sum(F.char_length(value)), F.lit(0)).cast("bigint").alias(f"chars_{i}"))
    lines = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.col("row_count"),
            F.col(f"values_{i}").alias("value_count"),
            F.col(f"chars_{i}").alias("char_count"),
        )
        for i, (name, _) in enumerate(columns)
    ]
    return rows.agg(*totals).select(F.inline(F.array(*lines)))


def csv_tables_to_json(spark: SparkSession, csv_paths: dict[str, str], json_root: str, **options) -> DataFrame:
    """Write each CSV table as JSON Lines under ``json_root/<table name>`` and report its columns.

    ``csv_paths`` maps table names to CSV files with a header. Values stay
    text, null fields are omitted, and earlier output is replaced. The report is
    taken from the written lines. ``options`` go to the CSV reader.
    """
    reports = [
        column_report(csv_to_json(spark, path, f"{json_root}/{name}", mode="overwrite", **options), name)
        for name, path in csv_paths.items()
    ]
    return reduce(DataFrame.unionByName, reports)
