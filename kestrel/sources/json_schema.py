"""Infer one schema for a JSON Lines table from all its lines.

Each task notes which kinds of value it saw at which place of the objects: a number
at ``price``, an object at ``items[]``. Spark adds the notes up, and types are
decided only from the sums. So the schema is the same in any order and partitioning
of the lines, and what reaches the driver grows with the schema, not with the table.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, DoubleType, LongType, StringType, StructField, StructType,
)

from kestrel.runtime import run_dir, stored
from kestrel.sources.json_lines import is_json_object, parse_json_fields, parse_object

# The notes are taken on executors, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A step from an array to its elements; other steps are "." and a key.
ELEMENT = "[]"
# What lies deeper than this is kept as JSON text.
MAX_DEPTH = 50
_NOTES_HELD = 100_000
_SCALARS = {"bigint": LongType(), "double": DoubleType(), "boolean": BooleanType(), "string": StringType()}


def _kind(value) -> str:
    for kind, types in (("object", dict), ("array", list), ("string", str), ("boolean", bool), ("bigint", int), ("double", float)):
        if isinstance(value, types):
            return kind
    return "null"


def _notes(text: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """(place, kind) of every value in a valid line."""
    waiting = [((), parse_object(text))]
    while waiting:
        place, value = waiting.pop()
        kind = _kind(value)
        if kind in ("object", "array") and len(place) > MAX_DEPTH:
            kind = "string"
        yield place, kind
        if kind == "object":
            # A lone half of a surrogate pair can't be stored; Spark's own reader puts a question mark too.
            waiting += [((*place, "." + key.encode("utf-8", "replace").decode()), inner) for key, inner in value.items()]
        elif kind == "array":
            waiting += [((*place, ELEMENT), inner) for inner in value]


def _noted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter = Counter()

    def counted() -> pd.DataFrame:
        rows = [(list(place), kind, n) for (place, kind), n in counts.items()]
        counts.clear()
        return pd.DataFrame(rows, columns=["place", "kind", "n"])

    for batch in batches:
        for text in batch["value"]:
            if text is not None and parse_object(text) is not None:
                counts.update(_notes(text))
            if len(counts) > _NOTES_HELD:
                yield counted()
    yield counted()


def _decided(notes: dict, place: tuple[str, ...]) -> DataType:
    """The type that fits all values seen at ``place``; a mixture of unlike kinds is text."""
    kinds, steps = notes[place]
    seen = set(kinds) - {"null"}
    if seen == {"bigint", "double"}:
        return DoubleType()
    if seen == {"object"} and steps:
        return StructType([StructField(step[1:], _decided(notes, (*place, step))) for step in sorted(steps)])
    if seen == {"array"}:
        return ArrayType(_decided(notes, (*place, ELEMENT)) if steps else StringType())
    return _SCALARS.get(seen.pop(), StringType()) if len(seen) == 1 else StringType()


def infer_schema(lines: DataFrame, column: str = "value") -> tuple[StructType, dict[str, int]]:
    """The schema of the JSON objects in ``lines``, and how many lines have a value other than null for each key.

    Lines that are not exactly one JSON object don't count. Whole numbers are
    bigint, other numbers double, also where both occur. Objects are structs
    with every key ever seen, in code point order. Null fits every type.
    Anything else that is mixed is string, and so are keys that are always null,
    elements of arrays that are always empty, and objects that never have a key.
    """
    seen = lines.select(F.col(column).cast("string").alias("value")).mapInPandas(_noted, "place array<string>, kind string, n bigint")
    notes: dict = {(): ({}, set())}
    for place, kind, n in stored(seen.groupBy("place", "kind").agg(F.sum("n").alias("n")), "json-notes").collect():
        notes.setdefault(tuple(place), ({}, set()))[0][kind] = n
    for place in list(notes):
        if place:
            notes[place[:-1]][1].add(place[-1])
    schema = _decided(notes, ())
    counts = {step[1:]: sum(n for kind, n in notes[(step,)][0].items() if kind != "null") for step in notes[()][1]}
    return schema if isinstance(schema, StructType) else StructType([]), counts


@contextmanager
def exact_names(spark: SparkSession):
    """Within it, columns whose names differ only in case are different columns."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def save_inferred(lines: DataFrame, path: str, column: str = "value") -> DataFrame:
    """Save the valid lines as a Parquet table with the inferred columns, and report these.

    The report has column_name, position (from 1, in code point order),
    data_type and value_count. Where a line lacks a key, the column is null;
    columns of mixed values hold their JSON text. Without any key there is
    nothing to save. Where names differ only in case, read the table within
    ``exact_names``. Fails if ``path`` exists.
    """
    spark = lines.sparkSession
    schema, counts = infer_schema(lines, column)
    if schema.fields:
        with exact_names(spark):
            valid = lines.select(F.col(column).cast("string").alias("value")).where(is_json_object("value"))
            valid.select(parse_json_fields(F.col("value"), schema).alias("r")).select("r.*").write.parquet(path)
    rows = [(f.name, i, type_name(f.dataType), counts[f.name]) for i, f in enumerate(schema.fields, 1)]
    return spark.createDataFrame(rows, "column_name string, position int, data_type string, value_count bigint")


def type_name(kind: DataType) -> str:
    """A type as in ``array<struct<key:bigint>>``, however many keys it has."""
    if isinstance(kind, StructType):
        return f"struct<{','.join(f'{f.name}:{type_name(f.dataType)}' for f in kind.fields)}>"
    return f"array<{type_name(kind.elementType)}>" if isinstance(kind, ArrayType) else kind.simpleString()


def json_inferred_schema_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Save the JSON people of a data set under inferred columns, and report these."""
    lines = spark.read.parquet(f"{data_dir.rstrip('/')}/person_json_lines.parquet")
    return save_inferred(lines, target or run_dir(spark, "inferred-json"))
