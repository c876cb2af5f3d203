"""Schema inference for JSON Lines, and validity at any depth, on made-up lines."""

from __future__ import annotations

import json
import random

import pytest

from kestrel.sources.json_lines import _parse_deep, parse_object, split_json_lines
from kestrel.sources.json_schema import exact_names, infer_schema, json_inferred_schema_job, save_inferred, type_name

LINES = [
    '{"a": 1, "b": 1, "c": [], "d": {"x": 1}, "e": null, "mixed": [1], "n": "1"}',
    '{"a": 2.5, "b": 7, "c": [], "d": {"y": [{"q": 1}, {"p": true}]}, "A": true, "mixed": {"k": 1}}',
    '{"f": [[], [null, 1]], "o": {}, "a.b `c`": "x", "caf\\u00e9": 1e3, "mixed": 1.5, "b": null}',
    '{"long": 123456789012345678901234567890, "n": "2020-01-01", "mixed": "t"}',
    "{'a': 1}", '{"z": 1} more', '{"z": 1', "[1]", "null", "", None, '{"z": NaN}', '{"z": 01}',
]
EXPECTED = [
    ("A", "boolean", 1), ("a", "double", 2), ("a.b `c`", "string", 1), ("b", "bigint", 2), ("c", "array<string>", 2), ("café", "double", 1),
    ("d", "struct<x:bigint,y:array<struct<p:boolean,q:bigint>>>", 2), ("e", "string", 0), ("f", "array<array<bigint>>", 1), ("long", "bigint", 1),
    ("mixed", "string", 4), ("n", "string", 2), ("o", "string", 1),
]


def _frame(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "value string")


def test_schema_is_the_same_in_any_partitioning(spark, tmp_path):
    for seed in range(3):
        lines = LINES * 2
        random.Random(seed).shuffle(lines)
        report = save_inferred(_frame(spark, lines).repartition(1 + 3 * seed), f"{tmp_path}/{seed}").collect()
        assert [tuple(r) for r in report] == [(name, i, kind, 2 * n) for i, (name, kind, n) in enumerate(EXPECTED, 1)]


def test_saved_table_has_every_valid_line(spark, tmp_path):
    save_inferred(_frame(spark, LINES), f"{tmp_path}/table")
    with exact_names(spark):
        rows = [r.asDict(recursive=True) for r in spark.read.parquet(f"{tmp_path}/table").collect()]
    assert len(rows) == 4
    first, second, third = (next(r for r in rows if r[k] == v) for k, v in (("n", "1"), ("A", True), ("a.b `c`", "x")))
    assert first["a"] == 1.0 and first["A"] is None and json.loads(first["mixed"]) == [1] and first["d"] == {"x": 1, "y": None}
    assert second["d"]["y"] == [{"p": None, "q": 1}, {"p": True, "q": None}] and json.loads(second["mixed"]) == {"k": 1}
    assert third["a.b `c`"] == "x" and third["café"] == 1000.0 and third["o"] == "{}" and third["mixed"] == "1.5"


def test_tables_without_keys(spark, tmp_path):
    for i, lines in enumerate(([], ["x", None], ["{}", "{}"])):
        assert save_inferred(_frame(spark, lines), f"{tmp_path}/{i}").collect() == []


def test_very_deep_lines_are_valid(spark):
    deep = '{"age": 5, "name": "n", "x": ' + "[" * 60_000 + "]" * 60_000 + "}"
    valid, invalid = split_json_lines(_frame(spark, [deep, deep[:-1]]))
    assert [tuple(r) for r in valid.select("age", "name").collect()] == [(5, "n")] and invalid.count() == 1
    schema, counts = infer_schema(_frame(spark, [deep]))
    assert counts == {"age": 1, "name": 1, "x": 1} and type_name(schema["x"].dataType).endswith("string" + ">" * 50)


def test_deep_parser_agrees_with_the_usual_one():
    rng = random.Random(4)
    parts = ["{", "}", "[", "]", ",", ":", '"a"', '"b\\n"', "1", "-0.5e3", "true", "null", " ", "01", '"', "NaN"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 7))) for _ in range(60_000)] + [x for x in LINES if x]
    accepted = 0
    for text in texts:
        usual = parse_object(text)
        try:
            deep = _parse_deep(text)
        except ValueError:
            deep = None
        assert (deep if isinstance(deep, dict) else None) == usual, text
        accepted += usual is not None
    assert accepted > 20


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_lines_have_three_columns(spark, sf001, odd_dir, folder):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    report = json_inferred_schema_job(spark, data_dir).collect()
    lines = [parse_object(r[0]) for r in spark.read.parquet(f"{data_dir}/person_json_lines.parquet").collect() if r[0]]
    counts = {key: sum(x is not None and x.get(key) is not None for x in lines) for key in ("age", "city", "name")}
    assert [tuple(r) for r in report] == [
        ("age", 1, "bigint", counts["age"]), ("city", 2, "string", counts["city"]), ("name", 3, "string", counts["name"])
    ]
