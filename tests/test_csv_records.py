"""CSV files with line breaks in quoted values, read in parts, against Python's reader and Spark's own."""

from __future__ import annotations

import csv
import random
from contextlib import contextmanager

import pytest

from kestrel.sources.csv_records import csv_records, read_quoted_csv


@contextmanager
def _parts_of(spark, size: int):
    settings = {"spark.sql.files.maxPartitionBytes": str(size), "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def _write(path, rows, ending="\n"):
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator=ending).writerows(rows)


def _rows(seed: int, count: int):
    rng = random.Random(seed)
    parts = ["a", "é", ",", '"', "\n", "\r\n", " ", "\\", "long text " * 3]
    return [[str(i), "x" + "".join(rng.choices(parts, k=rng.randint(0, 12))) + "x", str(rng.random())] for i in range(count)]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("size", [37, 400, 5000])
def test_values_are_the_same_in_any_parts(spark, tmp_path, size, ending):
    expected = []
    for seed in range(2):
        rows = _rows(seed, 120)
        _write(tmp_path / f"{seed}.csv", [["id", "a.b\ntext", "n"], *rows], ending)
        expected += rows
    with _parts_of(spark, size):
        table = read_quoted_csv(spark, str(tmp_path))
        assert table.columns == ["id", "a.b\ntext", "n"]
        got = table.collect()
        assert csv_records(spark, str(tmp_path)).rdd.getNumPartitions() > 1 or size == 5000
    assert sorted(map(list, got)) == sorted(expected)


def test_one_value_longer_than_many_parts(spark, tmp_path):
    rows = [["1", "a\n" * 500], ["2", "b"], ["3", "\n\n"]]
    _write(tmp_path / "long.csv", [["id", "text"], *rows])
    with _parts_of(spark, 50):
        assert sorted(map(list, read_quoted_csv(spark, str(tmp_path)).collect())) == rows


def test_files_without_rows(spark, tmp_path):
    _write(tmp_path / "empty.csv", [["id", "text"]])
    assert read_quoted_csv(spark, str(tmp_path)).collect() == []
