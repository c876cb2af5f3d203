"""The sink that writes one file per key."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from kestrel.sources.keyed_files import write_json_per_key


def _files(root) -> dict[str, list[str]]:
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            with open(os.path.join(folder, name), encoding="utf-8") as lines:
                found[os.path.relpath(os.path.join(folder, name), root)] = lines.read().split("\n")
    return found


def test_each_key_gets_one_sorted_file(spark, tmp_path):
    rows = [(k, i, None if i == 2 else f"é\n{i}") for k in range(300) for i in (3, 1, 2)]
    df = spark.createDataFrame(rows, "key int, place int, text string").repartition(9)
    write_json_per_key(df, f"{tmp_path}/out", F.concat(F.lit("user/"), "key"), ["place"])
    found = _files(tmp_path)
    assert set(found) == {f"out/user/{k}/part-00000.json" for k in range(300)}
    for k in range(300):
        *lines, end = found[f"out/user/{k}/part-00000.json"]
        assert end == "" and [json.loads(x) for x in lines] == [
            {"key": k, "place": 1, "text": "é\n1"}, {"key": k, "place": 2}, {"key": k, "place": 3, "text": "é\n3"}
        ]


def test_a_failing_task_leaves_nothing(spark, tmp_path):
    df = spark.range(200).withColumn("text", F.when(F.col("id") == 150, F.raise_error("stop").cast("string")))
    with pytest.raises(Exception, match="stop"):
        write_json_per_key(df, f"{tmp_path}/out", F.col("id").cast("string"), ["id"])
    assert os.listdir(tmp_path) == []


def test_existing_output_is_kept(spark, tmp_path):
    for i in range(2):
        df = spark.range(3).withColumn("run", F.lit(i))
        if i:
            with pytest.raises(Exception, match="exists"):
                write_json_per_key(df, f"{tmp_path}/out", F.lit("all"), ["id"])
        else:
            write_json_per_key(df, f"{tmp_path}/out", F.lit("all"), ["id"])
    assert _files(tmp_path) == {"out/all/part-00000.json": ['{"id":0,"run":0}', '{"id":1,"run":0}', '{"id":2,"run":0}', ""]}


def test_no_rows_make_an_empty_folder(spark, tmp_path):
    write_json_per_key(spark.range(0), f"{tmp_path}/out", F.lit("all"), ["id"])
    assert os.listdir(tmp_path) == ["out"] and os.listdir(tmp_path / "out") == []
