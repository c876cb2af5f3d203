"""People-record jobs against their expected-result SQL, plus parsing edge cases."""

from __future__ import annotations

import pytest

from pyspark.sql.types import LongType, StringType, StructField, StructType

from kestrel.plans.people import conform_by_position
from kestrel.sources.json_lines import split_json_lines
from table_checks import assert_same_rows, duckdb_rows, spark_rows
from kestrel.operators.numbering import numbered_parquet, numbered_text
from kestrel.plans import people as pp

ORACLE_CASES = [
    (pp.numbered_people_job, pp.NUMBERED_PEOPLE_SQL),
    (pp.adults_job, pp.ADULTS_SQL),
    (pp.people_accounts_job, pp.PEOPLE_ACCOUNTS_SQL),
    (pp.age_stats_job, pp.AGE_STATS_SQL),
    (pp.age_histogram_job, pp.AGE_HISTOGRAM_SQL),
    (pp.age_sum_of_squares_job, pp.AGE_SUM_OF_SQUARES_SQL),
    (pp.people_profile_job, pp.PEOPLE_PROFILE_SQL),
    (pp.people_dataframes_job, pp.PEOPLE_DATAFRAMES_SQL),
    (pp.people_json_load_job, pp.PEOPLE_JSON_LOAD_SQL),
    (pp.people_json_quarantine_job, pp.PEOPLE_JSON_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duckdb_rows(sf001, sql))


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_odd_tables_match_expected_sql(spark, odd_dir, job, sql):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duckdb_rows(odd_dir, sql))


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_record_parsing(spark):
    rows = pp.parse_people(_lines(spark, ["Ada, 21", "\tBo ,+7,x", "Cy,034"])).collect()
    assert [(r.name, r.age) for r in rows] == [("Ada", 21), ("Bo", 7), ("Cy", 34)]
    assert pp.adults(pp.parse_people(_lines(spark, ["Ada, 21", "Bo, 22"]))).count() == 1


@pytest.mark.parametrize("line", ["Ada", "Ada,", "Ada, 29.5", "", "Ada, 3000000000"])
def test_bad_age_fails(spark, line):
    with pytest.raises(Exception, match="people line without an integer age"):
        pp.parse_people(_lines(spark, [line])).collect()


def test_long_age_accepts_large_values(spark):
    row = pp.parse_people(_lines(spark, ["Ada, 3000000000"]), age_type="long").first()
    assert row.age == 3_000_000_000


def test_json_validity_is_strict(spark):
    # Made-up JSON lines, some deliberately broken.
    values = [
        '{"name":"a","age":1}',
        "{'name':'a'}",
        '{"name":"a"} x',
        '{"name":"a"',
        '  {"age": 3000000000, "name":"\\u00e9"}  ',
        "[1]",
        '{"name":"a"}{"x":1}',
        '{"age": NaN}',
        '{"name":"b","age":null,"city":"x"}',
    ]
    valid, invalid = pp.people_json(_lines(spark, values))
    assert sorted(spark_rows(valid), key=str) == sorted([(1, "a"), (3_000_000_000, "é"), (None, "b")], key=str)
    assert sorted(r.value for r in invalid.collect()) == sorted(
        ["{'name':'a'}", '{"name":"a"} x', '{"name":"a"', "[1]", '{"name":"a"}{"x":1}', '{"age": NaN}']
    )


def test_numbering_does_not_depend_on_splits(spark, tmp_path):
    path = str(tmp_path / "lines")
    values = [f"line {i}" for i in range(50_000)]
    spark.createDataFrame([(v,) for v in values], "value string").coalesce(1).write.text(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        numbered = numbered_text(spark, path)
        assert numbered.rdd.getNumPartitions() >= 1
        got = sorted(spark_rows(numbered))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i + 1, v) for i, v in enumerate(values)]


def test_numbering_orders_files_by_path(spark, tmp_path):
    for name, rows in [("b.parquet", ["b1", "b2"]), ("a.parquet", ["a1", "a2", "a3"])]:
        spark.createDataFrame([(v,) for v in rows], "value string").coalesce(1).write.parquet(str(tmp_path / "t" / name))
    got = sorted(spark_rows(numbered_parquet(spark, str(tmp_path / "t" / "*"), ["value"])))
    assert got == [(1, "a1"), (2, "a2"), (3, "a3"), (4, "b1"), (5, "b2")]


def test_empty_people(spark):
    empty = pp.parse_people(_lines(spark, []))
    assert pp.age_sum_of_squares(empty).first()[0] == 0
    assert tuple(pp.age_stats(empty).first()) == (None, None, None)


def test_text_numbering_orders_files_by_path(spark, tmp_path):
    folder = tmp_path / "texts"
    folder.mkdir()
    (folder / "b.txt").write_text("".join(f"b{i}\n" for i in range(3000)))
    (folder / "a.txt").write_text("".join(f"a{i}\n" for i in range(2000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        got = sorted(spark_rows(numbered_text(spark, str(folder))))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [f"a{i}" for i in range(2000)] + [f"b{i}" for i in range(3000)]
    assert got == [(i + 1, v) for i, v in enumerate(want)]


def test_json_numbers_of_any_length_are_valid(spark):
    line = '{"name": "Ada", "age": 36, "id": ' + "7" * 5000 + "}"
    valid, invalid = split_json_lines(spark.createDataFrame([(line,)], "value string"))
    assert spark_rows(valid) == [(36, "Ada")]
    assert invalid.count() == 0


def test_required_fields_are_declared_without_nulls(spark):
    schema = StructType([StructField("name", StringType()), StructField("age", LongType(), nullable=False)])
    bound = conform_by_position(spark.createDataFrame([("Ada", 36)], "a string, b int"), schema)
    assert not bound.schema["age"].nullable
    assert spark_rows(bound) == [("Ada", 36)]
