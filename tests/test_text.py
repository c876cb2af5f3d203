"""Text-table jobs against their expected-result SQL, plus tokenizer edge cases."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from table_checks import assert_same_rows, duckdb_rows, spark_rows
from kestrel.plans import text as tx

ORACLE_CASES = [
    (tx.line_count_job, tx.LINE_COUNT_SQL),
    (tx.line_numbers_job, tx.LINE_NUMBERS_SQL),
    (tx.preview_lines_job, tx.PREVIEW_LINES_SQL),
    (tx.word_count_job, tx.WORD_COUNT_SQL),
    (tx.tokenize_lines_job, tx.TOKENIZE_LINES_SQL),
    (tx.top_words_job, tx.TOP_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duckdb_rows(sf001, sql))


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_odd_tables_match_expected_sql(spark, odd_dir, job, sql):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duckdb_rows(odd_dir, sql))


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_tokens(spark):
    got = [r.value for r in tx.words(_lines(spark, ["a  b "])).collect()]
    assert got == ["a", "", "b"]
    assert [r.value for r in tx.words(_lines(spark, [" a"])).collect()] == ["", "a"]
    assert [r.value for r in tx.words(_lines(spark, [""])).collect()] == [""]
    assert tx.words(_lines(spark, ["   "])).count() == 0
    assert [r.value for r in tx.words(_lines(spark, ["a\tb c"])).collect()] == ["a\tb", "c"]


def test_upper_lines_full_mapping(spark, sf001):
    assert tx.upper_lines(_lines(spark, ["straße\tx"])).first().value == "STRASSE\tX"
    got = [r.value for r in tx.upper_lines_job(spark, sf001).collect()]
    con = duckdb.connect()
    want = [v.upper() for (v,) in con.execute(f"SELECT value FROM '{sf001}/word_lines.parquet'").fetchall()]
    assert sorted(got) == sorted(want)


def _true_counts(sf001):
    return Counter(v for (v,) in duckdb_rows(sf001, f"SELECT unnest({tx.TOKENS_OF_VALUE}) FROM word_lines"))


def test_heavy_hitters_meet_their_bounds(spark, sf001):
    truth = _true_counts(sf001)
    n = sum(truth.values())
    got = {r.value: r["count"] for r in tx.approx_top_words_job(spark, sf001).collect()}
    for word, count in truth.items():
        if count >= 0.002 * n:
            assert word in got
        if count < 0.001 * n:
            assert word not in got
    for word, count in got.items():
        assert abs(count - truth[word]) <= 0.0005 * n


def test_distinct_words_within_two_percent(spark, sf001):
    exact = len(_true_counts(sf001))
    est = tx.approx_distinct_words_job(spark, sf001).first().words
    assert abs(est - exact) <= 0.02 * exact
