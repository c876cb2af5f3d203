"""Jobs give the same rows from CSV and text files as from Parquet tables."""

from __future__ import annotations

import os
import shutil

import duckdb
import pyarrow.parquet as pq

from kestrel.plans import graph, movies, people, text
from table_checks import spark_rows


def _as_csv(source: str, folder, name: str) -> None:
    duckdb.connect().execute(f"COPY (SELECT * FROM '{source}/{name}.parquet') TO '{folder}/{name}.csv' (HEADER, QUOTE '\"')")


def _as_text(source: str, folder, name: str) -> None:
    lines = pq.read_table(f"{source}/{name}.parquet")["value"].to_pylist()
    (folder / f"{name}.txt").write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def test_movie_jobs_read_csv(spark, sf0001, tmp_path):
    for name in ("movies", "ratings", "movie_links"):
        _as_csv(sf0001, tmp_path, name)
    for job in (movies.user_top_movies_job, movies.movie_rating_stats_job):
        assert sorted(spark_rows(job(spark, str(tmp_path)))) == sorted(spark_rows(job(spark, sf0001)))


def test_graph_and_people_jobs_read_text(spark, sf0001, tmp_path):
    _as_text(sf0001, tmp_path, "link_lines")
    _as_text(sf0001, tmp_path, "people_lines")
    _as_csv(sf0001, tmp_path, "accounts")
    for job in (graph.distinct_edges_job, people.people_profile_job, people.people_accounts_job):
        assert sorted(spark_rows(job(spark, str(tmp_path))), key=str) == sorted(spark_rows(job(spark, sf0001)), key=str)


def test_a_preview_opens_only_the_first_files(spark, tmp_path):
    folder = tmp_path / "word_lines.parquet"
    lines = spark.range(50).selectExpr("concat('line ', id) AS value", "TIMESTAMP_NTZ '2026-03-01 00:00:00' AS received_at")
    parts = str(tmp_path / "parts")
    lines.coalesce(1).write.option("maxRecordsPerFile", 10).parquet(parts)
    os.mkdir(folder)
    for i, name in enumerate(sorted(n for n in os.listdir(parts) if n.endswith(".parquet"))):
        shutil.copy(f"{parts}/{name}", folder / f"part {i}.parquet")
    # The last file is damaged on purpose: reading it would fail.
    (folder / "part 4.parquet").write_bytes(b"damaged")
    got = spark_rows(text.preview_lines_job(spark, str(tmp_path), 15))
    assert sorted(r[:2] for r in got) == [(i, f"line {i - 1}") for i in range(1, 16)]
