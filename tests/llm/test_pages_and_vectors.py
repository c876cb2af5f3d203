"""Web archives and embeddings: exact round trips and brute-force comparison."""

from __future__ import annotations

import gzip
import hashlib
import io

import numpy as np

from kestrel.llm.similar_embeddings import similar_embeddings
from kestrel.llm.warc import archive_pages, archived_pages, records, register_warc


def test_archives_return_every_page(spark, tmp_path):
    long = "é" * 600
    rows = [(1, "http://a.example/\r\nX: y", long), (2, None, long), (3, "u", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    register_warc(spark)
    archive_pages(pages, str(tmp_path / "archive"))
    # What a failed task leaves is not on the list of files.
    (tmp_path / "archive" / "part-left.warc").write_bytes(b"WARC/1.1\r\nWARC-Type: resp")
    got = {r["page_id"]: tuple(r)[1:] for r in archived_pages(spark, str(tmp_path / "archive")).collect()}
    payload = lambda html: ((html or "").encode(), hashlib.sha1((html or "").encode()).hexdigest())
    assert got == {
        i: (len(payload(html)[0]), payload(html)[1], *(("revisit", 3) if i in (1, 2) else ("response", None))) for i, _, html in rows
    }
    only = spark.read.format("warc").load(str(tmp_path / "archive")).where("record_type = 'revisit' and target_uri like 'http:%'")
    assert [r["target_uri"] for r in only.collect()] == ["http://a.example/%0D%0AX: y"]


def test_empty_archive(spark, tmp_path):
    register_warc(spark)
    archive_pages(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path / "none"))
    assert archived_pages(spark, str(tmp_path / "none")).count() == 0


def test_compressed_records_are_passed_over():
    record = lambda kind, body: b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (kind, len(body), body)
    data = b"".join(gzip.compress(r) for r in (record(b"warcinfo", b"x" * 5000), record(b"response", b"WARC/1.0\r\nbody")))
    found = list(records(gzip.open(io.BytesIO(data)), [], True))
    assert [(h["warc-type"], len(p)) for h, p in found] == [("warcinfo", 5000), ("response", 14)]


def test_similar_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((300, 16))
    vectors = [c + rng.standard_normal(16) * 0.08 for c in centres for _ in range(8)]
    # A dense cluster larger than a leaf, and copies of one vector.
    vectors += [centres[0] + rng.standard_normal(16) * 0.02 for _ in range(1300)] + [centres[1]] * 50
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    n = len(rows)
    rows += [(n, None, 0), (n + 1, [0.0] * 16, 0), (n + 2, [float("nan")] * 16, 0), (n + 3, rows[0][1], None), (n + 4, [1.0, None], 0)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    parity = np.arange(n) % 2
    linked = (unit @ unit.T >= 0.98) & (parity[:, None] == parity[None, :])
    np.fill_diagonal(linked, False)
    got = {r["vec_id"]: r for r in similar_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    links = np.array([got[i]["n_links"] for i in range(n)])
    assert (links <= linked.sum(axis=1)).all()
    assert links.sum() >= 0.99 * linked.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(n, n + 5))
