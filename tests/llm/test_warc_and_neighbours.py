import gzip
import hashlib
import io
import random

import numpy as np

from txnrisk.llm.neighbours import nearest_neighbours, usable_vectors
from txnrisk.llm.warc import page_records, read_records, register_warc


def _pages(spark):
    long = "<p>é" + "x" * 200
    rows = [(3, "http://a/1", long, 1), (1, "http://a/2\nX: y", long, 1), (2, None, "short", 1), (4, "http://a/3", "short", 1), (5, "u", None, 1), (6, "u", "", 1), (7, "v", long, 1)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, payload int")


def test_archive_round_trip(spark, tmp_path):
    register_warc(spark)
    folder = str(tmp_path / "archive")
    page_records(_pages(spark)).write.format("warc").mode("append").save(folder)
    got = {r.record_id: r for r in spark.read.format("warc").load(folder).collect()}
    assert len(got) == 7
    html = {f"<urn:page:{r.page_id}>": (r.html or "").encode() for r in _pages(spark).collect()}
    for name, r in got.items():
        assert r.payload_digest == "sha256:" + hashlib.sha256(html[name]).hexdigest() and r.payload_bytes == len(html[name])
        assert bytes(r.payload or b"") == (b"" if r.record_type == "revisit" else html[name])
    assert {n: r.refers_to for n, r in got.items() if r.record_type == "revisit"} == {"<urn:page:3>": "<urn:page:1>", "<urn:page:7>": "<urn:page:1>"}
    found = spark.read.format("warc").option("payload", "false").load(folder).where("record_type = 'revisit'")
    assert found.count() == 2 and found.where("payload is not null").count() == 0


def test_records_of_other_tools():
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: 21\r\n\r\nHTTP/1.1 200\r\n\r\nhello\r\n\r\n"
    source = io.BytesIO(gzip.compress(record) + gzip.compress(record.replace(b"response", b"resource").replace(b"hello", b"other")))
    assert [p for _, p in read_records(source, lambda h: h["WARC-Type"] == "resource")] == [b"other"]


def test_no_pages(spark, tmp_path):
    assert page_records(_pages(spark).where("page_id < 0")).collect() == []


def test_neighbours_equal_brute_force_on_small_tables(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 8))
    x[50:120] = x[50]  # one vector that is everywhere
    rows = [(i, [float(a) for a in v], 1) for i, v in enumerate(x)]
    rows += [(900, None, 1), (910, [0.0] * 8, 1), (920, [float("nan")] * 8, 1), (930, [None] + [1.0] * 7, 1)]
    random.Random(1).shuffle(rows)
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int"), "vec_id", "embedding")
    got = nearest_neighbours(vectors, vectors.where("id % 10 = 0"), k=5).collect()
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in got}
    assert len(found) == len(got) == 30 * 5
    norm = np.linalg.norm(x, axis=1)
    for q in range(0, 300, 10):
        score = x @ x[q] / norm / norm[q]
        order = sorted((i for i in range(300) if i != q), key=lambda i: (-round(score[i], 12), i))
        for rank, i in enumerate(order[:5], 1):
            assert found[q, rank][0] == i and abs(found[q, rank][1] - score[i]) < 1e-12


def test_no_vectors(spark):
    vectors = spark.createDataFrame([], "id long, vector array<double>")
    assert nearest_neighbours(vectors, vectors, k=5).collect() == []
