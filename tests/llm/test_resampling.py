import hashlib
import math
import random
import re
import zlib
from collections import Counter

from txnrisk.llm.resampling import draw, importance_weights, resampled_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def _buckets(text):
    words = WORD.findall(_lower(text))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % 10000 for r in runs)


def _expected(docs, target, percent=5):
    """The definition, written out with a counter for each text."""
    found = {i: _buckets(t) for i, t in docs}
    corpus, wanted = Counter(), Counter()
    for _, c in found.values():
        corpus += c
    for text in target:
        wanted += _buckets(text)[1]
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000))))
    rows = {}
    for i, (_, c) in found.items():
        weight = sum(gain(b) * n for b, n in c.items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [sum(c.values()), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    able = sorted((-rows[i][2], i) for i in rows if found[i][0] >= 20)
    rank = {i: n + 1 for n, (_, i) in enumerate(able[: percent * len(able) // 100])}
    return {i: (*r, rank.get(i)) for i, r in rows.items()}


def _texts():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)] + ["Größe", "ÉTÉ", "x-y", "don't", " ", "7"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 2, 19, 20, 60, 200])))) for i in range(120)]
    docs += [(500, None), (501, "..."), (502, "same " * 40_000), (503, "a\0b")]
    return docs, [" ".join(rng.choices(words[:60], k=40)) for _ in range(15)] + [None, ""]


def test_documents_equal_the_definition(spark, table_dir):
    docs, target = _texts()
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{table_dir}/documents.parquet")
    spark.createDataFrame([(str(i), t) for i, t in enumerate(target)], "item_id string, text string").write.parquet(f"{table_dir}/benchmark.parquet")
    got = resampled_documents(spark, table_dir)
    assert got.dtypes == [(c, "bigint") for c in ("doc_id", "n_features", "weight", "score", "rank")]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == _expected(docs, target)


def test_ties_repeats_and_missing_ids(spark):
    rows = [(i, 25, 3, 0) for i in range(40)] + [(7, 25, 3, 9_000_000)] * 3 + [(None, 25, 3, 9_999_999), (90, 19, 3, 9_999_999)]
    got = draw(spark.createDataFrame(rows, "doc_id long, n_words long, n_features long, weight long"), percent=10).collect()
    assert len(got) == len(rows)
    drawn = sorted((r["rank"], r.doc_id) for r in got if r["rank"])
    assert drawn[:3] == [(1, 7), (2, 7), (3, 7)] and [r for r, _ in drawn] == [1, 2, 3, 4]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert draw(importance_weights(none, none)).collect() == []
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [(r.n_features, r.weight) for r in importance_weights(one, none).collect()] == [(3, _expected([(1, "a b")], [])[1][1])]
