import random

import xxhash
from pyspark.sql import functions as F

from txnrisk.llm.simhash import _hub_links, _other_links, document_fingerprints, fingerprint_groups, fingerprints


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def _groups(prints, distance=4):
    """Smallest id that links reach, by comparing all pairs."""
    label = {i: i for i in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if label[a] != label[b] and bin(prints[a] ^ prints[b]).count("1") <= distance:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def _unsigned(value):
    return value % 2**64


def test_fingerprints_of_odd_texts(spark):
    # Texts made up for the test.
    texts = [None, "", " \t\r\n", "One", "one two three", "ONE TWO three\vfour", "É é É", "a b c d e a b c d e", "nul\0byte x", "x " * 50_000, "a b c"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = fingerprints(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    assert {r.doc_id: _unsigned(r.fingerprint) for r in got} == {i: _fingerprint(t) for i, t in enumerate(texts)}


def test_groups_equal_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    prints = {}
    for centre in [rng.getrandbits(64) for _ in range(6)]:
        for _ in range(60):  # distances of 0 to 6 from the centre: chains, near misses and equal ones
            prints[len(prints)] = centre ^ sum(1 << b for b in rng.sample(range(64), rng.choice([0, 1, 2, 3, 5, 6])))
    prints |= {1000 + i: rng.getrandbits(64) for i in range(200)} | {2000: 0, 2001: 1, 2002: 2**64 - 1, 2003: 2**63}
    # A dense cloud: changes in nine bits of one segment only.
    cloud = rng.getrandbits(64)
    prints |= {3000 + i: cloud ^ sum(1 << b for b in rng.sample(range(9), 5)) ^ (0b11111 << 30 if i % 2 else 0) for i in range(120)}
    rows = spark.createDataFrame([(i, p - 2**64 if p >= 2**63 else p) for i, p in prints.items()], "doc_id long, fingerprint long")
    expected = _groups(prints)
    for segments in (2, 3):
        assert {r.doc_id: r.component_id for r in fingerprint_groups(rows, segments=segments).collect()} == expected


def test_lookups_are_not_broadcast(spark, capsys):
    """Each fingerprint has dozens of lookups, so even those of a small table can fill the driver's memory."""
    prints = spark.range(100).select(F.xxhash64("id").alias("fingerprint"), F.lit(1).alias("copies"), F.col("id").alias("class_id"))
    for links in (_hub_links(prints, 4, 3), _other_links(prints, 4, 3)):
        capsys.readouterr()
        links.explain()
        assert "SortMergeJoin" in capsys.readouterr().out


def test_repeated_and_missing_ids(spark):
    rows = [(7, 1), (7, 1), (7, 2**40), (5, 2**40 + 1), (None, 3), (None, -1)]
    got = fingerprint_groups(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()
    assert sorted(((r.doc_id or 0), r.fingerprint, r.component_id) for r in got) == [
        (0, -1, None), (0, 3, 5), (5, 2**40 + 1, 5), (7, 1, 5), (7, 1, 5), (7, 2**40, 5),
    ]


def test_documents_table(spark, table_dir):
    docs = spark.createDataFrame([(3, "a b c d e"), (2, "A b  c d e"), (9, None), (4, "")], "doc_id long, text string")
    docs.write.parquet(f"{table_dir}/documents.parquet")
    got = document_fingerprints(spark, table_dir)
    assert got.dtypes == [("doc_id", "bigint"), ("fingerprint", "string"), ("component_id", "bigint")]
    same = f"{_fingerprint('a b c d e'):016x}"
    assert sorted(map(tuple, got.collect())) == [(2, same, 2), (3, same, 2), (4, "0" * 16, 4), (9, "0" * 16, 4)]
    docs.where(F.lit(False)).write.parquet(f"{table_dir}/none/documents.parquet")
    assert document_fingerprints(spark, f"{table_dir}/none").collect() == []
