import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np

from txnrisk.llm import prefix_trie
from txnrisk.llm.prefix_trie import Sketch, conversation_trie, sketch_prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _expected(rows):
    """The trie by its definition, with all prefixes in a dictionary."""
    own = defaultdict(list)
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        own[conv].append((role or "", text or ""))
    rebuilt = {}
    for c in own:
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = tuple(own.get(c - c % 20, [])[:h] + own[c][h:])
    members = defaultdict(list)
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = lambda n: [m for m in below if len(m) == len(n) + 1 and m[: len(n)] == n]
        ends = ",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children(node)), sum(not children(n) for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def _conversations(seed):
    # Turns made up for the test: few different ones, so that many conversations share them.
    rng = random.Random(seed)
    texts = ["hi", "how are you", " a  b\tc ", "", None, "ok then\vgo"]
    rows = []
    for conv in [*range(0, 30), *range(41, 70), 100_000, 100_001, 2_000_007]:
        for turn in range(rng.choice([0, 1, 1, 2, 3, 5, 9])):
            rows.append((conv, rng.choice([turn, turn, None]), rng.choice(["user", None]), rng.choice(texts[: rng.choice([1, 2, 6])]), 5))
    return rows + rows[:7]


def test_nodes_equal_the_definition(spark, table_dir):
    for seed in (1, 2):
        rows = _conversations(seed)
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{table_dir}/{seed}/conversations.parquet")
        got = conversation_trie(spark, f"{table_dir}/{seed}")
        assert got.columns == COLUMNS and {t for _, t in got.dtypes[:-1]} == {"bigint"}
        assert sorted(map(tuple, got.collect()), key=str) == _expected(rows)


def test_full_sketch_changes_nothing(spark, table_dir, monkeypatch):
    rows = _conversations(3)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{table_dir}/conversations.parquet")
    everything = Sketch(16, np.full((2 << 16) // 8, 255, np.uint8))
    monkeypatch.setattr(prefix_trie, "sketch_prefixes", lambda found: everything)
    assert sorted(map(tuple, conversation_trie(spark, table_dir).collect()), key=str) == _expected(rows)


def test_sketch_never_counts_too_few(spark):
    digests = [random.Random(i // 3 if i < 300 else i).getrandbits(63) for i in range(5000)]
    sketch = sketch_prefixes(spark.createDataFrame([(d,) for d in digests], "one long"))
    found = sketch.maybe_shared(np.array(digests))
    assert found[:300].all() and found[300:].mean() < 0.05


def test_no_and_one_conversation(spark, table_dir):
    none = spark.createDataFrame([], SCHEMA)
    none.write.parquet(f"{table_dir}/none/conversations.parquet")
    assert conversation_trie(spark, f"{table_dir}/none").collect() == []
    rows = [(5, 0, "user", "one two", 1)] * 6
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{table_dir}/one/conversations.parquet")
    assert sorted(map(tuple, conversation_trie(spark, f"{table_dir}/one").collect()), key=str) == _expected(rows)
