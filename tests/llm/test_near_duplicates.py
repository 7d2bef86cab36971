import random

import numpy as np

from txnrisk.llm.components import connected_components
from txnrisk.llm.near_duplicates import duplicate_classes, prob_min_hash, shingles

DOCS = "doc_id long, text string, class_id string, bands int"


def _brute_force(rows, similarity=0.8):
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").lower().split()
        if words:
            sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    label = {r[0]: r[0] for r in rows}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def test_classes_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(1000, None, "x", 1), (1001, "", "x", 1), (1002, " \n ", "x", 1), (1003, "one two", None, 1), (1004, "One  two", None, 1), (1005, "one", None, 1)]
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([4, 30, 120, 700]))
        for copy in range(rng.choice([1, 3, 12])):
            changed = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            rows.append((base * 50 + copy, " ".join(changed), "x", 1))
    got = {r.doc_id: r.class_id for r in duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == _brute_force(rows)


def test_repeated_lines_do_not_hide_duplicates(spark):
    rng = random.Random(6)
    rows = []
    for base in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(204)]
        rows += [(base * 10, " ".join(words), "x", 1), (base * 10 + 1, " ".join(words + words[50:60] * 40), "x", 1)]
    expected = _brute_force(rows)
    assert set(expected.values()) == {base * 10 for base in range(12)}
    assert {r.doc_id: r.class_id for r in duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()} == expected


def test_signatures_estimate_probability_jaccard():
    a, b = "a b c d e f " * 20 + "x y z", "a b c d e f " * 20 + "p q r s t u v w " * 3
    text, shingle, _ = shingles([a, b])
    signature = prob_min_hash(text, shingle, 2)
    weights = [dict(zip(*np.unique(shingle[text == i], return_counts=True))) for i in (0, 1)]
    exact = sum(
        1 / sum(max(weights[0].get(o, 0) / weights[0][s], weights[1].get(o, 0) / weights[1][s]) for o in weights[0].keys() | weights[1].keys())
        for s in weights[0].keys() & weights[1].keys()
    )
    assert abs((signature[0] == signature[1]).mean() - exact) < 0.12


def test_no_documents(spark):
    assert duplicate_classes(spark.createDataFrame([], DOCS)).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 130)} | {k: v for k, v in got.items() if k == v}
