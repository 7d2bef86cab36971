"""Calibration and AUC differences equal direct computations on small tables with many ties."""

import random
from fractions import Fraction
from statistics import variance

import pytest

from builders import score_row, write_scores
from txnrisk.operators.isotonic import pools
from txnrisk.plans.comparison import calibrate_scores, compare_runs_significance


def _isotonic(counts):
    """The fit by its min-max formula: the greatest lower end of all means that begin at or before a score."""
    mean = lambda part: Fraction(sum(k for _, k in part), sum(n for n, _ in part))
    size = len(counts)
    return [max(min(mean(counts[a : b + 1]) for b in range(i, size)) for a in range(i + 1)) for i in range(size)]


@pytest.mark.parametrize("seed", range(3))
def test_calibration(spark, table_dir, seed):
    rng = random.Random(seed)
    rows = [("a", i, rng.choice([0.0, 0.001, 0.5, 1.0, round(rng.random(), 2)]), None) for i in range(800)]
    rows += [("b", i, rng.random() ** 9, None) for i in range(60)] + [("c", 1, 0.3, 1), ("d", 1, 0.3, 0)]
    rows = [(r, i, s, int(rng.random() < s * s) if y is None else y) for r, i, s, y in rows]
    odd = [("a", 9000, None, 1), ("a", 9001, float("nan"), 1), ("a", 9002, 0.4, 2), ("a", 9003, 0.4, None), ("e", 1, None, 0)]
    write_scores(spark, table_dir, [score_row(*r) for r in [*rows, *rows[:20], *odd]])
    got = {}
    for r in calibrate_scores(spark, table_dir).collect():
        got.setdefault(r["run_id"], []).append((r["score"], r["transactions"], r["frauds"], r["probability"]))
    assert set(got) == set("abcd")
    for run, found in got.items():
        counts = {}
        for r, _, s, y in rows:
            if r == run:
                n, k = counts.get(s, (0, 0))
                counts[s] = (n + 1, k + y)
        expected = _isotonic([counts[s] for s in sorted(counts)])
        assert sorted(found) == [(s, *counts[s], float(p)) for s, p in zip(sorted(counts), expected)]


def test_pools():
    assert pools([1, 1, 1, 1], [0, 1, 0, 1]) == [0, 1, 1, 2] and pools([], []) == [] and pools([2, 2], [1, 1]) == [0, 0]


def test_auc_differences(spark, table_dir):
    rng = random.Random(8)
    scores = {(run, i): round(rng.random(), 1) for run in "abc" for i in range(150)}
    label = [int(rng.random() < 0.3) for _ in range(150)]
    for i in range(150):
        scores["d", i] = scores["a", i] ** 3  # the same order
    rows = [score_row(run, i, s, label[i] if (run, i % 10) != ("c", 3) else 1 - label[i]) for (run, i), s in scores.items() if (run, i % 7) != ("b", 2)]
    rows += [score_row("e", i, 0.5, 1) for i in range(5)]
    write_scores(spark, table_dir, rows + rows[:9])
    got = {(r["run_a"], r["run_b"]): r for r in compare_runs_significance(spark, table_dir).collect()}
    assert set(got) == {(a, b) for a in "abcd" for b in "abcd" if a < b}
    for (a, b), r in got.items():
        shared = [i for i in range(150) if not ("b" in (a, b) and i % 7 == 2) and not ("c" in (a, b) and i % 10 == 3)]
        positive, negative = [[i for i in shared if label[i] == y] for y in (1, 0)]
        beats = lambda run, p, n: (scores[run, p] > scores[run, n]) + (scores[run, p] == scores[run, n]) / 2
        of_positives = [[sum(beats(run, p, n) for n in negative) / len(negative) for p in positive] for run in (a, b)]
        of_negatives = [[sum(beats(run, p, n) for p in positive) / len(positive) for n in negative] for run in (a, b)]
        auc = [sum(v) / len(v) for v in of_positives]
        error = sum(variance([x - y for x, y in zip(*v)]) / len(v[0]) for v in (of_positives, of_negatives)) ** 0.5
        assert (r["positives"], r["negatives"]) == (len(positive), len(negative))
        assert [r["AUC_a"], r["AUC_b"], r["difference"], r["std_error"]] == pytest.approx([*auc, auc[0] - auc[1], error], abs=1e-9)
        assert r["z"] == (pytest.approx((auc[0] - auc[1]) / error) if (a, b) != ("a", "d") else None)
