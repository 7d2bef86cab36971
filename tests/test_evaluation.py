"""Evaluation operators on small built inputs and on the published sweep."""

import math
import random

import pytest
from pyspark.sql import functions as F

from builders import score_row, txn, write_scores, write_txns
from txnrisk.operators import evaluation as ev
from txnrisk.operators.ordered import exact_auc
from txnrisk.plans import scoring

EDGE = [(0.9, 1), (0.5, 1), (0.5, 0), (0.3, 1), (0.3, 0), (0.2, 0), (0.1, 1), (0.04, 0)]


def _edge_scores(spark, folder, extra=()):
    rows = [score_row("r1", i, s, y) for i, (s, y) in enumerate(EDGE)]
    rows += list(extra)
    write_scores(spark, folder, rows)
    return folder


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_edge_auc_and_sweep(spark, table_dir):
    # Made-up odd rows: null and NaN scores, labels null and 2; none may count.
    extra = [
        score_row("r1", 100, None, 1),
        score_row("r1", 101, float("nan"), 0),
        score_row("r1", 102, 0.7, None),
        score_row("r1", 103, 0.7, 2),
        score_row("r1", 0, 0.9, 1),  # repeated row of transaction 0
    ]
    d = _edge_scores(spark, table_dir, extra)
    auc = scoring.roc_auc(spark, d).collect()[0]
    assert auc["AUC"] == pytest.approx(0.6875)
    assert (auc["positives"], auc["negatives"]) == (4, 4)
    sweep = {
        r["threshold"]: r
        for r in ev.threshold_sweep(ev.valid_scores(spark.read.parquet(d + "/txn_scores.parquet")), ["run_id"], [0.1, 0.3, 0.5, 0.95]).collect()
    }
    expect = {
        0.10: (4, 1, 3, 0, 4 / 7, 1.0, 8 / 11),
        0.30: (3, 2, 2, 1, 3 / 5, 3 / 4, 2 / 3),
        0.50: (2, 3, 1, 2, 2 / 3, 1 / 2, 4 / 7),
        0.95: (0, 4, 0, 4, 0.0, 0.0, 0.0),
    }
    for t, (tp, tn, fp, fn, p, r, f1) in expect.items():
        row = sweep[t]
        assert (row["TP"], row["TN"], row["FP"], row["FN"]) == (tp, tn, fp, fn)
        assert row["Precision"] == pytest.approx(p)
        assert row["Recall"] == pytest.approx(r)
        assert row["F1"] == pytest.approx(f1)


def test_operating_point_rejects_unswept_threshold(spark, table_dir):
    d = _edge_scores(spark, table_dir)
    with pytest.raises(ValueError):
        scoring.operating_point(spark, d, t=0.25)
    rows = scoring.operating_point(spark, d, t=0.30).collect()
    assert [r["threshold"] for r in rows] == [0.30]


def test_published_sweep_is_reproduced(spark):
    # Score bands and class counts rebuilt from the published boosted-tree sweep.
    bands = [(0.025, 0, 1), (0.075, 0, 87), (0.15, 260, 2023), (0.25, 2579, 9244), (0.35, 4268, 7298),
             (0.45, 1369, 1124), (0.75, 199, 54)]
    rows = []
    for s, pos, neg in bands:
        rows += [(s, 1)] * pos + [(s, 0)] * neg
    assert len(rows) == 28506
    df = spark.createDataFrame(rows, "score double, is_fraud int")
    sweep = {r["threshold"]: r for r in ev.threshold_sweep(df, []).collect()}
    published = {
        0.05: (8675, 19830, 0.3043, 1.0, 0.4666),
        0.10: (8675, 19743, 0.3053, 1.0, 0.4677),
        0.20: (8415, 17720, 0.3220, 0.9700, 0.4835),
        0.30: (5836, 8476, 0.4078, 0.6727, 0.5078),
        0.40: (1568, 1178, 0.5710, 0.1807, 0.2746),
        0.50: (199, 54, 0.7866, 0.0229, 0.0446),
    }
    for t, (tp, fp, p, r, f1) in published.items():
        row = sweep[t]
        assert (row["TP"], row["FP"]) == (tp, fp)
        assert row["TP"] + row["FN"] == 8675 and row["TN"] + row["FP"] == 19831
        assert round(row["Precision"], 4) == p and round(row["Recall"], 4) == r and round(row["F1"], 4) == f1
    cm = {r["actual"]: (r["pred_0"], r["pred_1"]) for r in ev.confusion_matrix(df, [], ev.threshold_flag(0.30)).collect()}
    assert cm == {0: (11355, 8476), 1: (2839, 5836)}


def test_exact_auc_matches_brute_force_with_ties(spark):
    rng = random.Random(7)
    rows = []
    for g in range(4):
        for _ in range(150):
            # Few distinct scores (ties), values on both sides of zero and tiny ones.
            s = rng.choice([0.0, 1e-9, 2e-9, 0.1, 0.25, 0.5, 0.5, 0.75, 1.0, -0.3, 3.0])
            y = 1 if rng.random() < 0.3 + 0.1 * g else 0
            rows.append((g, s, y))
    rows.append((9, 0.5, 1))  # a group with one class only
    df = spark.createDataFrame(rows, "g int, score double, is_fraud int")
    got = {r["g"]: r["AUC"] for r in exact_auc(df, ["g"]).collect()}
    for g in range(4):
        expect = brute_auc([(s, y) for gg, s, y in rows if gg == g])
        assert got[g] == pytest.approx(expect, abs=1e-12)
    assert got[9] is None


def test_binned_auc_error_bound_holds(spark):
    rng = random.Random(3)
    rows = [(rng.random() ** 3, 1 if rng.random() < 0.2 else 0) for _ in range(3000)]
    df = spark.createDataFrame(rows, "score double, is_fraud int").withColumn("g", F.lit(1))
    exact = exact_auc(df, ["g"]).collect()[0]["AUC"]
    approx = ev.binned_auc(df, ["g"]).collect()[0]
    assert abs(approx["AUC"] - exact) <= approx["auc_error_bound"] + 1e-12
    assert abs(approx["AUC"] - exact) < 0.001


def test_alert_flags_and_best_f1(spark, table_dir):
    d = _edge_scores(spark, table_dir, [score_row("r1", 50, float("nan"), 1), score_row("r1", 51, None, 0)])
    flags = {r["transaction_id"]: r["alert"] for r in scoring.alert_flags(spark, d).collect()}
    assert flags[0] == 1.0 and flags[5] == 0.0 and flags[51] is None and flags[50] is None
    best = scoring.best_f1_threshold(spark, d).collect()[0]
    assert best["threshold"] == pytest.approx(0.05)
    assert best["F1"] == pytest.approx(8 / 11)


def test_confusion_counts_sum_to_valid_rows(spark, sf001):
    c = scoring.confusion_counts(spark, sf001).collect()
    v = {r["run_id"]: r["n"] for r in ev.valid_scores(scoring.scores(spark, sf001)).groupBy("run_id").agg(F.count("*").alias("n")).collect()}
    for r in c:
        assert r["TP"] + r["TN"] + r["FP"] + r["FN"] == v[r["run_id"]]


def test_sweep_recall_never_rises(spark, sf001):
    rows = scoring.threshold_sweep(spark, sf001, write=False).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r["run_id"], []).append(r)
    for run_rows in by_run.values():
        run_rows.sort(key=lambda r: r["threshold"])
        totals = {r["TP"] + r["TN"] + r["FP"] + r["FN"] for r in run_rows}
        assert len(totals) == 1
        for a, b in zip(run_rows, run_rows[1:]):
            assert b["TP"] <= a["TP"] and b["FP"] <= a["FP"] and b["Recall"] <= a["Recall"] + 1e-15


def test_metrics_document_keeps_null_tuning_auc(spark, sf001):
    doc = scoring.metrics_json_export(spark, sf001)
    row = doc.collect()[0]
    assert row["random_forest_cv_auc"] is None
    assert len(row["models"]) == 6
    for m in row["models"].values():
        assert 0.0 <= m["Precision"] <= 1.0 and m["TP"] >= 0


def test_run_log_append_only_adds(spark, sf001, tmp_path):
    log = str(tmp_path / "log")
    first = scoring.run_log_append(spark, sf001, log_path=log).count()
    scoring.run_log_append(spark, sf001, log_path=log)
    total = spark.read.parquet(log).count()
    assert first == 6 * 8 and total == 2 * first
    names = {r["run_name"] for r in spark.read.parquet(log).select("run_name").distinct().collect()}
    assert all(n.endswith("_run") for n in names)


def test_score_quantile_cuts_are_ranked_scores(spark, sf001):
    cuts = scoring.score_quantile_cuts(spark, sf001).collect()
    scores = {}
    for r in ev.valid_scores(scoring.scores(spark, sf001), require_label=False).select("run_id", "score").collect():
        scores.setdefault(r["run_id"], []).append(r["score"])
    by_run = {}
    for r in cuts:
        by_run.setdefault(r["run_id"], {})[r["q"]] = r["cut"]
    for run, qs in by_run.items():
        s = sorted(scores[run])
        n = len(s)
        assert sorted(qs) == list(range(1, 100))
        prev = -math.inf
        for q in range(1, 100):
            cut = qs[q]
            assert cut >= prev
            prev = cut
            target = math.ceil(q * n / 100)
            lo = sum(1 for x in s if x < cut) + 1
            hi = sum(1 for x in s if x <= cut)
            assert lo - 0.005 * n <= target <= hi + 0.005 * n


def test_approximate_auc_within_tolerance(spark, sf001):
    exact = {r["run_id"]: r for r in scoring.roc_auc(spark, sf001).collect()}
    for r in scoring.approx_auc_binned(spark, sf001).collect():
        assert abs(r["AUC"] - exact[r["run_id"]]["AUC"]) < 0.001
        assert (r["positives"], r["negatives"]) == (exact[r["run_id"]]["positives"], exact[r["run_id"]]["negatives"])


def test_binned_auc_falls_back_to_exact_when_bins_are_coarse(spark, sf001):
    exact = {r["run_id"]: r["AUC"] for r in scoring.roc_auc(spark, sf001).collect()}
    coarse = {r["run_id"]: r["AUC"] for r in scoring.approx_auc_binned(spark, sf001, bins=4).collect()}
    assert set(coarse) == set(exact)
    for run, auc in exact.items():
        assert abs(coarse[run] - auc) < 0.001


def test_comparison_and_monitoring_by_hand(spark, table_dir):
    """Five made-up payments of one day, one scored without a label, and a repeated score row."""
    write_txns(spark, table_dir, [txn(i) for i in range(1, 6)])
    rows = [score_row("r", 1, 0.9, 1), score_row("r", 2, 0.8, 0), score_row("r", 3, 0.4, 1), score_row("r", 4, 0.1, 0), score_row("r", 5, 0.7, None)]
    write_scores(spark, table_dir, [*rows, rows[0]])
    m = scoring.model_comparison(spark, table_dir, write=False).first()
    # Of the four pairs of a fraud and another payment, 0.4 against 0.8 alone is in the wrong order.
    assert (m["TP"], m["FP"], m["FN"], m["TN"], m["AUC"]) == (1, 1, 1, 1, 0.75)
    d = scoring.daily_model_monitoring(spark, table_dir).first()
    assert (d["scored"], d["alerts"], d["alert_rate"], d["labelled"], d["fraud_rate"], d["AUC"]) == (5, 3, 0.6, 4, 0.5, 0.75)


def test_comparison_reads_the_scores_once(spark, sf0001):
    plan = scoring.model_comparison(spark, sf0001, write=False)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_outcomes_worked_out_by_hand(spark, table_dir):
    """One made-up score row for each outcome, at the edge of the decision, and rows that have none."""
    rows = [
        score_row("r", 1, 0.51, 1), score_row("r", 2, 0.51, 0), score_row("r", 3, 0.5, 1), score_row("r", 4, 0.5, 0),
        score_row("s", 1, 0.2, 1), score_row("r", 1, 0.51, 1),  # another run, and a repeat
        score_row("r", 5, 0.9, None), score_row("r", 6, 0.9, 2), score_row("r", 7, None, 1), score_row("r", 8, float("nan"), 0),
    ]
    write_scores(spark, table_dir, rows)
    got = sorted((r["run_id"], r["transaction_id"], r["outcome"]) for r in scoring.tag_outcomes(spark, table_dir).collect())
    assert got == [("r", 1, "TP"), ("r", 2, "FP"), ("r", 3, "FN"), ("r", 4, "TN"), ("s", 1, "FN")]
