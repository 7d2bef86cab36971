"""Network risk solves its equations, and mined rules equal a search over all of them."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from builders import txn, write, write_txns
from txnrisk.plans import features as feat
from txnrisk.plans import investigation
from txnrisk.plans.investigation import RULE_COLUMNS, mine_fraud_rules, network_risk
from txnrisk.functions.hashing import is_train
from txnrisk.sources import schemas


def test_network_risk(spark, table_dir):
    rng = random.Random(2)
    # Made-up payments; card holder 3 and merchant 3 are different parties.
    rows = [(i, rng.choice([1, 1, 1, 2, 3, 4, 5, None]), rng.choice([3, 3, 7, 8, 9, None]), rng.choice([0] * 9 + [1, None, 2])) for i in range(400)]
    rows += [(900, 50, 60, 1), (901, 51, 61, 0)]  # two islands
    write_txns(spark, table_dir, [txn(i, user=u, label=f) for i, u, _, f in rows])
    write(spark, table_dir, "txn_merchants", [(i, m, True) for i, _, m, _ in rows] * 2, schemas.TXN_MERCHANTS)
    links = [(("holder", u), ("merchant", m), f) for _, u, m, f in rows if u and m and f in (0, 1)]
    parties = sorted({p for a, b, _ in links for p in (a, b)})
    paid, frauds = Counter(p for a, b, _ in links for p in (a, b)), Counter(p for a, b, f in links if f for p in (a, b))
    rate = sum(f for *_, f in links) / len(links)
    lift = np.array([frauds[p] / paid[p] / rate for p in parties])
    near = np.zeros((len(parties),) * 2)
    for a, b, _ in links:
        for p, q in ((a, b), (b, a)):
            near[parties.index(p), parties.index(q)] += 1 / paid[p]
    risk = np.linalg.solve(np.eye(len(parties)) - 0.5 * near, 0.5 * lift)
    got = {(r["kind"], r["id"]): tuple(r)[2:] for r in network_risk(spark, table_dir).collect()}
    assert sorted(got) == parties
    for p, own, total in zip(parties, lift, risk):
        assert got[p] == (paid[p], frauds[p], pytest.approx(own), pytest.approx(total, abs=1e-6))


def test_network_sweeps_send_no_party_tables_to_the_driver(spark, table_dir, monkeypatch):
    """Made-up payments; tables this small would otherwise be copied to every executor."""
    plans, stored = [], investigation._stored

    def noted(df, name):
        if name.endswith("_risk"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(investigation, "_stored", noted)
    write_txns(spark, table_dir, [txn(i, user=i % 5, label=int(i % 9 == 0)) for i in range(60)])
    write(spark, table_dir, "txn_merchants", [(i, i % 7, True) for i in range(60)], schemas.TXN_MERCHANTS)
    assert network_risk(spark, table_dir).count() == 12
    assert plans and not any("BroadcastExchange" in p for p in plans)


def test_no_fraud_no_network_risk(spark, table_dir):
    write_txns(spark, table_dir, [txn(1), txn(2)])
    write(spark, table_dir, "txn_merchants", [(1, 5, True)], schemas.TXN_MERCHANTS)
    assert network_risk(spark, table_dir).collect() == []
    assert mine_fraud_rules(spark, table_dir).collect() == []


def test_rules_equal_a_full_search(spark, table_dir):
    rng = random.Random(4)
    made = []
    for i in range(1500):  # made-up payments, fraud mostly at night or in one place on the web
        hour, place, device = rng.randrange(6), rng.choice(["Ulm ", "ulm", "Bonn", None, ""]), rng.choice(["web", "atm"])
        odds = 0.5 if hour == 3 or (place == "Bonn" and device == "web") else 0.05
        made.append(txn(i, ts=f"2024-03-0{rng.randrange(1, 4)} 0{hour}:00:00", amount=rng.choice([1.0, 30.0]), loc=place, dev=device, label=int(rng.random() < odds)))
    write_txns(spark, table_dir, made)
    rows = feat.usable_rows(spark, table_dir).withColumn("train", is_train("transaction_id")).collect()
    totals = {True: Counter(), False: Counter()}
    for r in rows:
        values = {**r.asDict(), "amount_band": math.floor(r["amount_log"])}
        there = [(c, values[c]) for c in RULE_COLUMNS if values[c] is not None]
        for n in (1, 2, 3):
            for rule in combinations(there, n):
                totals[r["train"]].update({(rule, "n"): 1, (rule, "k"): r["is_fraud"]})
    train, test = totals[True], totals[False]
    n, k = sum(r["train"] for r in rows), sum(r["is_fraud"] for r in rows if r["train"])
    rate = lambda rule: train[rule, "k"] / train[rule, "n"]
    expected = {}
    for rule in {rule for rule, kind in train if kind == "n"}:
        parts = [p for size in range(1, len(rule)) for p in combinations(rule, size)]
        if train[rule, "k"] * 100 >= k and train[rule, "k"] * n >= 2 * k * train[rule, "n"] and all(rate(rule) > rate(p) for p in parts):
            expected[rule] = (train[rule, "n"], train[rule, "k"], test[rule, "n"], test[rule, "k"])
    got = {}
    for r in mine_fraud_rules(spark, table_dir).collect():
        rule = tuple((c, r[c]) for c in RULE_COLUMNS if r[c] is not None)
        got[rule] = (r["transactions"], r["frauds"], r["test_transactions"], r["test_frauds"])
        assert r["lift"] == pytest.approx(rate(rule) / (k / n))
    assert got == expected and len(got) > 3
