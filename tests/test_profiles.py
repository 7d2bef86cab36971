"""Approximate sketches stay within their stated error; profiles keep their laws."""

import math

from pyspark.sql import functions as F

from txnrisk.functions.text import normalize_category
from txnrisk.functions.timeparse import parse_event_time
from txnrisk.plans import profiles, quality
from txnrisk.plans.common import current_txns
from txnrisk.sources.tables import read_card_txns


def test_amount_quantiles_within_rank_tolerance(spark, sf001):
    got = profiles.approx_amount_quantiles(spark, sf001).collect()
    cur = current_txns(spark, sf001, ["amount", "merchant_category"]).where(F.col("amount").isNotNull())
    rows = cur.select(normalize_category("merchant_category").alias("c"), "amount").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["c"], []).append(r["amount"])
    for r in got:
        vals = sorted(groups[r["merchant_category"]])
        n = len(vals)
        assert r["n"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vals
            target = math.ceil(q * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_users_within_five_percent(spark, sf001):
    got = {r["event_date"]: r for r in profiles.approx_distinct_users_by_day(spark, sf001).collect()}
    raw = read_card_txns(spark, sf001).where(F.col("user_id").isNotNull())
    raw = raw.withColumn("d", F.to_date(parse_event_time("timestamp"))).where(F.col("d").isNotNull())
    exact = {r["d"]: r for r in raw.groupBy("d").agg(F.countDistinct("user_id").alias("u"), F.count("*").alias("n")).collect()}
    assert set(got) == set(exact)
    for d, r in exact.items():
        assert got[d]["rows"] == r["n"]
        assert abs(got[d]["users"] - r["u"]) <= max(0.05 * r["u"], 0) and got[d]["users"] >= 1


def test_class_counts_cover_all_transactions(spark, sf001):
    c = quality.class_counts(spark, sf001).collect()[0]
    n = read_card_txns(spark, sf001).select("transaction_id").distinct().count()
    assert c["negatives"] + c["positives"] + c["unlabelled"] + c["invalid"] == n


def test_late_arrival_counts_are_nested(spark, sf001):
    for r in quality.late_arrival_report(spark, sf001).collect():
        assert r["late_7d"] <= r["late_1d"] <= r["late_1h"] <= r["deliveries"]
