"""Versioned outputs, committed tables and the load-or-create job."""

import os

from builders import txn, write_txns
from txnrisk.plans import quality
from txnrisk.session import source_id
from txnrisk.sources import schemas, sinks
from txnrisk.sources.tables import read_card_txns


def test_read_or_create_ignores_interrupted_write(spark, tmp_path):
    target = str(tmp_path / "table")
    # An earlier run that stopped after writing part of its data folder.
    os.makedirs(os.path.join(target, "data-interrupted"))
    with open(os.path.join(target, "data-interrupted", "part-0.parquet"), "w") as f:
        f.write("not parquet")
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(1,), (2,)], "x int")

    t1, created1 = sinks.read_or_create(spark, target, build)
    t2, created2 = sinks.read_or_create(spark, target, build)
    assert created1 and not created2 and len(calls) == 1
    assert sorted(r["x"] for r in t2.collect()) == [1, 2] == sorted(r["x"] for r in t1.collect())


def test_load_or_create_transactions_reuses_table(spark, table_dir, tmp_path):
    write_txns(spark, table_dir, [txn(1), txn(2, ts="bad"), txn(3, amount=None), txn(1, amount=99.0, arrived=500)])
    target = str(tmp_path / "clean")
    a = quality.load_or_create_transactions(spark, table_dir, target)
    before = sorted(os.listdir(target))
    b = quality.load_or_create_transactions(spark, table_dir, target)
    assert sorted(os.listdir(target)) == before
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert [r["transaction_id"] for r in rows] == [1] and rows[0]["amount"] == 99.0


def test_only_rejected_rows_keep_their_texts(spark, table_dir, tmp_path):
    """Made-up deliveries: repeated, corrected either way, and without a card holder, time, amount or any text."""
    rows = [
        txn(1, desc="a"), txn(1, desc="a"), txn(2, ts="bad", desc="b"), txn(3, ts="bad", desc="c"), txn(3, desc="d", arrived=500),
        txn(4, desc="e"), txn(4, ts=" ", desc="f", arrived=500), txn(5, user=None, amount=None, desc="g"), txn(6, user=None, cat=None, loc=" ", dev="", label=7),
        txn(7, ts=None, cat=" Odd ", label=7),
    ]
    write_txns(spark, table_dir, rows)
    found = {r["transaction_id"]: (r["reason"], r["timestamp"], r["descriptor"]) for r in quality.checked_versions(read_card_txns(spark, table_dir)).collect()}
    rejected = {2: ("bad_time", "bad", "b"), 4: ("missing_time", " ", "f"), 5: ("missing_amount", "2024-03-01 10:00:00", "g"), 7: ("missing_time", None, None)}
    assert found == {i: (None, None, None) for i in (1, 3, 6)} | rejected

    clean = {r["transaction_id"]: r for r in quality.load_or_create_transactions(spark, table_dir, str(tmp_path / "clean")).collect()}
    assert set(clean) == {1, 3, 6} and tuple(clean[6])[4:8] == (None, None, None, None) and clean[6]["user_id"] is None
    quarantine = spark.read.parquet(sinks.latest_version_path(spark, "clean_transactions_quarantine", source_id(table_dir)))
    kept = {r["transaction_id"]: (r["reason"], r["timestamp"], r["descriptor"]) for r in quarantine.collect()}
    assert kept == rejected and quarantine.where("transaction_id = 7").first()["merchant_category"] == " Odd "
    assert quarantine.columns == [*schemas.CARD_TXNS.names, "reason"]


def test_versions_never_overwrite(spark):
    df = spark.createDataFrame([(1,)], "x int")
    p1 = sinks.write_parquet_version(df, spark, "t")
    p2 = sinks.write_parquet_version(df, spark, "t")
    assert p1 != p2 and os.path.exists(p1) and os.path.exists(p2)
    assert sinks.latest_version_path(spark, "t") == max(p1, p2)


def test_csv_round_trip_with_declared_schema(spark, sf0001):
    from txnrisk.sources.tables import read_csv_transactions

    raw = read_card_txns(spark, sf0001)
    path = sinks.write_csv_version(raw, spark, "csv_round_trip")
    back = read_csv_transactions(spark, path)
    assert back.schema == raw.schema
    assert raw.exceptAll(back).count() == 0 and back.exceptAll(raw).count() == 0


def test_csv_of_another_tool(spark, tmp_path):
    """Made-up export with doubled quotes, line breaks, backslashes and its own order of columns."""
    import csv

    from txnrisk.plans.features import build_feature_table
    from txnrisk.sources.tables import read_csv_transactions

    places = ['Bar "Zum Eck", Ulm', "two\nlines", "back\\slash\\", "Ærø, \\\"x\"", None]
    path = tmp_path / "export.csv"
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f)
        out.writerow(["location", "is_fraud", "note", "transaction_id", "user_id", "timestamp", "amount", "merchant_category", "device_type"])
        out.writerows([place, i % 2, "ignored", i, 5, "2024-03-01 10:00:00", 2.5, "grocery", "web"] for i, place in enumerate(places))
    rows = sorted(read_csv_transactions(spark, str(path)).collect())
    assert [r["location"] for r in rows] == places and [r["is_fraud"] for r in rows] == [0, 1, 0, 1, 0]
    table = build_feature_table(spark, str(path)).collect()
    assert sorted(r["location_index"] for r in table) == [0, 1, 2, 3, 4]
