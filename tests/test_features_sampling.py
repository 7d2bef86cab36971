"""Time parsing, features, category indexes, splits, oversampling and ranking."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from builders import txn, write_txns
from txnrisk.functions.hashing import hash32
from txnrisk.functions.timeparse import parse_event_time
from txnrisk.operators import features as fx
from txnrisk.operators import sampling
from txnrisk.operators.ordered import global_row_number, lower_quantile
from txnrisk.plans import features as feat
from txnrisk.plans import quality


def py_hash(salt, *keys):
    text = ":".join([salt, *[str(k) for k in keys]])
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def test_time_parsing_is_strict(spark):
    cases = {
        "2023-01-01 00:05:00": "2023-01-01 00:05:00",
        "  2024-06-01 14:19:15  ": "2024-06-01 14:19:15",
        "1970-01-01 00:00:00": "1970-01-01 00:00:00",
        "2024-02-30 10:00:00": None,
        "2024-06-31 07:00:22": None,
        "2024-03-01 24:00:00": None,
        "2024-03-01 12:00:60": None,
        "16/04/2024 10:28": None,
        "N/A": None,
        "": None,
        "x": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_event_time("s").cast("string").alias("t")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None


def test_row_features_and_log_amount(spark, table_dir):
    rows = [
        txn(1, ts="2023-01-01 00:05:00", amount=0.0),
        txn(2, ts="2023-01-07 23:00:00", amount=-0.5),
        txn(3, ts="2023-01-02 12:00:00", amount=-1.0),
        txn(4, ts="2023-01-02 12:00:00", amount=-2.0),
        txn(5, ts="2023-01-02 12:00:00", amount=None),
        txn(6, ts="bad", amount=1.0),
    ]
    write_txns(spark, table_dir, rows)
    got = {r["transaction_id"]: r for r in quality.row_features(spark, table_dir).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert (got[1]["hour_of_day"], got[1]["day_of_week"], got[1]["amount_log"]) == (0, 1, 0.0)
    assert got[2]["day_of_week"] == 7 and got[2]["amount_log"] == pytest.approx(-0.693147, abs=1e-6)
    assert got[3]["amount_log"] is None and got[4]["amount_log"] is None and got[5]["amount_log"] is None


def test_category_index_ranks_by_count_then_text(spark, table_dir):
    devs = ["web", " WEB", "mobile", "ATM", None, "pos", "pos", "Mobile"]
    write_txns(spark, table_dir, [txn(i + 1, dev=d) for i, d in enumerate(devs)])
    m = {
        (r["column_name"], r["value"]): (r["row_count"], r["index"])
        for r in feat.category_index_fit(spark, table_dir).collect()
    }
    # web 2, mobile 2, pos 2 tie -> text order; atm 1; null gets k = 4.
    assert m[("device_type", "mobile")] == (2, 0.0)
    assert m[("device_type", "pos")] == (2, 1.0)
    assert m[("device_type", "web")] == (2, 2.0)
    assert m[("device_type", "atm")] == (1, 3.0)
    assert m[("device_type", None)] == (1, 4.0)


def test_unseen_and_null_categories_take_k(spark):
    rows = spark.createDataFrame([("web",), ("web",), ("mobile",), ("atm",), (None,)], "device_type string")
    mapping = fx.fit_category_index(rows, ["device_type"])
    model = fx.CategoryIndex(mapping, ["device_type"])
    probe = spark.createDataFrame([("web",), ("atm",), ("mobile",), (None,), ("kiosk",)], "device_type string")
    got = {r["device_type"]: r["device_type_index"] for r in model.transform(probe).collect()}
    assert got == {"web": 0.0, "atm": 1.0, "mobile": 2.0, None: 3.0, "kiosk": 3.0}


def test_max_bins_grows_with_many_labels(spark):
    rows = spark.createDataFrame([(f"c{i:02d}",) for i in range(32)], "merchant_category string")
    mapping = fx.fit_category_index(rows, ["merchant_category"])
    assert fx.max_bins(fx.CategoryIndex(mapping, ["merchant_category"])) == 33


def test_encoding_equals_the_saved_index(spark, tmp_path):
    words = ["b", "b", "a", "ab", "abc", "abd", "é", "zz", "zz", None]
    rows = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "device_type string, n int")
    mapping = fx.fit_category_index(rows, ["device_type"])
    probe = rows.unionAll(spark.createDataFrame([("new", 99)], rows.schema))
    joined = fx.encode_categories(probe, mapping, ["device_type"]).select("n", "device_type_index")
    fx.CategoryIndex(mapping, ["device_type"]).write().save(str(tmp_path / "index"))
    indexed = fx.CategoryIndex.load(str(tmp_path / "index")).transform(probe).select("n", "device_type_index")
    got = dict(joined.collect())
    assert got == dict(indexed.collect())
    # b 2, zz 2; then single values in code-point order; null and unseen last.
    assert [got[i] for i in (0, 7, 2, 3, 4, 5, 6, 9, 99)] == [0, 1, 2, 3, 4, 5, 6, 7, 7]


def test_feature_table_takes_any_number_of_locations(spark, table_dir):
    """Every made-up transaction has a location of its own, as free text may."""
    n = 100_005
    raw = spark.range(n).selectExpr(
        "id as transaction_id", "1L as user_id", "'2024-03-01 10:00:00' as timestamp", "1D as amount", "'food' as merchant_category",
        "concat('place ', id) as location", "'web' as device_type", "cast(null as string) as descriptor",
        "cast(id % 2 as int) as is_fraud", "timestamp_ntz'2024-03-01 00:00:00' as ingested_at",
    )
    raw.write.parquet(f"{table_dir}/card_txns.parquet")
    found = feat.build_feature_table(spark, table_dir)
    low, high, places = found.agg(F.min("location_index"), F.max("location_index"), F.countDistinct("location_index")).first()
    assert (low, high, places) == (0, n - 1, n)


def test_jobs_start_from_a_csv_export(spark, tmp_path):
    """Made-up export with other columns in another order, and no arrival time."""
    path = tmp_path / "export.csv"
    path.write_text(
        "transaction_id,user_id,amount,timestamp,merchant_category,location,device_type,is_fraud\n"
        "1,7,0.0,2024-03-01 10:00:00,food,here,web,1\n"
        "2,7,5.5,2024-03-02 11:00:00,food,there,web,0\n"
        "3,7,5.5,not a time,food,there,web,0\n"
    )
    table = {r["transaction_id"]: r for r in feat.build_feature_table(spark, str(path)).collect()}
    assert {k: (r["is_fraud"], r["hour_of_day"]) for k, r in table.items()} == {1: (1, 10), 2: (0, 11)}
    clean = quality.ingest_transactions(spark, str(path)).select("transaction_id", "is_fraud")
    assert dict(clean.collect()) == {1: 1, 2: 0}


def test_feature_vectors_follow_feature_columns(spark, sf0001):
    vec = feat.assemble_feature_vectors(spark, sf0001)
    table, _ = feat.feature_table(spark, sf0001)
    j = vec.join(table, "transaction_id")
    for i, c in enumerate(fx.FEATURE_COLUMNS):
        assert j.where(F.col("features")[i] != F.col(c).cast("double")).count() == 0
    assert vec.count() == table.count()


def test_hash_matches_md5_text(spark):
    ids = [0, 1, 42, 760248632385262451, 9_223_372_036_854_775_807]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = {r["id"]: (r["h"], r["h2"]) for r in df.select("id", hash32("split42", "id").alias("h"), hash32("split42", "id", F.lit(3)).alias("h2")).collect()}
    for i in ids:
        assert got[i] == (py_hash("split42", i), py_hash("split42", i, 3))


@pytest.mark.parametrize(
    "n0,n1,ratio,target,out",
    [
        (90, 10, 0.3, 42, 42),
        (97, 3, 0.3, 42, 42),
        (90, 10, 0.5, 100, 100),
        (50, 50, 0.3, 42, 50),
        (50, 50, 0.5, 100, 100),
        (162, 10, 0.2, 42, 42),
        (99000, 1000, 0.3, 42857, 42857),
    ],
)
def test_oversample_plan_follows_classic_formula(n0, n1, ratio, target, out):
    p = sampling.plan_oversampling(n0, n1, ratio)
    assert (p.target, p.positives_out) == (target, out)


def test_oversample_plan_majority_basis_and_errors():
    assert sampling.plan_oversampling(90, 10, 0.5, basis="majority").target == 90
    with pytest.raises(ValueError):
        sampling.plan_oversampling(10, 0, 0.3)
    with pytest.raises(ValueError):
        sampling.plan_oversampling(90, 10, 1.0)


@pytest.mark.parametrize("parts", [1, 7])
def test_oversample_copies_and_remainder(spark, parts):
    n0, n1 = 90, 10
    rows = [(1000 + i, 0) for i in range(n0)] + [(i, 1) for i in range(n1)]
    df = spark.createDataFrame(rows, "transaction_id bigint, is_fraud int").repartition(parts)
    plan = sampling.plan_oversampling(n0, n1, 0.3)  # 42 = 4 copies each, 2 get a fifth
    out = sampling.oversample(df, plan).collect()
    copies = {}
    for r in out:
        copies.setdefault(r["transaction_id"], []).append(r["copy_no"])
    pos = {k: sorted(v) for k, v in copies.items() if k < 1000}
    neg = {k: v for k, v in copies.items() if k >= 1000}
    assert all(v == [1] for v in neg.values()) and len(neg) == n0
    assert sum(len(v) for v in pos.values()) == 42
    extra = sorted(range(n1), key=lambda i: (py_hash("extra42", i), i))[:2]
    for i, v in pos.items():
        assert v == list(range(1, 6 if i in extra else 5))


def test_global_row_number_matches_sorting(spark):
    ids = list(range(500)) + [10**12 + i for i in range(20)]
    df = spark.createDataFrame([(i,) for i in ids], "transaction_id bigint").repartition(5)
    ranked = sampling.shuffled(df, bits=4).collect()
    expect = sorted(ids, key=lambda i: (py_hash("shuffle42", i), i))
    got = sorted(ranked, key=lambda r: r["position"])
    assert [r["transaction_id"] for r in got] == expect
    assert [r["position"] for r in got] == list(range(1, len(ids) + 1))


def test_global_row_number_breaks_hash_ties_by_id(spark):
    df = spark.createDataFrame([(i, 5 if i % 2 else 7) for i in range(50)], "transaction_id bigint, h bigint")
    got = sorted(global_row_number(df, "h", "transaction_id").collect(), key=lambda r: r["position"])
    expect = sorted(range(50), key=lambda i: (5 if i % 2 else 7, i))
    assert [r["transaction_id"] for r in got] == expect


def test_lower_median(spark):
    rows = [(0, float(x)) for x in [5, 1, 3, 2]] + [(1, float(x)) for x in [7, -2, 7]] + [(2, 4.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r["m"] for r in lower_quantile(df, ["g"], "v", 0.5, "m").collect()}
    assert got == {0: 2.0, 1: 7.0, 2: 4.0}


def test_split_is_independent_of_partitioning(spark, sf001):
    a = feat.train_test_split(spark, sf001)
    rows = feat.usable_rows(spark, sf001).repartition(7)
    b = sampling.with_split(rows).select("transaction_id", "split", "is_fraud")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.where("split = 'train'").count() / a.count()
    assert 0.77 < share < 0.83


def test_folds_cover_training_rows_once(spark, sf001):
    folds = feat.cv_fold_assignment(spark, sf001)
    train = feat.train_test_split(spark, sf001).where("split = 'train'")
    assert folds.count() == train.count() == folds.select("transaction_id").distinct().count()
    assert {r["fold"] for r in folds.select("fold").distinct().collect()} == {0, 1, 2}


def test_rebalanced_training_has_no_test_transaction(spark, sf001):
    bal = feat.rebalance_training_set(spark, sf001)
    test_ids = feat.train_test_split(spark, sf001).where("split = 'test'").select("transaction_id")
    assert bal.join(test_ids, "transaction_id").count() == 0
    counts = bal.where("is_fraud = 1").groupBy("transaction_id").count().agg(F.min("count"), F.max("count")).collect()[0]
    assert counts[1] - counts[0] <= 1


def test_leakage_report_counts_straddling_copies(spark, sf001):
    r = feat.split_leakage_report(spark, sf001).collect()[0]
    assert 0 < r["leaked"] <= r["positives"]
    assert 0.2 < r["test_fraud_share"] < 0.45


def test_class_weights_sum_to_rows(spark, sf001):
    w = feat.class_weights(spark, sf001).collect()
    n = sum(r["rows"] for r in w)
    assert math.isclose(sum(r["rows"] * r["weight"] for r in w), n)


def test_any_white_space_around_a_category_is_removed(spark):
    from txnrisk.functions.text import normalize_category

    rows = spark.createDataFrame([("\u2002Ulm \u202f",), ("\u205f\u1680",), ("New\u2002York",)], "c string")
    assert [r[0] for r in rows.select(normalize_category("c")).collect()] == ["ulm", None, "new\u2002york"]
