"""Training on any columns, and models that only know what had arrived by a cut-off."""

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from builders import txn, write, write_txns
from txnrisk.operators import models as mx
from txnrisk.plans import  modeling, retraining

DAY = 86400


def _feed(late=()):
    """Made-up payments, ten a day, with fraud where the amount is high; day 100 of the feed is 9 June."""
    rows = []
    for i in range(1840):
        day = i // 10
        at = dt.datetime(2024, 3, 1) + dt.timedelta(days=day, hours=i % 10)
        rows.append(txn(i, user=i % 37, ts=str(at), amount=900.0 + i % 7 if i % 9 == 0 else 5.0 + i % 50, label=int(i % 9 == 0), arrived=day * DAY + 40_000))
    return [*rows, *late]


def test_training_sets_hold_what_was_known(spark, table_dir):
    june = dt.datetime(2024, 6, 1)
    late = [
        txn(5, label=1, arrived=95 * DAY),  # a chargeback after the cut-off
        txn(6, label=1, arrived=50 * DAY),  # one before it
        txn(7, ts="bad", arrived=50 * DAY),  # no longer usable
        txn(8, ts="2024-07-05 10:00:00", arrived=95 * DAY),  # moved later
    ]
    write_txns(spark, table_dir, _feed(late + late))
    history = retraining.feed_history(spark, table_dir)
    train = {r["transaction_id"]: r["is_fraud"] for r in retraining.known_before(history, june).collect()}
    assert 7 not in train and (train[5], train[6], train[8]) == (0, 1, 0)
    assert set(train) == set(range(920)) - {7}
    current = {r["transaction_id"] for r in retraining.current_between(history, june, dt.datetime(2024, 7, 1)).collect()}
    assert current == set(range(920, 1220))


def test_backtest_and_promotion(spark, table_dir):
    write_txns(spark, table_dir, _feed())
    got = {r["test_month"].month: r for r in retraining.monthly_retrain_backtest(spark, table_dir).collect()}
    assert list(got) == [4, 5, 6, 7, 8]
    assert [got[m]["train_rows"] for m in got] == [310, 610, 920, 1220, 1530] and got[6]["test_rows"] == 300
    assert all(r["AUC"] > 0.95 and r["TP"] + r["FN"] == r["test_frauds"] and r["TP"] + r["TN"] + r["FP"] + r["FN"] == r["test_rows"] for r in got.values())

    assert retraining.model_in_service(spark, table_dir) is None
    decided = {r["model"]: r for r in retraining.promote_challenger(spark, table_dir).collect()}
    assert [decided[m]["train_rows"] for m in ("champion", "challenger")] == [920, 1530] and decided["champion"]["test_rows"] == 310
    assert [m for m, r in decided.items() if r["in_service"]] == ["champion"]  # both rank perfectly
    path = retraining.model_in_service(spark, table_dir)
    assert "gbt_champion" in path and modeling.batch_score_transactions(spark, table_dir, path).count() == 1840


def test_months_without_payments_or_fraud(spark, table_dir):
    write_txns(spark, table_dir, [txn(1), txn(2, ts="2024-06-03 10:00:00", label=1, arrived=95 * DAY)])
    got = {r["test_month"].month: tuple(r)[1:] for r in retraining.monthly_retrain_backtest(spark, table_dir).collect()}
    assert got[4] == (1, 0, 0, 0, *[None] * 5) and got[6] == (1, 0, 1, 1, *[None] * 5)
    assert got[8] == (2, 1, 0, 0, None, 0, 0, 0, 0)
    decided = {r["model"]: r for r in retraining.promote_challenger(spark, table_dir).collect()}
    assert decided["challenger"]["in_service"] and not decided["champion"]["in_service"] and decided["challenger"]["AUC"] is None


def _table(spark):
    value = F.when(F.col("id") % 5 != 0, F.col("label") * 3 + F.col("id") % 7)
    return spark.range(1500).withColumn("label", (F.col("id") % 11 == 0).cast("int")).select("id", "label", value.alias("x"), F.lit(None).cast("double").alias("none"), F.lit(float("nan")).alias("nan"))


def test_any_columns_and_missing_values(spark, tmp_path):
    rows = _table(spark)
    trained = modeling.train_on_features(rows, "gbt", "id", "label", ["x", "none", "nan"])
    scores = {r["transaction_id"]: r["score"] for r in trained.scores.collect()}
    assert set(scores) == {r["id"] for r in rows.where(~mx.sampling.is_train("id")).collect()}
    assert trained.metrics.first()["AUC"] > 0.6
    renamed = rows.toDF("key", "odd name`", "is_fraud", "transaction_id", "b")
    again = modeling.train_on_features(renamed, "gbt", "key", "`odd name```", ["is_fraud", "transaction_id", "b"])
    assert {r["transaction_id"]: r["score"] for r in again.scores.collect()} == scores
    again.model.write().save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    back = {r["key"]: r["score"] for r in mx.score(loaded, renamed, keep=("key",)).collect()}
    assert len(back) == 1500 and all(back[k] == s for k, s in scores.items())
    with pytest.raises(ValueError):
        modeling.train_on_features(rows, "svm", "id", "label", ["x"])
