"""Retraining over time: what would a model have known, and does a newer one deserve to replace it?

The feed corrects itself: chargebacks and re-sends arrive weeks after a payment.  So
each delivery is kept with the time from which and until which it was the latest of its
transaction, and a training set of any day is one filter on that table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.timeparse import parse_event_time
from txnrisk.operators import features as fx
from txnrisk.operators import models as mx
from txnrisk.plans.comparison import auc_differences
from txnrisk.plans.modeling import log_runs, model_metrics, save_model
from txnrisk.session import source_id
from txnrisk.sources import sinks
from txnrisk.sources.tables import read_card_txns

FIRST_DAY = dt.datetime(2024, 3, 1)
TEST_MONTHS = tuple(dt.datetime(2024, month, 1) for month in range(4, 9))
SIGNIFICANT_Z = 1.96


def feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable deliveries with un-encoded features, event_time, and the times known_from and known_until.

    ``known_until`` is null for current versions.  An unusable delivery also ends the one before it.
    """
    raw = read_card_txns(spark, data_dir).select("transaction_id", "ingested_at", *fx.RAW_FEATURE_INPUTS).dropDuplicates(["transaction_id", "ingested_at"])
    following = F.lead("ingested_at").over(Window.partitionBy("transaction_id").orderBy("ingested_at"))
    rows = raw.withColumn("known_until", following).withColumnRenamed("ingested_at", "known_from")
    rows = rows.withColumn("event_time", parse_event_time("timestamp"))
    return spark.read.parquet(sinks.write_parquet_version(fx.feature_rows(rows, keep=("event_time", "known_from", "known_until")), spark, "training", "feed_history"))


def _time(t: dt.datetime):
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def known_before(history: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Payments from FIRST_DAY to the cut-off, as they were known then."""
    c = _time(cutoff)
    latest = (F.col("known_from") < c) & (F.col("known_until").isNull() | (F.col("known_until") >= c))
    return history.where(latest & (F.col("event_time") >= _time(FIRST_DAY)) & (F.col("event_time") < c))


def current_between(history: DataFrame, start: dt.datetime, end: dt.datetime | None = None) -> DataFrame:
    """Current versions of payments from ``start`` on, and before ``end``."""
    rows = history.where(F.col("known_until").isNull() & (F.col("event_time") >= _time(start)))
    return rows if end is None else rows.where(F.col("event_time") < _time(end))


def _classes(rows: DataFrame) -> tuple[int, int]:
    """Rows and frauds."""
    return tuple(rows.agg(F.count(F.lit(1)), F.count_if(F.col("is_fraud") == 1)).first())


def _has_both(rows: int, frauds: int) -> bool:
    return 0 < frauds < rows


def monthly_retrain_backtest(spark: SparkSession, data_dir: str, parallelism: int = 3) -> DataFrame:
    """Per month: fit the boosted model on what was known when it began, and test it on the month's payments."""
    history = feed_history(spark, data_dir)

    def backtest(month: dt.datetime):
        train = known_before(history, month)
        test = current_between(history, month, (month + dt.timedelta(days=31)).replace(day=1)).join(train.select("transaction_id"), "transaction_id", "left_anti")
        counts = (*_classes(train), *_classes(test))
        if not _has_both(*counts[:2]):
            return (month.date(), *counts, *[None] * 5), None
        prep = mx.prepare_sides(train, test)
        model = mx.fit_encoded(mx.estimator("gbt", max_bins=prep.max_bins), prep.rows_for("gbt"))
        metrics = model_metrics(mx.score(model, prep.test).withColumn("model", F.lit("gbt")))
        found = metrics.first()
        prep.release()
        values = [found[c] for c in ("AUC", "TP", "TN", "FP", "FN")] if found else [None, 0, 0, 0, 0]
        return (month.date(), *counts, *values), spark.createDataFrame([found], metrics.schema) if found else None

    results = mx.run_parallel([lambda m=m: backtest(m) for m in TEST_MONTHS], parallelism)
    for _, metrics in results:
        if metrics is not None:
            log_runs(spark, metrics)
    return spark.createDataFrame(
        [row for row, _ in results],
        "test_month date, train_rows long, train_frauds long, test_rows long, test_frauds long, AUC double, TP long, TN long, FP long, FN long",
    )


def promote_challenger(
    spark: SparkSession, data_dir: str, champion: dt.datetime = dt.datetime(2024, 6, 1), challenger: dt.datetime = dt.datetime(2024, 8, 1)
) -> DataFrame:
    """Compare the model of an earlier cut-off with a later one's on the newest payments, and decide which one serves.

    The later one takes over if it ranks fraud significantly better.  Both stay saved, and each
    decision is recorded with their paths, so ``model_in_service`` finds the right one and a switch can be undone.
    """
    history = feed_history(spark, data_dir)
    cutoffs = {"champion": champion, "challenger": challenger}
    known = {name: known_before(history, cutoff) for name, cutoff in cutoffs.items()}
    test = current_between(history, challenger)
    for train in known.values():
        test = test.join(train.select("transaction_id"), "transaction_id", "left_anti")
    # Both models are tested on these rows.
    test = spark.read.parquet(sinks.write_parquet_version(test, spark, "training", "newest_payments"))
    test_counts = _classes(test)

    def fit(name: str):
        counts = _classes(known[name])
        if not _has_both(*counts):
            return counts, None, None
        prep = mx.prepare_sides(known[name], test)
        model = mx.fit_encoded(mx.estimator("gbt", max_bins=prep.max_bins), prep.rows_for("gbt"))
        path = save_model(spark, data_dir, mx.encoded_pipeline(prep.index, model), f"gbt_{name}")
        scores = spark.read.parquet(sinks.write_parquet_version(mx.score(model, prep.test), spark, "scores", name))
        prep.release()
        return counts, path, scores

    fitted = dict(zip(known, mx.run_parallel([lambda n=n: fit(n) for n in known], 2)))
    auc, z = dict.fromkeys(known), None
    scores = {name: found[2] for name, found in fitted.items() if found[2] is not None}
    if _has_both(*test_counts):
        for name, scored in scores.items():
            auc[name] = model_metrics(scored.withColumn("model", F.lit(name))).first()["AUC"]
        if len(scores) == 2:
            new, old = [scores[n].select("transaction_id", "is_fraud", F.col("score").alias(c)) for n, c in (("challenger", "score_a"), ("champion", "score_b"))]
            shared = new.join(old, ["transaction_id", "is_fraud"]).groupBy("is_fraud", "score_a", "score_b").agg(F.count(F.lit(1)).alias("n"))
            compared = auc_differences(shared.select(F.lit("challenger").alias("run_a"), F.lit("champion").alias("run_b"), "*")).first()
            z = compared["z"] if compared else None
    serves = "challenger" if list(scores) == ["challenger"] or (z is not None and z > SIGNIFICANT_Z) else "champion"
    rows = [(name, *fitted[name][0], *test_counts, auc[name], z, name == serves, fitted[name][1]) for name in known]
    decision = spark.createDataFrame(
        rows, "model string, train_rows long, train_frauds long, test_rows long, test_frauds long, AUC double, z double, in_service boolean, model_path string"
    )
    path = sinks.write_parquet_version(decision.coalesce(1), spark, "model_decisions", source_id(data_dir))
    return spark.read.parquet(path).drop("model_path")


def model_in_service(spark: SparkSession, data_dir: str) -> str | None:
    """Path of the model that the latest decision put in service, for the scoring jobs' ``model_path``."""
    path = sinks.latest_version_path(spark, "model_decisions", source_id(data_dir))
    found = spark.read.parquet(path).where("in_service").first() if path else None
    return found["model_path"] if found else None
