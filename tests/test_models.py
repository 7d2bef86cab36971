"""Model jobs: their laws, the unknown-model error and the logistic optimum."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from txnrisk.operators import features as fx
from txnrisk.operators import models as mx
from txnrisk.operators import tuning
from txnrisk.operators.ordered import exact_auc
from txnrisk.operators.versions import current_versions
from txnrisk.plans import features as feat
from txnrisk.plans import modeling
from txnrisk.sources.tables import read_card_txns


def test_unknown_model_type_is_rejected():
    with pytest.raises(ValueError):
        mx.estimator("svm")


@pytest.mark.parametrize(
    "job", ["train_evaluate_logistic", "train_evaluate_random_forest", "train_evaluate_gbt", "class_weighted_logistic"]
)
def test_train_evaluate_laws(spark, sf001, job):
    scores = getattr(modeling, job)(spark, sf001)
    test_ids = feat.train_test_split(spark, sf001).where("split = 'test'")
    assert scores.count() == test_ids.count() == scores.select("transaction_id").distinct().count()
    assert scores.join(test_ids, "transaction_id", "left_anti").count() == 0
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scores.where((F.col("score") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
    assert exact_auc(scores, []).collect()[0]["AUC"] > 0.6


def test_forest_is_repeatable(spark, sf001):
    prep = modeling._prepared(spark, sf001)
    a = mx.score(mx.fit_encoded(mx.estimator("random_forest", max_bins=prep.max_bins), prep.train), prep.test)
    b = mx.score(mx.fit_encoded(mx.estimator("random_forest", max_bins=prep.max_bins), prep.train), prep.test)
    j = a.join(b.withColumnRenamed("score", "s2").drop("prediction", "is_fraud"), "transaction_id")
    assert j.where(F.abs(F.col("score") - F.col("s2")) > 1e-12).count() == 0
    prep.release()


def test_logistic_coefficients_are_the_mle(spark, sf001):
    got = {r["term"]: r["coefficient"] for r in modeling.logistic_coefficients(spark, sf001).collect()}
    prep = modeling._prepared(spark, sf001)
    data = prep.train.select(*fx.FEATURE_COLUMNS, "label").toPandas()
    prep.release()
    x = np.column_stack([np.ones(len(data)), data[list(fx.FEATURE_COLUMNS)].to_numpy(float)])
    y = data["label"].to_numpy(float)
    beta = np.zeros(x.shape[1])
    for _ in range(50):  # Newton-Raphson on the log-likelihood
        p = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (y - p)
        hess = (x * (p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(hess, grad)
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    names = ["intercept", *fx.FEATURE_COLUMNS]
    for name, b in zip(names, beta):
        assert got[name] == pytest.approx(b, rel=1e-3, abs=1e-4), name


def test_tuning_reports_fold_and_holdout_auc(spark, sf001):
    t = modeling.tune_random_forest(spark, sf001).collect()
    assert len(t) == 4 and sum(r["is_best"] for r in t) == 1
    best = [r for r in t if r["is_best"]][0]
    assert best["cv_mean_auc"] == max(r["cv_mean_auc"] for r in t)
    assert 0 <= best["holdout_auc"] <= 1
    assert all(r["holdout_auc"] is None for r in t if not r["is_best"])


def test_cross_validation_rows_per_fold(spark, sf001):
    rows = modeling.cross_validate_grid(spark, sf001).collect()
    assert len(rows) == 12
    per_fold = {}
    for r in rows:
        per_fold.setdefault(r["fold"], set()).add(r["rows"])
        assert 0 <= r["auc"] <= 1
    assert all(len(v) == 1 for v in per_fold.values())


def test_gbt_report_and_before_split_leak(spark, sf001):
    report = modeling.gbt_threshold_report(spark, sf001).collect()
    assert [r["threshold"] for r in sorted(report, key=lambda r: r["threshold"])] == [0.05, 0.1, 0.2, 0.3, 0.4, 0.5]
    assert len({r["TP"] + r["FN"] for r in report}) == 1
    with pytest.raises(ValueError):
        modeling.gbt_threshold_report(spark, sf001, operating_threshold=0.25)
    leaky = modeling.benchmark_rebalance_before_split(spark, sf001).collect()
    assert len({r["TP"] + r["FN"] for r in leaky}) == 1
    total = leaky[0]["TP"] + leaky[0]["FN"] + leaky[0]["TN"] + leaky[0]["FP"]
    assert 0.2 < (leaky[0]["TP"] + leaky[0]["FN"]) / total < 0.45


def test_benchmark_job_writes_everything_and_reuses_clean_table(spark, sf001, tmp_path):
    import glob
    import json
    import os

    root = str(tmp_path / "out")
    old = spark.conf.get("spark.txnrisk.output.dir")
    spark.conf.set("spark.txnrisk.output.dir", root)
    try:
        first = {r["model"]: r for r in modeling.fraud_model_benchmark(spark, sf001).collect()}
        clean_dirs = sorted(glob.glob(os.path.join(root, "clean_transactions", "*", "data-*")))
        modeling.fraud_model_benchmark(spark, sf001)
        assert sorted(glob.glob(os.path.join(root, "clean_transactions", "*", "data-*"))) == clean_dirs
    finally:
        spark.conf.set("spark.txnrisk.output.dir", old)
    assert list(first) == ["logistic", "random_forest", "gbt"]
    test_rows = feat.train_test_split(spark, sf001).where("split = 'test'")
    pos = test_rows.where("is_fraud = 1").count()
    neg = test_rows.where("is_fraud = 0").count()
    for r in first.values():
        assert r["TP"] + r["FN"] == pos and r["TN"] + r["FP"] == neg and 0 <= r["AUC"] <= 1
    for part in ["model_comparison", "gbt_threshold_sweep", "gbt_confusion_matrix_030", "quarantine", "features"]:
        assert glob.glob(os.path.join(root, "benchmark", part, "*", "_SUCCESS")), part
    doc = glob.glob(os.path.join(root, "benchmark", "metrics_json", "*", "part-*.json"))[0]
    data = json.loads(open(doc).read().splitlines()[0])
    assert set(data["models"]) == {"logistic", "random_forest", "gbt"} and data["random_forest_cv_auc"] > 0
    log = spark.read.parquet(os.path.join(root, "run_log"))
    assert log.count() == 2 * 3 * 8
    assert len(glob.glob(os.path.join(root, "models", "*", "gbt", "*", "_COMPLETE"))) == 2


def test_training_on_a_frame_with_other_names(spark, sf0001):
    rows = current_versions(read_card_txns(spark, sf0001)).withColumnsRenamed({"transaction_id": "id", "is_fraud": "bad"})
    rows = rows.withColumn("is_fraud", F.lit("not the label"))
    trained = modeling.train_on_rows(rows, "logistic", id_column="id", label_column="bad")
    truth = rows.select(F.col("id").alias("transaction_id"), "bad")
    assert trained.scores.count() > 0
    assert trained.scores.join(truth, "transaction_id").where("bad <> is_fraud").count() == 0
    metrics = trained.metrics.first()
    assert metrics["TP"] + metrics["TN"] + metrics["FP"] + metrics["FN"] == trained.scores.count()


def test_a_model_serves_its_own_source_only(spark, sf0001):
    modeling.save_fraud_model(spark, sf0001)
    assert modeling.latest_model_path(spark, sf0001) is not None
    assert modeling.latest_model_path(spark, "/another/feed") is None


def test_training_rows_keep_their_partitioning(spark, sf0001):
    prep = mx.prepare_split(feat.usable_rows(spark, sf0001))
    assert prep.train.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    prep.release()


def test_trees_take_any_number_of_locations_as_categories(spark, tmp_path):
    """Made-up payments, nearly all with a location of their own."""
    rows = spark.range(150_000).selectExpr(
        "id as transaction_id", "cast(id % 24 as int) as hour_of_day", "1 as day_of_week", "1D as amount_log", "'food' as merchant_category",
        "concat('place ', if(id % 9 = 0, 0, id)) as location", "'web' as device_type", "cast(id % 9 = 0 as int) as is_fraud",
    )
    prep = mx.prepare_split(rows)
    assert prep.max_bins > 100_000
    fitted = mx.fit_encoded(mx.estimator("gbt", max_bins=prep.max_bins, maxIter=1, maxDepth=1), prep.train)
    assert "in {" in fitted.toDebugString[:2_000_000]  # a split by a set of categories
    mx.encoded_pipeline(prep.index, fitted).write().save(str(tmp_path / "model"))
    prep.release()
    known = rows.where("transaction_id < 900").where(mx.sampling.is_train("transaction_id"))  # the others have unseen locations
    scored = mx.score(PipelineModel.load(str(tmp_path / "model")), known)
    assert scored.where("(score > 0.5) = (is_fraud = 1)").count() == known.count() > 600


def test_training_partitions_follow_the_rows(spark):
    """A forest merges its statistics from every partition, so a small table has few, whatever the shuffle setting."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, 200)
    try:
        parts = [mx.stable(spark.range(10), ["id"], rows).rdd.getNumPartitions() for rows in (10, 20_000_000, 10**10)]
    finally:
        spark.conf.set(name, before)
    assert parts == [24, 40, 200]


def payments(spark, n):
    """Made-up payments: fraud is frequent at night and for large amounts."""
    rows = spark.range(n).selectExpr(
        "id as transaction_id", "cast(id % 24 as int) as hour_of_day", "cast(id % 7 + 1 as int) as day_of_week", "ln(1 + pmod(hash(id), 9973) / 7D) as amount_log",
        "if(id % 5 = 0, 'food', 'travel') as merchant_category", "concat('place ', id % 3) as location", "'web' as device_type",
    )
    return rows.selectExpr("*", "cast(pmod(hash(id_text), 100) < if(hour_of_day < 6, 20, 2) + if(amount_log > 6.5, 30, 0) as int) as is_fraud".replace("id_text", "cast(transaction_id as string)"))


def test_trees_fitted_on_equal_rows_hold_for_every_amount(spark):
    """Grouped rows are fewer but stand for all; the trees cannot tell an amount from its level."""
    prep = mx.prepare_split(payments(spark, 40_000))
    grouped = mx.equal_rows(prep.written, prep.max_bins, least=1)
    assert grouped.agg(F.sum("weight")).first()[0] == prep.train.count()
    assert grouped.count() < prep.train.count() / 2
    assert grouped.select("amount_log").distinct().count() == prep.max_bins
    levels = sorted(r[0] for r in grouped.select("amount_log").distinct().collect())
    fitted = mx.fit_encoded(mx.estimator("gbt", max_bins=prep.max_bins), grouped)
    exact = mx.score(fitted, prep.test)
    near = mx.score(fitted, prep.test.withColumn("amount_log", mx.nearest_level(F.col("amount_log"), levels)))
    assert exact.exceptAll(near).count() == 0
    by_row = exact_auc(mx.score(mx.fit_encoded(mx.estimator("gbt", max_bins=prep.max_bins), prep.train), prep.test), []).first()["AUC"]
    assert exact_auc(exact, []).first()["AUC"] == pytest.approx(by_row, abs=0.01)
    grouped.unpersist()
    prep.release()


def test_folds_of_equal_rows_measure_every_row(spark):
    prep = mx.prepare_split(payments(spark, 20_000))
    folded = tuning.with_folds(prep.train)
    rows = tuning.fold_rows(folded, prep.max_bins, least=1)
    _, _, _, auc, n = tuning.fold_fit_tasks(rows, [(5, 4, 1)], prep.max_bins)[0]()
    held_out = folded.where("_fold = 1")
    assert n == held_out.count()
    assert rows.fitted[1].agg(F.sum("weight")).first()[0] == folded.where("_fold <> 1").count()
    model = mx.fit_encoded(mx.estimator("random_forest", max_bins=prep.max_bins, numTrees=5, maxDepth=4), rows.fitted[1])
    assert auc == pytest.approx(exact_auc(mx.score(model, held_out), []).first()["AUC"], abs=1e-12)
    rows.release()
    prep.release()


def test_large_training_tables_are_grouped_for_trees_only(spark):
    prep = mx.prepare_split(payments(spark, 130_000))
    assert prep.rows_for("logistic") is prep.train
    assert prep.rows_for("gbt").count() < prep.written.count() / 2
    prep.release()


def test_small_grouped_tables_have_few_partitions(spark):
    """Forests merge the statistics of all nodes from each partition."""
    rows = payments(spark, 60_000).selectExpr("*", "0D as merchant_category_index", "0D as location_index", "0D as device_type_index", "cast(is_fraud as double) as label")
    grouped = mx.equal_rows(rows, 32, least=1)
    assert grouped.count() < mx.PARTITION_GROUPS
    assert grouped.rdd.getNumPartitions() == 1
    grouped.unpersist()


def test_split_sides_are_read_in_few_partitions(spark):
    train, test = mx.stored_sides(payments(spark, 1_000).repartition(50, "transaction_id"))
    assert train.count() + test.count() == 1_000
    assert train.where(~mx.sampling.is_train("transaction_id")).count() == test.where(mx.sampling.is_train("transaction_id")).count() == 0
    assert train.rdd.getNumPartitions() < 50
