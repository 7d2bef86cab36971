"""Model training, tuning, scoring and the end-to-end fraud benchmark.

Protocol (default, leak-free): split usable transactions by id hash
(80/20), fit the category encoding on training rows only, oversample
training fraud to a 0.3 share, fit the classifiers, and measure them on
the untouched test rows.  ``benchmark_rebalance_before_split`` reproduces
the older protocol that oversamples before splitting, to show its leak.

Scores are P(fraud); the hard prediction is 1.0 when the score is above
0.5.  AUC is exact with ties counting half.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.text import CATEGORY_COLUMNS
from txnrisk.operators import evaluation as ev
from txnrisk.operators import features as fx
from txnrisk.operators import models as mx
from txnrisk.operators import sampling
from txnrisk.operators.ordered import exact_auc
from txnrisk.operators import tuning
from txnrisk.operators.tuning import fold_aucs, grid_means
from txnrisk.plans.features import usable_rows
from txnrisk.plans.quality import load_or_create_transactions
from txnrisk.session import source_id
from txnrisk.sources import sinks

EXPERIMENT = "fraud_detection_experiments"
METRICS = ["AUC", "TP", "TN", "FP", "FN", "Precision", "Recall", "F1"]
SCORE_COLUMNS = ["transaction_id", "is_fraud", "score", "prediction"]


# ---------------------------------------------------------------- helpers
def _prepared(spark: SparkSession, data_dir: str, ratio: float | None = 0.3) -> mx.PreparedData:
    return mx.prepare_split(usable_rows(spark, data_dir), ratio)


def model_metrics(scored: DataFrame, by=("model",)) -> DataFrame:
    """Eight metrics per model from (score, prediction, is_fraud) rows."""
    by = list(by)
    counts = ev.confusion_counts(scored, by, F.col("prediction") == 1.0)
    auc = exact_auc(scored, by).select(*by, "AUC")
    return ev.with_ratios(counts.join(auc, on=by, how="left")).select(*by, *METRICS)


def log_runs(spark: SparkSession, metrics: DataFrame, experiment: str = EXPERIMENT) -> None:
    """Append one run-log entry (eight metric rows) per model row of ``metrics``."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    with_ids = metrics.withColumn("run_id", F.concat(F.lit("run-" + uuid.uuid4().hex[:8] + "-"), F.col("model")))
    long = sinks.long_metrics(with_ids.withColumnRenamed("model", "model_type"), ["run_id", "model_type"], METRICS)
    entries = long.select(
        "run_id",
        F.lit(experiment).alias("experiment"),
        F.concat(F.col("model_type"), F.lit("_run")).alias("run_name"),
        "model_type",
        "metric",
        "value",
        F.lit(now).cast("timestamp_ntz").alias("logged_at"),
    )
    sinks.append_run_log(entries, spark)


def save_model(spark: SparkSession, data_dir: str, model: PipelineModel, model_type: str) -> str:
    path = sinks.new_version_path(spark, "models", source_id(data_dir), model_type)
    model.write().save(path)
    sinks.mark_complete(spark, path)
    return path


def latest_model_path(spark: SparkSession, data_dir: str, model_type: str = "gbt") -> str | None:
    """The newest model of a type that was trained on this source."""
    return sinks.latest_version_path(spark, "models", source_id(data_dir), model_type, marker="_COMPLETE")


def _fit_and_score(prep: mx.PreparedData, model_type: str):
    clf = mx.estimator(model_type, max_bins=prep.max_bins)
    m = mx.fit_encoded(clf, prep.rows_for(model_type))
    return m, mx.score(m, prep.test)


class TrainedModel(NamedTuple):
    model: PipelineModel  # encoding and classifier; scores raw feature rows
    metrics: DataFrame  # one row: AUC, confusion counts and ratios on the test side
    scores: DataFrame  # the test side: transaction_id, is_fraud, score, prediction


def train_on_rows(
    rows: DataFrame, model_type: str, id_column: str = "transaction_id", label_column: str = "is_fraud"
) -> TrainedModel:
    """Fit and test one model type on any DataFrame of transactions.

    ``rows`` hold one row per transaction: an id, a 0/1 label, the time
    (``timestamp`` as text, or a parsed ``event_time``), ``amount`` and the three
    category columns.  Other columns are ignored.  Split, encoding and
    oversampling are those of the training jobs.
    """
    if model_type not in mx.MODEL_TYPES:
        mx.estimator(model_type)  # raises the ValueError naming the valid types
    time = "event_time" if "event_time" in rows.columns else "timestamp"
    named = rows.select(
        F.col(id_column).alias("transaction_id"), F.col(label_column).alias("is_fraud"), time, "amount", *CATEGORY_COLUMNS
    )
    prep = mx.prepare_split(fx.feature_rows(named))
    model, scored = _fit_and_score(prep, model_type)
    scores = _write_scores(rows.sparkSession, scored, "scores", model_type)
    prep.release()
    metrics = model_metrics(scores.withColumn("model", F.lit(model_type)))
    return TrainedModel(mx.encoded_pipeline(prep.index, model), metrics, scores)


def train_on_features(
    table: DataFrame, model_type: str, id_column: str, label_column: str, feature_columns: Sequence[str]
) -> TrainedModel:
    """Fit and test one model type on any numeric columns of any table.

    ``table`` holds one row per id, with a 0/1 label.  Missing values are filled with the
    mean of the training side, so no row is dropped.  Split and oversampling are those of the training jobs.
    """
    classifier = mx.estimator(model_type)
    spark = table.sparkSession
    features = {f"feature_{i}": F.col(f"`{c.replace('`', '``')}`") for i, c in enumerate(feature_columns)}
    rows = table.select(F.col(id_column).alias("transaction_id"), F.col(label_column).cast("int").alias("is_fraud"), *[c.alias(n) for n, c in features.items()])
    rows = spark.read.parquet(sinks.write_parquet_version(rows.where("is_fraud in (0, 1)"), spark, "training", "features"))
    train = sampling.train_rows(rows)
    n0, n1 = sampling.class_sizes(train)
    encoding = mx.filled_features(train, list(features))
    plan = sampling.plan_oversampling(n0, n1)
    balanced = sampling.oversample(train, plan)
    encoded = encoding.transform(mx.with_label(balanced)).select("transaction_id", "copy_no", "label", "features")
    encoded = mx.stable(encoded, ["transaction_id", "copy_no"], n0 + plan.positives_out).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = PipelineModel(stages=[*encoding.stages, classifier.fit(encoded)])
    encoded.unpersist()
    scores = _write_scores(spark, mx.score(fitted, sampling.test_rows(rows)), "scores", model_type)
    # The saved stages take the caller's columns.
    named = SQLTransformer(statement=f"SELECT *, {', '.join(f'`{c}` AS feature_{i}' for i, c in enumerate(x.replace('`', '``') for x in feature_columns))} FROM __THIS__")
    return TrainedModel(PipelineModel(stages=[named, *fitted.stages]), model_metrics(scores.withColumn("model", F.lit(model_type))), scores)


def _write_scores(spark, scored: DataFrame, *name: str) -> DataFrame:
    path = sinks.write_parquet_version(scored.select(*SCORE_COLUMNS), spark, *name)
    return spark.read.parquet(path)


def train_evaluate(spark: SparkSession, data_dir: str, model_type: str, experiment: str = EXPERIMENT) -> DataFrame:
    """Fit one model type on the rebalanced training side and score the test side.

    Persists the fitted model with its encoding, appends a run-log entry with
    the eight test metrics, and returns the test scores.
    """
    if model_type not in mx.MODEL_TYPES:
        mx.estimator(model_type)  # raises the ValueError naming the valid types
    prep = _prepared(spark, data_dir)
    model, scored = _fit_and_score(prep, model_type)
    out = _write_scores(spark, scored, "scores", model_type)
    save_model(spark, data_dir, mx.encoded_pipeline(prep.index, model), model_type)
    log_runs(spark, model_metrics(out.withColumn("model", F.lit(model_type))), experiment)
    prep.release()
    return out


# ---------------------------------------------------------------- jobs
def train_evaluate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised logistic regression; test scores of the untouched test side."""
    return train_evaluate(spark, data_dir, "logistic")


def train_evaluate_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-tree random forest (depth 5); test scores of the untouched test side."""
    return train_evaluate(spark, data_dir, "random_forest")


def train_evaluate_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (10 iterations, depth 5); test scores of the untouched test side."""
    return train_evaluate(spark, data_dir, "gbt")


def gbt_threshold_report(spark: SparkSession, data_dir: str, operating_threshold: float = 0.30) -> DataFrame:
    """Sweep of the boosted model's test probabilities over six thresholds, written as CSV.

    Fails when the operating threshold is not one of the swept thresholds.
    """
    ev.check_threshold_listed(ev.DEFAULT_THRESHOLDS, operating_threshold)
    scored = train_evaluate(spark, data_dir, "gbt")
    sweep = ev.threshold_sweep(scored, [], ev.DEFAULT_THRESHOLDS)
    path = sinks.write_csv_version(sweep, spark, "gbt_threshold_sweep", single_file=True)
    return sinks.read_csv(spark, path, sweep.schema)


def save_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted model with its encoding on the rebalanced training side and save it."""
    prep = _prepared(spark, data_dir)
    model = mx.fit_encoded(mx.estimator("gbt", max_bins=prep.max_bins), prep.rows_for("gbt"))
    path = save_model(spark, data_dir, mx.encoded_pipeline(prep.index, model), "gbt")
    counts = prep.written.agg(F.count(F.lit(1)).alias("training_rows"), F.count_if(F.col("label") == 1).alias("training_positives"))
    out = counts.select(F.lit("gbt").alias("model_type"), F.lit(path).alias("model_path"), "training_rows", "training_positives")
    out = out.persist()
    out.count()
    prep.release()
    return out


def load_or_train_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> PipelineModel:
    """The newest boosted model of this source, fitting and saving one when none exists yet."""
    path = model_path or latest_model_path(spark, data_dir, "gbt")
    if path is None:
        save_fraud_model(spark, data_dir)
        path = latest_model_path(spark, data_dir, "gbt")
    return PipelineModel.load(path)


def batch_score_transactions(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every current transaction (valid time, amount above -1) with the saved model; written."""
    model = load_or_train_model(spark, data_dir, model_path)
    rows = usable_rows(spark, data_dir, require_label=False)
    scored = mx.score(model, rows, keep=("transaction_id",))
    path = sinks.write_parquet_version(scored, spark, "batch_scores")
    return spark.read.parquet(path)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised maximum-likelihood logistic coefficients in original feature units."""
    prep = _prepared(spark, data_dir)
    lr = mx.estimator("logistic", maxIter=1000, tol=1e-12)
    m = mx.fit_encoded(lr, prep.train)
    terms = [("intercept", float(m.intercept))] + [
        (name, float(c)) for name, c in zip(fx.FEATURE_COLUMNS, m.coefficients.toArray())
    ]
    prep.release()
    return spark.createDataFrame(terms, "term string, coefficient double")


def class_weighted_logistic(spark: SparkSession, data_dir: str, experiment: str = EXPERIMENT) -> DataFrame:
    """Logistic regression with class weights n / (2 n_c) instead of oversampling."""
    prep = _prepared(spark, data_dir, ratio=None)
    c = prep.train.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")
    ).collect()[0]
    w0 = c["n"] / (2.0 * c["n0"]) if c["n0"] else 0.0
    w1 = c["n"] / (2.0 * c["n1"]) if c["n1"] else 0.0
    weighted = prep.train.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(w1)).otherwise(F.lit(w0)))
    lr = mx.estimator("logistic", weightCol="weight")
    m = mx.fit_encoded(lr, weighted)
    out = _write_scores(spark, mx.score(m, prep.test), "scores", "class_weighted_logistic")
    log_runs(spark, model_metrics(out.withColumn("model", F.lit("logistic"))), experiment)
    prep.release()
    return out


def cross_validate_grid(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """Per-fold AUC of each random-forest grid point (numTrees {20, 50} x maxDepth {5, 10})."""
    prep = _prepared(spark, data_dir)
    per_fold = fold_aucs(prep.train, prep.max_bins, parallelism=parallelism).persist()
    per_fold.count()
    prep.release()
    return per_fold


def _tune(
    spark: SparkSession, prep: mx.PreparedData, parallelism: int = 4, extra_tasks=(), extra_costs=(), base_forest=None
):
    """CV grid search, refit of the winner and its hold-out AUC.

    ``extra_tasks`` are other fits to run in the same thread pool (their
    results are returned too).  When the winner has the settings of
    ``base_forest`` (a forest already fitted on the same rows and seed), it
    is reused instead of refitted.
    """
    folded = tuning.with_folds(prep.train)
    grid = tuning.grid_points()
    rows = tuning.fold_rows(folded, prep.max_bins)
    tasks = list(extra_tasks) + tuning.fold_fit_tasks(rows, grid, prep.max_bins)
    costs = list(extra_costs) or [0.0] * len(extra_tasks)
    costs += [nt * md for nt, md, _ in grid]
    results = mx.run_parallel(tasks, parallelism, costs)
    rows.release()
    extra, cv_results = results[: len(extra_tasks)], results[len(extra_tasks):]
    per_fold = tuning.fold_auc_table(spark, cv_results)
    means = grid_means(per_fold).persist()
    best = means.where("is_best").collect()[0]
    nt, md = int(best["num_trees"]), int(best["max_depth"])
    if base_forest is None and extra:
        base_forest = next((m for m in extra if m.__class__.__name__ == "RandomForestClassificationModel"), None)
    if base_forest is not None and base_forest.getNumTrees == nt and base_forest.getOrDefault("maxDepth") == md:
        model = base_forest
    else:
        clf = mx.estimator("random_forest", max_bins=prep.max_bins, numTrees=nt, maxDepth=md)
        model = mx.fit_encoded(clf, prep.rows_for("random_forest"))
    holdout = exact_auc(mx.score(model, prep.test), []).collect()[0]["AUC"]
    table = means.select(
        F.col("num_trees").cast("int"),
        F.col("max_depth").cast("int"),
        "cv_mean_auc",
        "is_best",
        F.when(F.col("is_best"), F.lit(holdout)).cast("double").alias("holdout_auc"),
    )
    return table, model, float(best["cv_mean_auc"]), holdout, extra


def tune_random_forest(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """3-fold grid search of the forest; refits the winner and reports fold-mean and hold-out AUC."""
    prep = _prepared(spark, data_dir)
    table, model, cv_auc, holdout, _ = _tune(spark, prep, parallelism)
    save_model(spark, data_dir, mx.encoded_pipeline(prep.index, model), "random_forest_tuned")
    doc = spark.createDataFrame(
        [(cv_auc, holdout)], "random_forest_cv_auc double, random_forest_holdout_auc double"
    )
    sinks.write_json_document(doc, spark, "tuning_metrics")
    out = table.persist()
    out.count()
    prep.release()
    return out


def _metrics_document(metrics: DataFrame, cv_auc: float | None, holdout: float | None) -> DataFrame:
    entry = F.struct(
        F.col("AUC").cast("double").alias("AUC"),
        *[F.col(c).cast("bigint").alias(c) for c in ("TP", "TN", "FP", "FN")],
        *[F.col(c).cast("double").alias(c) for c in ("Precision", "Recall", "F1")],
    )
    doc = metrics.agg(F.map_from_entries(F.collect_list(F.struct(F.col("model"), entry))).alias("models"))
    return doc.select(
        "models",
        F.lit(cv_auc).cast("double").alias("random_forest_cv_auc"),
        F.lit(holdout).cast("double").alias("random_forest_holdout_auc"),
    )


def fraud_model_benchmark(
    spark: SparkSession, data_dir: str, experiment: str = EXPERIMENT, parallelism: int = 6, clean_target: str | None = None
) -> DataFrame:
    """The whole batch job, leak-free.

    Reuses (or builds and commits) the clean transaction table, quarantines
    rows that fail validation, writes the feature table, splits by id hash,
    fits the encoding and oversamples fraud on the training side only, fits
    the three classifiers concurrently, tunes the forest by 3-fold CV, and
    writes the model comparison (CSV), the metrics (JSON), the boosted
    model's threshold sweep (CSV) and 0.30 confusion matrix, and one run-log
    entry per model.  Returns the comparison.
    """
    clean = load_or_create_transactions(spark, data_dir, clean_target)
    # Clean rows the models cannot use: amount at most -1, or no 0/1 label.
    unusable = F.when(F.col("amount") <= -1, F.lit("bad_amount")).when(F.col("is_fraud").isNull(), F.lit("no_label"))
    sinks.write_parquet_version(
        clean.withColumn("reason", unusable).where(F.col("reason").isNotNull()), spark, "benchmark", "quarantine"
    )
    rows = fx.feature_rows(clean)
    prep = mx.prepare_split(rows, 0.3)
    feats = prep.index.transform(rows).select("transaction_id", *fx.FEATURE_COLUMNS, "is_fraud")
    sinks.write_parquet_version(feats, spark, "benchmark", "features")

    def fit_one(model_type):
        train = prep.rows_for(model_type)
        return lambda: mx.fit_encoded(mx.estimator(model_type, max_bins=prep.max_bins), train)

    # The three models and the twelve cross-validation fits share one pool.
    _, _, cv_auc, holdout, fitted = _tune(
        spark,
        prep,
        parallelism,
        extra_tasks=[fit_one(t) for t in mx.MODEL_TYPES],
        extra_costs=[mx.FIT_COST[t] for t in mx.MODEL_TYPES],
    )
    scored = None
    for model_type, m in zip(mx.MODEL_TYPES, fitted):
        s = mx.score(m, prep.test).withColumn("model", F.lit(model_type))
        scored = s if scored is None else scored.unionByName(s)
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    metrics = model_metrics(scored).persist()
    order = F.when(F.col("model") == "logistic", 0).when(F.col("model") == "random_forest", 1).otherwise(2)
    metrics = metrics.orderBy(order)

    sinks.write_csv_version(metrics, spark, "benchmark", "model_comparison", single_file=True)
    sinks.write_json_document(_metrics_document(metrics, cv_auc, holdout), spark, "benchmark", "metrics_json")
    gbt = scored.where(F.col("model") == "gbt")
    sweep = ev.threshold_sweep(gbt, [], ev.DEFAULT_THRESHOLDS).persist()
    sinks.write_csv_version(sweep, spark, "benchmark", "gbt_threshold_sweep", single_file=True)
    t = ev.check_threshold_listed(ev.DEFAULT_THRESHOLDS, 0.30)
    matrix = ev.confusion_matrix(gbt, [], ev.threshold_flag(t))
    sinks.write_csv_version(matrix, spark, "benchmark", "gbt_confusion_matrix_030", single_file=True)
    log_runs(spark, metrics, experiment)
    for model_type, m in zip(mx.MODEL_TYPES, fitted):
        save_model(spark, data_dir, mx.encoded_pipeline(prep.index, m), model_type)
    result = metrics.collect()
    schema = metrics.schema
    scored.unpersist()
    prep.release()
    return spark.createDataFrame(result, schema)


def benchmark_rebalance_before_split(
    spark: SparkSession, data_dir: str, experiment: str = EXPERIMENT, parallelism: int = 4
) -> DataFrame:
    """Older protocol: encode and oversample all rows, then split copies; test metrics per model."""
    rows = spark.read.parquet(sinks.write_parquet_version(usable_rows(spark, data_dir), spark, "training", "usable_rows"))
    index = mx.fitted_index(rows)
    max_bins = fx.max_bins(index)
    n0, n1 = sampling.class_sizes(rows)
    plan = sampling.plan_oversampling(n0, n1, 0.3)
    over = sampling.oversample(rows, plan)
    enc = mx.with_label(index.transform(over)).withColumn("_test", sampling.copy_is_test())
    enc = spark.read.parquet(sinks.write_parquet_version(enc, spark, "training", "split_copies"))
    train = mx.stable(enc.where(~F.col("_test")), ["transaction_id", "copy_no"], n0 + plan.positives_out).persist(StorageLevel.MEMORY_AND_DISK)
    test = enc.where("_test")

    grouped = mx.equal_rows(enc.where("not _test"), max_bins) or train

    def fit_one(model_type):
        return lambda: mx.fit_encoded(mx.estimator(model_type, max_bins=max_bins), train if model_type == "logistic" else grouped)

    fitted = mx.run_parallel([fit_one(t) for t in mx.MODEL_TYPES], parallelism)
    scored = None
    for model_type, m in zip(mx.MODEL_TYPES, fitted):
        s = mx.score(m, test).withColumn("model", F.lit(model_type))
        scored = s if scored is None else scored.unionByName(s)
    metrics = model_metrics(scored)
    result = metrics.collect()
    out = spark.createDataFrame(result, metrics.schema)
    sinks.write_csv_version(out, spark, "benchmark_before_split", "model_comparison", single_file=True)
    log_runs(spark, out, experiment)
    for d in (train, grouped):
        d.unpersist()
    return out
