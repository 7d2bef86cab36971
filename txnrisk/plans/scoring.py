"""Evaluation jobs over logged model scores (``txn_scores``).

Counting rules shared by all jobs: rows equal in (run_id, transaction_id)
are one score; a score counts when it is a number (not null, not NaN) and,
where a label is needed, is_fraud is 0 or 1.  Jobs that segment or cost
scores look up the transaction's current version in ``card_txns``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.operators import evaluation as ev
from txnrisk.operators.ordered import exact_auc, exact_auc_from_counts
from txnrisk.plans.common import scores, txn_lookup
from txnrisk.sources import sinks

THRESHOLDS = ev.DEFAULT_THRESHOLDS
METRIC_NAMES = ["AUC", "TP", "TN", "FP", "FN", "Precision", "Recall", "F1"]

# ---------------------------------------------------------------- reference SQL
# Shared CTE: distinct labelled numeric score rows.
_VALID = """valid AS (
  SELECT DISTINCT ON (run_id, transaction_id) run_id, model_type, transaction_id, score, prediction, is_fraud
  FROM txn_scores
  WHERE score IS NOT NULL AND NOT isnan(score) AND is_fraud IN (0, 1))"""

_CURRENT = """cur AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1)"""

_THRESHOLDS = "ths AS (SELECT unnest([0.05, 0.10, 0.20, 0.30, 0.40, 0.50]::DOUBLE[]) AS threshold)"

CONFUSION_COUNTS_SQL = f"""WITH {_VALID}
SELECT run_id, max(model_type) AS model_type,
  count(*) FILTER (WHERE prediction = 1.0 AND is_fraud = 1)::BIGINT AS TP,
  count(*) FILTER (WHERE NOT prediction = 1.0 AND is_fraud = 0)::BIGINT AS TN,
  count(*) FILTER (WHERE prediction = 1.0 AND is_fraud = 0)::BIGINT AS FP,
  count(*) FILTER (WHERE NOT prediction = 1.0 AND is_fraud = 1)::BIGINT AS FN
FROM valid GROUP BY run_id"""

PRECISION_RECALL_F1_SQL = f"""WITH c AS ({CONFUSION_COUNTS_SQL})
SELECT run_id,
  CASE WHEN TP + FP > 0 THEN TP::DOUBLE / (TP + FP) ELSE 0.0 END AS Precision,
  CASE WHEN TP + FN > 0 THEN TP::DOUBLE / (TP + FN) ELSE 0.0 END AS Recall,
  CASE WHEN 2 * TP + FP + FN > 0 THEN 2.0 * TP / (2 * TP + FP + FN) ELSE 0.0 END AS F1
FROM c"""

ROC_AUC_SQL = f"""WITH {_VALID},
g AS (SELECT run_id, score,
        count(*) FILTER (WHERE is_fraud = 1) AS pos, count(*) FILTER (WHERE is_fraud = 0) AS neg
      FROM valid GROUP BY run_id, score),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY score
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT run_id,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0
       THEN sum(pos::DOUBLE * (below::DOUBLE + neg::DOUBLE / 2)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS AUC,
  sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives
FROM c GROUP BY run_id"""

THRESHOLD_SWEEP_SQL = f"""WITH {_VALID}, {_THRESHOLDS},
c AS (SELECT v.run_id, t.threshold,
        count(*) FILTER (WHERE v.score >= t.threshold AND v.is_fraud = 1)::BIGINT AS TP,
        count(*) FILTER (WHERE v.score < t.threshold AND v.is_fraud = 0)::BIGINT AS TN,
        count(*) FILTER (WHERE v.score >= t.threshold AND v.is_fraud = 0)::BIGINT AS FP,
        count(*) FILTER (WHERE v.score < t.threshold AND v.is_fraud = 1)::BIGINT AS FN
      FROM valid v CROSS JOIN ths t GROUP BY v.run_id, t.threshold)
SELECT run_id, threshold, TP, TN, FP, FN,
  CASE WHEN TP + FP > 0 THEN TP::DOUBLE / (TP + FP) ELSE 0.0 END AS Precision,
  CASE WHEN TP + FN > 0 THEN TP::DOUBLE / (TP + FN) ELSE 0.0 END AS Recall,
  CASE WHEN 2 * TP + FP + FN > 0 THEN 2.0 * TP / (2 * TP + FP + FN) ELSE 0.0 END AS F1
FROM c"""

CONFUSION_MATRIX_SQL = f"""WITH {_VALID},
c AS (SELECT run_id,
        count(*) FILTER (WHERE score >= 0.30::DOUBLE AND is_fraud = 1)::BIGINT AS TP,
        count(*) FILTER (WHERE score < 0.30::DOUBLE AND is_fraud = 0)::BIGINT AS TN,
        count(*) FILTER (WHERE score >= 0.30::DOUBLE AND is_fraud = 0)::BIGINT AS FP,
        count(*) FILTER (WHERE score < 0.30::DOUBLE AND is_fraud = 1)::BIGINT AS FN
      FROM valid GROUP BY run_id)
SELECT run_id, 0 AS actual, TN AS pred_0, FP AS pred_1 FROM c
UNION ALL
SELECT run_id, 1 AS actual, FN AS pred_0, TP AS pred_1 FROM c"""

MODEL_COMPARISON_SQL = f"""WITH c AS ({CONFUSION_COUNTS_SQL}), a AS ({ROC_AUC_SQL})
SELECT c.run_id, c.model_type AS model, a.AUC, TP, TN, FP, FN,
  CASE WHEN TP + FP > 0 THEN TP::DOUBLE / (TP + FP) ELSE 0.0 END AS Precision,
  CASE WHEN TP + FN > 0 THEN TP::DOUBLE / (TP + FN) ELSE 0.0 END AS Recall,
  CASE WHEN 2 * TP + FP + FN > 0 THEN 2.0 * TP / (2 * TP + FP + FN) ELSE 0.0 END AS F1
FROM c JOIN a USING (run_id)"""

OPERATING_POINT_SQL = f"""WITH s AS ({THRESHOLD_SWEEP_SQL})
SELECT * FROM s WHERE abs(threshold - 0.30::DOUBLE) < 1e-9"""

TAG_OUTCOMES_SQL = f"""WITH {_VALID}
SELECT run_id, transaction_id, score, is_fraud,
  CASE WHEN prediction = 1.0 AND is_fraud = 1 THEN 'TP'
       WHEN prediction = 1.0 AND is_fraud = 0 THEN 'FP'
       WHEN is_fraud = 1 THEN 'FN' ELSE 'TN' END AS outcome
FROM valid"""

ALERT_FLAGS_SQL = """SELECT DISTINCT ON (run_id, transaction_id) run_id, transaction_id, score,
  CASE WHEN score IS NULL OR isnan(score) THEN NULL
       WHEN score >= 0.30::DOUBLE THEN 1.0 ELSE 0.0 END::DOUBLE AS alert
FROM txn_scores"""

BEST_F1_THRESHOLD_SQL = f"""WITH s AS ({THRESHOLD_SWEEP_SQL})
SELECT run_id, threshold, F1, Precision, Recall FROM s
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY F1 DESC, threshold ASC) = 1"""

APPROX_AUC_BINNED_SQL = ROC_AUC_SQL

SCORE_DISTRIBUTION_BY_CLASS_SQL = f"""WITH {_VALID}
SELECT run_id, least(floor(score * 20), 19) / 20 AS band_low,
  count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS positives,
  count(*) FILTER (WHERE is_fraud = 0)::BIGINT AS negatives
FROM valid WHERE score >= 0 AND score <= 1 GROUP BY ALL"""

COST_BASED_EVALUATION_SQL = f"""WITH {_VALID}, {_CURRENT}, {_THRESHOLDS},
j AS (SELECT v.run_id, v.score, v.is_fraud,
        CASE WHEN c.amount IS NULL OR c.amount < 0 THEN 0 ELSE c.amount END::DECIMAL(38, 2) AS amt
      FROM valid v LEFT JOIN cur c USING (transaction_id)),
a AS (SELECT j.run_id, t.threshold,
        count(*) FILTER (WHERE j.score >= t.threshold)::BIGINT AS alerts,
        count(*) FILTER (WHERE j.score < t.threshold AND j.is_fraud = 1)::BIGINT AS missed_fraud,
        coalesce(sum(amt) FILTER (WHERE j.score < t.threshold AND j.is_fraud = 1), 0)::DOUBLE AS missed_amount
      FROM j CROSS JOIN ths t GROUP BY j.run_id, t.threshold)
SELECT run_id, threshold, alerts, missed_fraud, missed_amount,
  5.0 * alerts AS review_total, 5.0 * alerts + missed_amount AS total_cost
FROM a"""

COST_OPTIMAL_THRESHOLD_SQL = f"""WITH e AS ({COST_BASED_EVALUATION_SQL})
SELECT run_id, threshold, total_cost, alerts, missed_fraud FROM e
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY total_cost ASC, threshold ASC) = 1"""

SEGMENT_CONFUSION_SQL = f"""WITH {_VALID}, {_CURRENT},
j AS (SELECT v.*, nullif(lower(trim(c.merchant_category)), '') AS merchant_category
      FROM valid v LEFT JOIN cur c USING (transaction_id)),
k AS (SELECT run_id, merchant_category,
        count(*) FILTER (WHERE prediction = 1.0 AND is_fraud = 1)::BIGINT AS TP,
        count(*) FILTER (WHERE NOT prediction = 1.0 AND is_fraud = 0)::BIGINT AS TN,
        count(*) FILTER (WHERE prediction = 1.0 AND is_fraud = 0)::BIGINT AS FP,
        count(*) FILTER (WHERE NOT prediction = 1.0 AND is_fraud = 1)::BIGINT AS FN
      FROM j GROUP BY ALL)
SELECT *, CASE WHEN TP + FP > 0 THEN TP::DOUBLE / (TP + FP) ELSE 0.0 END AS Precision,
  CASE WHEN TP + FN > 0 THEN TP::DOUBLE / (TP + FN) ELSE 0.0 END AS Recall
FROM k"""

_DAY = """CASE WHEN regexp_full_match(trim(c.timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN CAST(try_strptime(trim(c.timestamp), '%Y-%m-%d %H:%M:%S') AS DATE) END"""

DAILY_MODEL_MONITORING_SQL = f"""WITH {_CURRENT},
s AS (SELECT DISTINCT ON (run_id, transaction_id) * FROM txn_scores WHERE score IS NOT NULL AND NOT isnan(score)),
j AS (SELECT s.*, {_DAY} AS day FROM s LEFT JOIN cur c USING (transaction_id)),
g AS (SELECT run_id, day, score,
        count(*) FILTER (WHERE is_fraud = 1) AS pos, count(*) FILTER (WHERE is_fraud = 0) AS neg
      FROM j WHERE is_fraud IN (0, 1) GROUP BY ALL),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, day ORDER BY score
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
a AS (SELECT run_id, day,
        CASE WHEN sum(pos) > 0 AND sum(neg) > 0
             THEN sum(pos::DOUBLE * (below::DOUBLE + neg::DOUBLE / 2)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS AUC
      FROM c GROUP BY ALL),
m AS (SELECT run_id, day, count(*)::BIGINT AS scored,
        count(*) FILTER (WHERE prediction = 1.0)::BIGINT AS alerts,
        count(*) FILTER (WHERE is_fraud IN (0, 1))::BIGINT AS labelled,
        count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS frauds
      FROM j GROUP BY ALL)
SELECT m.run_id, m.day, scored, alerts, alerts::DOUBLE / scored AS alert_rate, labelled,
  CASE WHEN labelled > 0 THEN frauds::DOUBLE / labelled END AS fraud_rate, a.AUC
FROM m LEFT JOIN a ON m.run_id = a.run_id AND m.day IS NOT DISTINCT FROM a.day"""

ALERT_REVIEW_QUEUE_SQL = f"""WITH {_CURRENT},
s AS (SELECT DISTINCT ON (run_id, transaction_id) * FROM txn_scores WHERE score IS NOT NULL AND NOT isnan(score)),
j AS (SELECT s.run_id, s.transaction_id, s.score, s.is_fraud, c.amount, {_DAY} AS day
      FROM s JOIN cur c USING (transaction_id))
SELECT run_id, day, row_number() OVER (PARTITION BY run_id, day ORDER BY score DESC, transaction_id ASC)::INT AS queue_rank,
  transaction_id, score, amount, is_fraud
FROM j WHERE day IS NOT NULL
QUALIFY queue_rank <= 10"""


# ---------------------------------------------------------------- jobs
def _valid(spark, data_dir, require_label=True) -> DataFrame:
    return ev.valid_scores(scores(spark, data_dir), require_label=require_label)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """TP, TN, FP, FN of each scoring run's logged hard predictions."""
    return ev.run_confusion(_valid(spark, data_dir)).select(
        "run_id", "model_type", "TP", "TN", "FP", "FN"
    )


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of each run's hard predictions (0.0 on empty denominators)."""
    c = ev.run_confusion(_valid(spark, data_dir))
    return ev.with_ratios(c).select("run_id", "Precision", "Recall", "F1")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each run's fraud probability, ties counting half."""
    return exact_auc(_valid(spark, data_dir), ["run_id"]).select("run_id", "AUC", "positives", "negatives")


def threshold_sweep(spark: SparkSession, data_dir: str, thresholds=THRESHOLDS, write: bool = True) -> DataFrame:
    """Confusion counts and ratios per run and alert threshold; also written as CSV."""
    sweep = ev.threshold_sweep(_valid(spark, data_dir), ["run_id"], thresholds)
    if write:
        path = sinks.write_csv_version(sweep, spark, "threshold_sweep", single_file=True)
        return sinks.read_csv(spark, path, sweep.schema)
    return sweep


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.30) -> DataFrame:
    """2x2 matrix per run at the operating threshold: rows actual class, columns predicted."""
    t = ev.check_threshold_listed(THRESHOLDS, threshold)
    return ev.confusion_matrix(_valid(spark, data_dir), ["run_id"], ev.threshold_flag(t))


def model_comparison(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Eight quality metrics per scoring run; also written as CSV."""
    m = ev.model_metrics(_valid(spark, data_dir))
    out = m.select("run_id", F.col("model_type").alias("model"), *METRIC_NAMES)
    if write:
        path = sinks.write_csv_version(out, spark, "model_comparison", single_file=True)
        return sinks.read_csv(spark, path, out.schema)
    return out


def operating_point(spark: SparkSession, data_dir: str, t: float = 0.30) -> DataFrame:
    """Each run's sweep row at threshold ``t``; ValueError when ``t`` is not swept."""
    chosen = ev.check_threshold_listed(THRESHOLDS, t)
    sweep = ev.threshold_sweep(_valid(spark, data_dir), ["run_id"], [chosen])
    return sweep


def tag_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """TP / TN / FP / FN tag of every distinct labelled numeric score row."""
    v = _valid(spark, data_dir)
    flagged = ev.predicted_flag()
    y = F.col("is_fraud")
    outcome = (
        F.when(flagged & (y == 1), "TP")
        .when(flagged & (y == 0), "FP")
        .when(y == 1, "FN")
        .otherwise("TN")
    )
    return v.select("run_id", "transaction_id", "score", "is_fraud", outcome.alias("outcome"))


def alert_flags(spark: SparkSession, data_dir: str, t: float = 0.30) -> DataFrame:
    """Alert flag of every distinct score row: 1.0 at or above ``t``, null without a number."""
    d = ev.distinct_scores(scores(spark, data_dir).select("run_id", "transaction_id", "score"))
    alert = F.when(ev.numeric("score"), (F.col("score") >= F.lit(float(t))).cast("double"))
    return d.select("run_id", "transaction_id", "score", alert.alias("alert"))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the swept threshold with the highest F1 (ties to the lower threshold)."""
    sweep = ev.threshold_sweep(_valid(spark, data_dir), ["run_id"], THRESHOLDS)
    best = ev.best_by(sweep, ["run_id"], "F1", higher=True, tie="threshold")
    return best.select("run_id", "threshold", "F1", "Precision", "Recall")


def approx_auc_binned(spark: SparkSession, data_dir: str, bins: int = 1 << 16, tolerance: float = 0.001) -> DataFrame:
    """AUC of each run from a fixed score histogram: one small aggregation, no sort of scores.

    Pairs inside one bin count as ties, which bounds the error per run.
    Runs whose bound reaches ``tolerance`` are measured exactly instead, so
    every reported value is within ``tolerance`` of the exact AUC.
    """
    valid = _valid(spark, data_dir)
    binned = ev.binned_auc(valid, ["run_id"], bins=bins).persist()
    loose = [r["run_id"] for r in binned.where(F.col("auc_error_bound") >= tolerance).select("run_id").collect()]
    out = binned.select("run_id", "AUC", "positives", "negatives")
    if not loose:
        return out
    exact = exact_auc(valid.where(F.col("run_id").isin(loose)), ["run_id"]).select(
        "run_id", "AUC", "positives", "negatives"
    )
    return out.where(~F.col("run_id").isin(loose)).unionByName(exact)


def score_quantile_cuts(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles 1..99 of each run's scores (sketch-based, mergeable)."""
    v = _valid(spark, data_dir, require_label=False)
    qs = [q / 100.0 for q in range(1, 100)]
    cuts = v.groupBy("run_id").agg(F.percentile_approx("score", qs, accuracy).alias("_cuts"))
    return cuts.select("run_id", F.posexplode("_cuts").alias("_i", "cut")).select(
        "run_id", (F.col("_i") + 1).cast("int").alias("q"), "cut"
    )


def score_distribution_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of scores in bands of 0.05 per run and class."""
    v = _valid(spark, data_dir).where((F.col("score") >= 0) & (F.col("score") <= 1))
    band = (F.least(F.floor(F.col("score") * 20), F.lit(19)) / 20).cast("double")
    return v.groupBy("run_id", band.alias("band_low")).agg(
        F.count_if(F.col("is_fraud") == 1).alias("positives"),
        F.count_if(F.col("is_fraud") == 0).alias("negatives"),
    )


def metrics_document(spark: SparkSession, data_dir: str, random_forest_cv_auc: float | None = None) -> DataFrame:
    """One row: map run_id -> eight metrics, plus the (possibly null) tuning AUC."""
    m = ev.model_metrics(_valid(spark, data_dir))
    entry = F.struct(
        F.col("AUC").cast("double").alias("AUC"),
        *[F.col(c).cast("bigint").alias(c) for c in ("TP", "TN", "FP", "FN")],
        *[F.col(c).cast("double").alias(c) for c in ("Precision", "Recall", "F1")],
    )
    doc = m.agg(F.map_from_entries(F.collect_list(F.struct(F.col("run_id"), entry))).alias("models"))
    return doc.select("models", F.lit(random_forest_cv_auc).cast("double").alias("random_forest_cv_auc"))


def metrics_json_export(spark: SparkSession, data_dir: str, random_forest_cv_auc: float | None = None) -> DataFrame:
    """Write all runs' metrics as one JSON document (null fields kept) and return it."""
    doc = metrics_document(spark, data_dir, random_forest_cv_auc)
    path = sinks.write_json_document(doc, spark, "metrics_json")
    return spark.read.schema(doc.schema).json(path)


def run_log_entries(metrics: DataFrame, experiment: str, logged_at: _dt.datetime) -> DataFrame:
    """Long-format run-log rows of per-run metrics (run_id, model_type and the eight metrics)."""
    long = sinks.long_metrics(metrics, ["run_id", "model_type"], METRIC_NAMES)
    return long.select(
        "run_id",
        F.lit(experiment).alias("experiment"),
        F.concat(F.col("model_type"), F.lit("_run")).alias("run_name"),
        "model_type",
        "metric",
        "value",
        F.lit(logged_at).cast("timestamp_ntz").alias("logged_at"),
    )


def run_log_append(
    spark: SparkSession, data_dir: str, experiment: str = "fraud_detection_experiments", log_path: str | None = None
) -> DataFrame:
    """Append each run's eight metrics to the run-log table; returns the appended rows."""
    m = ev.model_metrics(_valid(spark, data_dir))
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    entries = run_log_entries(m, experiment, now).persist()
    sinks.append_run_log(entries, spark, log_path)
    return entries


# ---------------------------------------------------------------- scores joined with transactions
def _cost_table(spark, data_dir, review_cost: float, thresholds=THRESHOLDS) -> DataFrame:
    v = _valid(spark, data_dir).select("run_id", "transaction_id", "score", "is_fraud")
    amounts = txn_lookup(spark, data_dir, amount=True)
    j = v.join(amounts, on="transaction_id", how="left")
    amt = F.when(F.col("amount").isNull() | (F.col("amount") < 0), F.lit(0)).otherwise(F.col("amount"))
    amt = amt.cast("decimal(38,2)")
    ts = ev.normalize_thresholds(thresholds)
    def missed_fraud(t):
        return (F.col("score") < F.lit(t)) & (F.col("is_fraud") == 1)

    aggs = []
    for i, t in enumerate(ts):
        aggs += [
            F.count_if(F.col("score") >= F.lit(t)).alias(f"_a{i}"),
            F.count_if(missed_fraud(t)).alias(f"_m{i}"),
            F.coalesce(F.sum(F.when(missed_fraud(t), amt)), F.lit(0).cast("decimal(38,2)")).alias(f"_s{i}"),
        ]
    g = j.groupBy("run_id").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(t).alias("threshold"),
                F.col(f"_a{i}").alias("alerts"),
                F.col(f"_m{i}").alias("missed_fraud"),
                F.col(f"_s{i}").cast("double").alias("missed_amount"),
            )
            for i, t in enumerate(ts)
        ]
    )
    e = g.select("run_id", F.explode(rows).alias("_r")).select("run_id", "_r.*")
    e = e.withColumn("review_total", F.lit(float(review_cost)) * F.col("alerts"))
    return e.withColumn("total_cost", F.col("review_total") + F.col("missed_amount"))


def cost_based_evaluation(spark: SparkSession, data_dir: str, review_cost: float = 5.0) -> DataFrame:
    """Expected cost per run and threshold: review cost of alerts plus missed fraud amount."""
    return _cost_table(spark, data_dir, review_cost)


def cost_optimal_threshold(spark: SparkSession, data_dir: str, review_cost: float = 5.0) -> DataFrame:
    """Per run, the threshold with the lowest expected cost (ties to the lower threshold)."""
    e = _cost_table(spark, data_dir, review_cost)
    best = ev.best_by(e, ["run_id"], "total_cost", higher=False, tie="threshold")
    return best.select("run_id", "threshold", "total_cost", "alerts", "missed_fraud")


def segment_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall per run and merchant category."""
    v = _valid(spark, data_dir).select("run_id", "transaction_id", "prediction", "is_fraud")
    cats = txn_lookup(spark, data_dir, category=True)
    j = v.join(cats, on="transaction_id", how="left")
    c = ev.confusion_counts(j, ["run_id", "merchant_category"], ev.predicted_flag())
    return ev.with_ratios(c, include_f1=False)


def daily_model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and transaction day: volume, alert rate, fraud rate and exact AUC.

    One aggregation at (run, day, score) grain carries every counter; the
    daily totals and the AUC are both derived from it, so the join of scores
    with transactions runs once.
    """
    s = _valid(spark, data_dir, require_label=False).select(
        "run_id", "transaction_id", "score", "prediction", "is_fraud"
    )
    days = txn_lookup(spark, data_dir, day=True)
    j = s.join(days, on="transaction_id", how="left")
    y = F.col("is_fraud")
    g = j.groupBy("run_id", "day", "score").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("prediction") == 1.0).alias("alerts"),
        F.count_if(y == 1).alias("_pos"),
        F.count_if(y == 0).alias("_neg"),
    )
    out = exact_auc_from_counts(g, ["run_id", "day"], sums=["scored", "alerts"]).withColumn(
        "labelled", F.col("positives") + F.col("negatives")
    )
    return out.select(
        "run_id",
        "day",
        F.col("scored").cast("bigint").alias("scored"),
        F.col("alerts").cast("bigint").alias("alerts"),
        (F.col("alerts") / F.col("scored")).alias("alert_rate"),
        F.col("labelled").cast("bigint").alias("labelled"),
        F.when(F.col("labelled") > 0, F.col("positives") / F.col("labelled")).alias("fraud_rate"),
        "AUC",
    )


def alert_review_queue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per run and transaction day, the ``k`` highest-scored transactions.

    ``row_number() <= k`` lets Spark keep only a partial top-k per map task
    before the shuffle, so a busy day never moves whole to one task.
    """
    s = _valid(spark, data_dir, require_label=False).select("run_id", "transaction_id", "score", "is_fraud")
    look = txn_lookup(spark, data_dir, amount=True, day=True).where(F.col("day").isNotNull())
    j = s.join(look, on="transaction_id", how="inner")
    w = Window.partitionBy("run_id", "day").orderBy(F.col("score").desc(), F.col("transaction_id").asc())
    ranked = j.withColumn("queue_rank", F.row_number().over(w)).where(F.col("queue_rank") <= k)
    return ranked.select(
        "run_id", "day", F.col("queue_rank").cast("int"), "transaction_id", "score", "amount", "is_fraud"
    )
