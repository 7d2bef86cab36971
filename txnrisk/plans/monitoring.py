"""Operational monitoring beyond the core evaluation tables.

* ``precision_at_alert_budget``: fraud caught when a fixed share of the
  volume can be reviewed (the usual operating constraint of a fraud team).
* ``score_stability_index``: population stability index of each run's score
  distribution against the first run of the same model type (score drift).
* ``new_device_fraud_lift``: fraud rate of payments made from a device type
  the card holder never used before, against known devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.text import normalize_category
from txnrisk.operators import evaluation as ev
from txnrisk.operators.ordered import cumulative_before
from txnrisk.plans.common import current_timed, scores
from txnrisk.plans.quality import CURRENT_CTE, EVENT_TIME_SQL

PRECISION_AT_ALERT_BUDGET_SQL = """WITH valid AS (
  SELECT DISTINCT ON (run_id, transaction_id) run_id, score, is_fraud FROM txn_scores
  WHERE score IS NOT NULL AND NOT isnan(score) AND is_fraud IN (0, 1)),
g AS (SELECT run_id, score, count(*) AS c, count(*) FILTER (WHERE is_fraud = 1) AS p FROM valid GROUP BY ALL),
cum AS (SELECT *, sum(c) OVER (PARTITION BY run_id ORDER BY score DESC) AS ge,
          sum(p) OVER (PARTITION BY run_id ORDER BY score DESC) AS tp FROM g),
tot AS (SELECT run_id, sum(c) AS n, sum(p) AS positives FROM g GROUP BY run_id),
cut AS (SELECT cum.run_id, max(score) AS cutoff FROM cum JOIN tot USING (run_id)
        WHERE ge >= greatest(1, ceil(0.01 * n)) GROUP BY cum.run_id)
SELECT tot.run_id, 0.01::DOUBLE AS budget, tot.n::BIGINT AS rows,
  greatest(1, ceil(0.01 * tot.n))::BIGINT AS alert_target, cut.cutoff, cum.ge::BIGINT AS alerts, cum.tp::BIGINT AS TP,
  cum.tp::DOUBLE / cum.ge AS Precision,
  CASE WHEN tot.positives > 0 THEN cum.tp::DOUBLE / tot.positives ELSE 0.0 END AS Recall
FROM tot JOIN cut USING (run_id) JOIN cum ON cum.run_id = tot.run_id AND cum.score = cut.cutoff"""

SCORE_STABILITY_INDEX_SQL = """WITH s AS (
  SELECT DISTINCT ON (run_id, transaction_id) * FROM txn_scores
  WHERE score IS NOT NULL AND NOT isnan(score) AND score >= 0 AND score <= 1),
runs AS (SELECT run_id, max(model_type) AS model_type, min(scored_at) AS first_at, count(*) AS n FROM s GROUP BY run_id),
base AS (SELECT model_type, run_id AS baseline_run_id FROM runs
         QUALIFY row_number() OVER (PARTITION BY model_type ORDER BY first_at, run_id) = 1),
bands AS (SELECT unnest(range(10)) AS band),
h AS (SELECT run_id, least(floor(score * 10), 9)::BIGINT AS band, count(*) AS c FROM s GROUP BY ALL),
grid AS (SELECT r.run_id, r.model_type, r.n, b.band, coalesce(h.c, 0) AS c
         FROM runs r CROSS JOIN bands b LEFT JOIN h ON h.run_id = r.run_id AND h.band = b.band),
sh AS (SELECT run_id, model_type, band, (c + 0.5) / (n + 5.0) AS share FROM grid)
SELECT a.run_id, a.model_type, base.baseline_run_id,
  sum((a.share - b.share) * ln(a.share / b.share)) AS psi
FROM sh a JOIN base USING (model_type) JOIN sh b ON b.run_id = base.baseline_run_id AND b.band = a.band
GROUP BY a.run_id, a.model_type, base.baseline_run_id"""

NEW_DEVICE_FRAUD_LIFT_SQL = f"""WITH {CURRENT_CTE},
t AS (SELECT transaction_id, user_id, nullif(lower(trim(device_type)), '') AS device, is_fraud,
        {EVENT_TIME_SQL} AS event_time FROM cur),
h AS (SELECT * FROM t WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND device IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id, device ORDER BY event_time, transaction_id) = 1 AS is_new FROM h),
g AS (SELECT CASE WHEN is_new THEN 'new' ELSE 'known' END AS device_novelty, count(*)::BIGINT AS transactions,
        count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS frauds
      FROM f WHERE is_fraud IN (0, 1) GROUP BY 1)
SELECT device_novelty, transactions, frauds, frauds::DOUBLE / transactions AS fraud_rate,
  CASE WHEN sum(frauds) OVER () > 0
       THEN (frauds::DOUBLE / transactions) / (sum(frauds) OVER ()::DOUBLE / sum(transactions) OVER ()) END AS lift
FROM g"""


def precision_at_alert_budget(spark: SparkSession, data_dir: str, budget: float = 0.01) -> DataFrame:
    """Per run: alert on the top ``budget`` share of scores; precision and recall of those alerts.

    The cutoff is the score of the ceil(budget * n)-th highest score; every
    score at or above it alerts (ties at the cutoff included).  Running
    counts along descending score use bucketed prefix sums, so no run is
    sorted in one task.
    """
    v = ev.valid_scores(scores(spark, data_dir))
    g = v.groupBy("run_id", "score").agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("is_fraud") == 1).alias("p")
    ).withColumn("_desc", -F.col("score"))
    cum = cumulative_before(g, ["run_id"], "_desc", ["c", "p"])
    cum = cum.withColumn("ge", F.col("c_before") + F.col("c")).withColumn("tp", F.col("p_before") + F.col("p"))
    tot = g.groupBy("run_id").agg(F.sum("c").alias("n"), F.sum("p").alias("positives"))
    tot = tot.withColumn("alert_target", F.greatest(F.lit(1), F.ceil(F.lit(budget) * F.col("n"))).cast("bigint"))
    j = cum.join(tot, "run_id")
    best = j.where(F.col("ge") >= F.col("alert_target"))
    w = Window.partitionBy("run_id").orderBy(F.col("score").desc())
    hit = best.withColumn("_rk", F.row_number().over(w)).where("_rk = 1")
    return hit.select(
        "run_id",
        F.lit(float(budget)).alias("budget"),
        F.col("n").cast("bigint").alias("rows"),
        "alert_target",
        F.col("score").alias("cutoff"),
        F.col("ge").cast("bigint").alias("alerts"),
        F.col("tp").cast("bigint").alias("TP"),
        (F.col("tp") / F.col("ge")).alias("Precision"),
        F.when(F.col("positives") > 0, F.col("tp") / F.col("positives")).otherwise(F.lit(0.0)).alias("Recall"),
    )


def score_stability_index(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """PSI of each run's score histogram against the earliest run of its model type."""
    s = ev.distinct_scores(scores(spark, data_dir)).where(
        ev.numeric("score") & (F.col("score") >= 0) & (F.col("score") <= 1)
    )
    runs = s.groupBy("run_id").agg(
        F.max("model_type").alias("model_type"), F.min("scored_at").alias("first_at"), F.count(F.lit(1)).alias("n")
    )
    band = F.least(F.floor(F.col("score") * bands), F.lit(bands - 1)).cast("bigint")
    h = s.groupBy("run_id", band.alias("band")).agg(F.count(F.lit(1)).alias("c"))
    # One row per run and band (runs x bands rows), empty bands included.
    grid = runs.select("run_id", "model_type", "n", F.explode(F.sequence(F.lit(0), F.lit(bands - 1)).cast("array<bigint>")).alias("band"))
    grid = grid.join(h, ["run_id", "band"], "left").withColumn("c", F.coalesce("c", F.lit(0)))
    share = grid.select(
        "run_id", "model_type", "band", ((F.col("c") + 0.5) / (F.col("n") + 0.5 * bands)).alias("share")
    )
    w = Window.partitionBy("model_type").orderBy("first_at", "run_id")
    base = runs.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").select(
        "model_type", F.col("run_id").alias("baseline_run_id")
    )
    b = share.select(F.col("run_id").alias("baseline_run_id"), "band", F.col("share").alias("b"))
    j = share.join(base, "model_type").join(b, ["baseline_run_id", "band"])
    return j.groupBy("run_id", "model_type", "baseline_run_id").agg(
        F.sum((F.col("share") - F.col("b")) * F.log(F.col("share") / F.col("b"))).alias("psi")
    )


def new_device_fraud_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate of payments from a device type new to the card holder, vs. known devices.

    The first use of each (holder, device) is found with one grouped
    ``min_by`` (partial aggregation spreads even the busiest holder), and
    joined back on the transaction id -- a key without skew.
    """
    cur = current_timed(spark, data_dir, ["timestamp", "user_id", "device_type", "is_fraud"])
    h = cur.select(
        "transaction_id", "user_id", normalize_category("device_type").alias("device"), "is_fraud", "event_time"
    ).where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull() & F.col("device").isNotNull())
    first = h.groupBy("user_id", "device").agg(
        F.min_by("transaction_id", F.struct("event_time", "transaction_id")).alias("transaction_id")
    ).select("transaction_id", F.lit(True).alias("is_new"))
    tagged = h.where(F.col("is_fraud").isin(0, 1)).join(first, "transaction_id", "left")
    g = tagged.groupBy(
        F.when(F.col("is_new"), F.lit("new")).otherwise(F.lit("known")).alias("device_novelty")
    ).agg(F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("is_fraud") == 1).alias("frauds"))
    # Two rows: the overall rate is a window over that tiny table.
    everything = Window.partitionBy()
    overall = F.sum("frauds").over(everything) / F.sum("transactions").over(everything)
    rate = F.col("frauds") / F.col("transactions")
    return g.select(
        "device_novelty", "transactions", "frauds", rate.alias("fraud_rate"), F.when(overall > 0, rate / overall).alias("lift")
    )
