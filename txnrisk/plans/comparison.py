"""Jobs that tell what scores are worth: real probabilities, and whether one run ranks better than another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.evaluation import valid_scores
from txnrisk.operators.isotonic import isotonic_fit
from txnrisk.operators.ordered import cumulative_before
from txnrisk.plans.common import scores
from txnrisk.sources import sinks

COMPARE_RUNS_SIGNIFICANCE_SQL = """WITH valid AS (
  SELECT DISTINCT run_id, transaction_id, score, is_fraud FROM txn_scores WHERE score IS NOT NULL AND NOT isnan(score) AND is_fraud IN (0, 1)),
s AS (SELECT a.run_id AS run_a, b.run_id AS run_b, a.is_fraud AS y, a.score AS sa, b.score AS sb
      FROM valid a JOIN valid b ON a.transaction_id = b.transaction_id AND a.is_fraud = b.is_fraud AND a.run_id < b.run_id),
r AS (SELECT *, count(*) FILTER (WHERE y = 1) OVER w AS p, count(*) FILTER (WHERE y = 0) OVER w AS n,
        count(*) FILTER (WHERE y = 0) OVER (PARTITION BY run_a, run_b ORDER BY sa RANGE UNBOUNDED PRECEDING) AS na,
        count(*) FILTER (WHERE y = 0) OVER (PARTITION BY run_a, run_b, sa) AS nta,
        count(*) FILTER (WHERE y = 1) OVER (PARTITION BY run_a, run_b ORDER BY sa RANGE UNBOUNDED PRECEDING) AS pa,
        count(*) FILTER (WHERE y = 1) OVER (PARTITION BY run_a, run_b, sa) AS pta,
        count(*) FILTER (WHERE y = 0) OVER (PARTITION BY run_a, run_b ORDER BY sb RANGE UNBOUNDED PRECEDING) AS nb,
        count(*) FILTER (WHERE y = 0) OVER (PARTITION BY run_a, run_b, sb) AS ntb,
        count(*) FILTER (WHERE y = 1) OVER (PARTITION BY run_a, run_b ORDER BY sb RANGE UNBOUNDED PRECEDING) AS pb,
        count(*) FILTER (WHERE y = 1) OVER (PARTITION BY run_a, run_b, sb) AS ptb
      FROM s WINDOW w AS (PARTITION BY run_a, run_b)),
v AS (SELECT run_a, run_b, y, p, n, CASE WHEN y = 1 THEN (na - nta / 2) / n ELSE (p - pa + pta / 2) / p END AS va,
        CASE WHEN y = 1 THEN (nb - ntb / 2) / n ELSE (p - pb + ptb / 2) / p END AS vb
      FROM r WHERE p >= 2 AND n >= 2),
g AS (SELECT run_a, run_b, p AS positives, n AS negatives, avg(va) FILTER (WHERE y = 1) AS auc_a, avg(vb) FILTER (WHERE y = 1) AS auc_b,
        sqrt(var_samp(va - vb) FILTER (WHERE y = 1) / p + var_samp(va - vb) FILTER (WHERE y = 0) / n) AS std_error
      FROM v GROUP BY run_a, run_b, p, n)
SELECT run_a, run_b, positives::BIGINT AS positives, negatives::BIGINT AS negatives, auc_a AS "AUC_a", auc_b AS "AUC_b",
  auc_a - auc_b AS difference, std_error, CASE WHEN std_error > 0 THEN (auc_a - auc_b) / std_error END AS z FROM g"""


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and score: the fraud probability that fits its transactions best and never falls as the score rises."""
    fit = isotonic_fit(valid_scores(scores(spark, data_dir)), ["run_id"])
    return fit.select("run_id", "score", F.col("rows").alias("transactions"), F.col("positives").alias("frauds"), "probability")


def shared_scores(valid: DataFrame) -> DataFrame:
    """Transactions that two runs scored with one label, counted by their two scores: run_a, run_b, is_fraud, score_a, score_b, n."""
    # A transaction has one row per run, so this join makes as many pairs as there are runs.
    one = valid.select("transaction_id", "is_fraud", F.col("run_id").alias("run_a"), F.col("score").alias("score_a"))
    two = valid.select("transaction_id", "is_fraud", F.col("run_id").alias("run_b"), F.col("score").alias("score_b"))
    both = one.join(two, ["transaction_id", "is_fraud"]).where("run_a < run_b")
    return both.groupBy("run_a", "run_b", "is_fraud", "score_a", "score_b").agg(F.count(F.lit(1)).alias("n"))


def auc_differences(shared: DataFrame) -> DataFrame:
    """Compare the AUCs of each pair of runs on their shared transactions.

    A positive's placement is the number of negatives that score lower, a negative's that of
    positives that score higher; ties count half, so twice the placement is a whole number.
    The difference of two AUCs varies as the differences of these placements do.
    """
    pair, big = ["run_a", "run_b"], "decimal(38,0)"
    positive = F.col("is_fraud") == 1
    placed = shared
    for side in ("a", "b"):
        score = f"score_{side}"
        counts = shared.groupBy(*pair, score).agg(F.sum(F.when(positive, F.col("n")).otherwise(0)).alias("pos"), F.sum(F.when(positive, 0).otherwise(F.col("n"))).alias("neg"))
        ranked = cumulative_before(counts, pair, score, ["pos", "neg"])
        lower, not_higher = 2 * F.col("neg_before") + F.col("neg"), 2 * F.col("pos_before") + F.col("pos")
        placed = placed.join(ranked.select(*pair, score, lower.alias(f"_neg_{side}"), not_higher.alias(f"_pos_{side}")), [*pair, score])

    def total(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value.cast(big) * F.col("n")).otherwise(F.lit(0).cast(big))).cast("double")

    def spread(side: str, of: Column, moved: Column) -> list[Column]:
        moved_there = F.when(of, moved)
        return [
            total(of, moved).alias(f"_sum_{side}"), total(of, moved.cast("decimal(19,0)") * moved).alias(f"_squares_{side}"),
            F.min(moved_there).alias(f"_least_{side}"), F.max(moved_there).alias(f"_most_{side}"),
        ]

    won, lost = F.col("_neg_a") - F.col("_neg_b"), F.col("_pos_b") - F.col("_pos_a")
    found = placed.groupBy(*pair).agg(
        F.sum(F.when(positive, F.col("n")).otherwise(0)).alias("positives"), F.sum(F.when(positive, 0).otherwise(F.col("n"))).alias("negatives"),
        total(positive, F.col("_neg_a")).alias("_a"), total(positive, F.col("_neg_b")).alias("_b"),
        *spread("p", positive, won),
        *spread("n", ~positive, lost),
    ).where("positives >= 2 and negatives >= 2")
    p, n = F.col("positives").cast("double"), F.col("negatives").cast("double")

    def variance(side: str, rows: Column, others: Column) -> Column:
        """Sample variance of the placements as shares of the other class."""
        spread = (F.col(f"_squares_{side}") - F.col(f"_sum_{side}") * F.col(f"_sum_{side}") / rows) / (rows - 1)
        return F.when(F.col(f"_least_{side}") == F.col(f"_most_{side}"), 0.0).otherwise(spread / (4 * others * others))

    found = found.withColumn("std_error", F.sqrt(variance("p", p, n) / p + variance("n", n, p) / n))
    found = found.withColumns({"AUC_a": F.col("_a") / (2 * p * n), "AUC_b": F.col("_b") / (2 * p * n), "difference": (F.col("_a") - F.col("_b")) / (2 * p * n)})
    z = F.when(F.col("std_error") > 0, F.col("difference") / F.col("std_error"))
    return found.select(*pair, "positives", "negatives", "AUC_a", "AUC_b", "difference", "std_error", z.alias("z"))


def compare_runs_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of scoring runs: the difference of their AUCs on shared transactions, with its standard error."""
    shared = shared_scores(valid_scores(scores(spark, data_dir)))
    return auc_differences(spark.read.parquet(sinks.write_parquet_version(shared, spark, "comparison", "shared_scores")))
