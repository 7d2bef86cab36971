"""Reports over the long-format experiment run log (``model_runs``).

Each (run_id, metric) may be logged several times; the value with the
latest ``logged_at`` is current, even when it is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.evaluation import best_by
from txnrisk.sources.tables import read_model_runs

METRICS = ("AUC", "TP", "TN", "FP", "FN", "Precision", "Recall", "F1")

MODEL_RUN_HISTORY_SQL = """WITH cur AS (
  SELECT * FROM model_runs QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY logged_at DESC) = 1),
latest AS (SELECT run_id, experiment, run_name, model_type, logged_at FROM model_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC) = 1)
SELECT l.run_id, l.experiment, l.run_name, l.model_type,
  max(c.value) FILTER (WHERE c.metric = 'AUC') AS AUC, max(c.value) FILTER (WHERE c.metric = 'TP') AS TP,
  max(c.value) FILTER (WHERE c.metric = 'TN') AS TN, max(c.value) FILTER (WHERE c.metric = 'FP') AS FP,
  max(c.value) FILTER (WHERE c.metric = 'FN') AS FN, max(c.value) FILTER (WHERE c.metric = 'Precision') AS Precision,
  max(c.value) FILTER (WHERE c.metric = 'Recall') AS Recall, max(c.value) FILTER (WHERE c.metric = 'F1') AS F1,
  l.logged_at AS last_logged_at
FROM latest l LEFT JOIN cur c ON l.run_id = c.run_id
GROUP BY l.run_id, l.experiment, l.run_name, l.model_type, l.logged_at"""

BEST_RUN_PER_MODEL_SQL = f"""WITH h AS ({MODEL_RUN_HISTORY_SQL})
SELECT model_type, run_id, experiment, AUC, F1 FROM h WHERE AUC IS NOT NULL AND NOT isnan(AUC)
QUALIFY row_number() OVER (PARTITION BY model_type ORDER BY AUC DESC, run_id ASC) = 1"""


def current_metrics(runs: DataFrame) -> DataFrame:
    """(run_id, metric, value, logged_at) with each metric's latest value."""
    g = runs.groupBy("run_id", "metric").agg(
        F.max_by(F.struct("value", "logged_at"), "logged_at").alias("_c")
    )
    return g.select("run_id", "metric", F.col("_c.value").alias("value"), F.col("_c.logged_at").alias("logged_at"))


def model_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run: its identity from its latest row and the current value of each metric."""
    runs = read_model_runs(spark, data_dir)
    ident = runs.groupBy("run_id").agg(
        F.max_by(F.struct("experiment", "run_name", "model_type"), "logged_at").alias("_i"),
        F.max("logged_at").alias("last_logged_at"),
    )
    cur = current_metrics(runs.where(F.col("metric").isin(*METRICS)))
    # A fixed list of eight metrics: one aggregation, no pivot discovery pass.
    wide = cur.groupBy("run_id").agg(
        *[F.max_by(F.col("value"), F.when(F.col("metric") == m, F.lit(1))).alias(m) for m in METRICS]
    )
    out = ident.join(wide, on="run_id", how="left")
    return out.select(
        "run_id",
        F.col("_i.experiment").alias("experiment"),
        F.col("_i.run_name").alias("run_name"),
        F.col("_i.model_type").alias("model_type"),
        *[F.col(m).cast("double").alias(m) for m in METRICS],
        "last_logged_at",
    )


def best_run_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model type, the run with the highest current AUC (ties to the smaller run_id)."""
    h = model_run_history(spark, data_dir).where(F.col("AUC").isNotNull() & ~F.isnan("AUC"))
    best = best_by(h, ["model_type"], "AUC", higher=True, tie="run_id")
    return best.select("model_type", "run_id", "experiment", "AUC", "F1")
