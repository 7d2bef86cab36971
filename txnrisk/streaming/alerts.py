"""Streaming alerts from the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.sources import schemas
from txnrisk.streaming.common import append_available, appended, job_dir, read_txn_scores_stream


STREAM_ALERTS_SQL = """SELECT DISTINCT ON (run_id, transaction_id) run_id, transaction_id, model_type, score, scored_at
FROM txn_scores WHERE score IS NOT NULL AND NOT isnan(score) AND score >= 0.30::DOUBLE"""


def stream_alerts(
    spark: SparkSession, data_dir: str, t: float = 0.30, max_files: int | None = None, job: str = "alerts"
) -> DataFrame:
    """Emit one alert per distinct (run, transaction) whose numeric score reaches ``t``.

    Repeated score rows are identical copies; each alert is written once, however
    late its score is logged, and across restarts.
    """
    base = job_dir(spark, f"{job}_{str(t).replace('.', '_')}", data_dir)
    schema = T.StructType([schemas.TXN_SCORES[c] for c in ("run_id", "transaction_id", "model_type", "score", "scored_at")])
    scores = read_txn_scores_stream(spark, data_dir, max_files)
    hits = scores.where(F.col("score").isNotNull() & ~F.isnan("score") & (F.col("score") >= F.lit(float(t))))
    append_available(hits.select(*schema.names).dropDuplicates(["run_id", "transaction_id", "scored_at"]), base, "alerts")
    return appended(spark, base, "alerts", schema)
