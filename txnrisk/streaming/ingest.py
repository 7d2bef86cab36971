"""Streaming ingestion and streaming scoring of the transaction feed."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.operators import cleaning
from txnrisk.operators import features as fx
from txnrisk.operators import models as mx
from txnrisk.sources import schemas
from txnrisk.streaming.common import (
    append_available,
    appended,
    job_dir,
    read_card_txns_stream,
)

STREAM_INGEST_TRANSACTIONS_SQL = """WITH d AS (SELECT DISTINCT ON (transaction_id, ingested_at) * FROM card_txns),
t AS (SELECT *, CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S') END AS event_time FROM d)
SELECT transaction_id, ingested_at, user_id, event_time, amount,
  nullif(lower(trim(merchant_category)), '') AS merchant_category,
  nullif(lower(trim(location)), '') AS location,
  nullif(lower(trim(device_type)), '') AS device_type,
  CASE WHEN is_fraud IN (0, 1) THEN is_fraud END AS is_fraud
FROM t WHERE event_time IS NOT NULL AND amount IS NOT NULL"""

DELIVERY_COLUMNS = (
    "transaction_id",
    "ingested_at",
    "user_id",
    "event_time",
    "amount",
    "merchant_category",
    "location",
    "device_type",
    "is_fraud",
)

SET_ASIDE = "set_aside"
TAGGED_SCHEMA = T.StructType(
    [*schemas.CARD_TXNS.fields, schemas.CLEAN_TXNS["event_time"], T.StructField("reason", T.StringType()), T.StructField(SET_ASIDE, T.BooleanType())]
)


def deliveries(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """The feed as a stream that holds each delivery once, however late or often it arrives."""
    return read_card_txns_stream(spark, data_dir, max_files).dropDuplicates(["transaction_id", "ingested_at"])


def stream_ingest_transactions(
    spark: SparkSession, data_dir: str, max_files: int | None = None, job: str = "ingest"
) -> DataFrame:
    """Continuously ingest the feed: drop repeated deliveries, validate, append clean rows,
    quarantine bad ones.  Returns every clean delivery ingested so far.

    Every version of a transaction is kept (one row per delivery); payment
    lateness never drops a row.
    """

    base = job_dir(spark, job, data_dir)
    tagged = cleaning.with_reason(deliveries(spark, data_dir, max_files), cleaning.INGEST_CHECKS)
    # One pass fills both tables: clean deliveries and those set aside are two partitions.
    append_available(tagged.withColumn(SET_ASIDE, F.col("reason").isNotNull()), base, "deliveries", [SET_ASIDE])
    kept = appended(spark, base, "deliveries", TAGGED_SCHEMA).where(~F.col(SET_ASIDE))
    return cleaning.normalize(kept).select(*DELIVERY_COLUMNS)


def stream_quarantine(spark: SparkSession, data_dir: str, job: str = "ingest") -> DataFrame:
    """Deliveries the streaming ingestion set aside, with their reason."""
    found = appended(spark, job_dir(spark, job, data_dir), "deliveries", TAGGED_SCHEMA)
    return found.where(F.col(SET_ASIDE)).select(*schemas.CARD_TXNS.names, "reason")


STREAM_QUARANTINE_SUMMARY_SQL = """WITH d AS (SELECT DISTINCT ON (transaction_id, ingested_at) * FROM card_txns),
r AS (SELECT CASE WHEN timestamp IS NULL OR trim(timestamp) = '' THEN 'missing_time'
                  WHEN NOT regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       OR try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
                  WHEN amount IS NULL THEN 'missing_amount' END AS reason
      FROM d)
SELECT reason, count(*)::BIGINT AS deliveries FROM r WHERE reason IS NOT NULL GROUP BY reason"""


def stream_quarantine_summary(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Deliveries the streaming ingestion quarantined so far, counted by reason.

    Runs the ingestion stream first (processing whatever arrived since the
    last run), then aggregates what it has set aside.
    """
    stream_ingest_transactions(spark, data_dir, max_files)
    bad = stream_quarantine(spark, data_dir)
    return bad.groupBy("reason").agg(F.count(F.lit(1)).alias("deliveries"))


def stream_score_transactions(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    max_files: int | None = None,
    job: str = "score",
) -> DataFrame:
    """Score each new clean delivery (amount above -1) with a saved fraud model.

    The model (encoding included) is loaded once when the stream starts and
    applied to every micro-batch; each delivery is scored once.
    """
    from txnrisk.plans.modeling import load_or_train_model

    model: PipelineModel = load_or_train_model(spark, data_dir, model_path)

    clean = cleaning.normalize(cleaning.with_reason(deliveries(spark, data_dir, max_files), cleaning.INGEST_CHECKS).where(F.col("reason").isNull()))
    scored = mx.score(model, fx.feature_rows(clean, require_label=False, keep=("ingested_at",)), keep=("transaction_id", "ingested_at"))
    base = job_dir(spark, job, data_dir)
    append_available(scored, base, "scores")
    return appended(spark, base, "scores", scored.schema)
