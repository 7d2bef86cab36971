"""Features as they were known when a payment had to be decided.

The feed corrects itself: chargebacks and re-sends arrive after the payments they
are about.  A model trained on corrected rows learns from what no decision could know.
Here each payment sees the others only as they had been delivered when it first arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.timeparse import epoch_micros, epoch_seconds, parse_event_time
from txnrisk.operators.timeline import totals_known_then
from txnrisk.plans.quality import EVENT_TIME_SQL
from txnrisk.plans.velocity import DAY
from txnrisk.sources import sinks
from txnrisk.sources.tables import read_card_txns

DECISION_TIME_FEATURES_SQL = f"""WITH d AS (
  SELECT transaction_id, user_id, {EVENT_TIME_SQL} AS event_time, amount, is_fraud, ingested_at,
    lead(ingested_at) OVER w AS known_until, row_number() OVER w AS nth,
    last_value(is_fraud) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS label
  FROM (SELECT DISTINCT ON (transaction_id, ingested_at) * FROM card_txns)
  WINDOW w AS (PARTITION BY transaction_id ORDER BY ingested_at)),
k AS (SELECT * FROM d WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT a.transaction_id, a.user_id, a.event_time, a.ingested_at AS decided_at, a.amount,
  count(b.transaction_id)::BIGINT AS known_count,
  (count(*) FILTER (WHERE b.is_fraud = 1))::BIGINT AS known_frauds,
  (count(*) FILTER (WHERE b.event_time BETWEEN a.event_time - INTERVAL 1 DAY AND a.event_time))::BIGINT AS count_24h,
  coalesce(sum(b.amount::DECIMAL(38, 2)) FILTER (WHERE b.event_time BETWEEN a.event_time - INTERVAL 1 DAY AND a.event_time), 0)::DOUBLE AS amount_24h,
  a.label AS is_fraud
FROM k a LEFT JOIN k b ON a.user_id = b.user_id AND a.transaction_id <> b.transaction_id
  AND b.ingested_at < a.ingested_at AND (b.known_until IS NULL OR b.known_until >= a.ingested_at)
WHERE a.nth = 1
GROUP BY a.transaction_id, a.user_id, a.event_time, a.ingested_at, a.amount, a.label"""


def first_and_later_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries with a card holder and a valid time: ``known_until``, whether it is the ``first``, and the latest ``label``.

    A delivery that is left out still ends the one before it.
    """
    raw = read_card_txns(spark, data_dir).select("transaction_id", "user_id", "timestamp", "amount", "is_fraud", "ingested_at")
    in_order = Window.partitionBy("transaction_id").orderBy("ingested_at")
    rows = raw.dropDuplicates(["transaction_id", "ingested_at"]).select(
        "*", F.lead("ingested_at").over(in_order).alias("known_until"), (F.row_number().over(in_order) == 1).alias("first"),
        F.last("is_fraud").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("label"),
    )
    rows = rows.withColumn("event_time", parse_event_time("timestamp")).where("user_id is not null and event_time is not null")
    return spark.read.parquet(sinks.write_parquet_version(rows.drop("timestamp"), spark, "training", "deliveries"))


def decision_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment: its card holder's other payments and frauds that were known when it arrived, and those of the last day.

    Only the label comes from later deliveries.  The table is written below ``training/decision_time_features``.
    """
    rows = first_and_later_deliveries(spark, data_dir)
    first = rows.where("first")
    fraud = F.coalesce((F.col("is_fraud") == 1).cast("int"), F.lit(0))
    value = F.coalesce(F.col("amount").cast("decimal(38,2)"), F.lit(0))

    def change(when: str, sign: int):
        return F.struct(F.lit(None).cast("bigint").alias("id"), F.col(when).alias("arrived"), F.lit(sign).alias("n"), (value * sign).alias("value"), (fraud * sign).alias("flags"))

    # A delivery counts from its arrival until the next one of the same transaction.  The first one also asks what was known.
    question = F.struct(F.col("transaction_id").alias("id"), F.when(F.col("first"), F.col("_from")).alias("arrived"), F.lit(0).alias("n"), (value * 0).alias("value"), F.lit(0).alias("flags"))
    times = rows.withColumns({"_from": epoch_micros("ingested_at"), "_until": epoch_micros("known_until"), "t": epoch_seconds("event_time")})
    line = times.select(F.col("user_id").alias("key"), "t", F.inline(F.array(change("_from", 1), change("_until", -1), question)))
    known = totals_known_then(line.where("arrived is not null"), None, DAY)
    out = first.join(known.withColumnRenamed("id", "transaction_id"), "transaction_id").select(
        "transaction_id", "user_id", "event_time", F.col("ingested_at").alias("decided_at"), "amount",
        "known_count", F.col("known_flags").alias("known_frauds"),
        F.col("range_count").alias("count_24h"), F.col("range_sum").cast("double").alias("amount_24h"), F.col("label").alias("is_fraud"),
    )
    return spark.read.parquet(sinks.write_parquet_version(out, spark, "training", "decision_time_features"))
