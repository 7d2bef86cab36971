"""Fraud-rate and profile reports over current transactions.

All reports read current versions (latest ``ingested_at`` per transaction)
and aggregate with partial (map-side) aggregation, so a hot key -- such as
one aggregator account with a large share of rows -- is pre-combined in
every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.text import normalize_category
from txnrisk.functions.timeparse import parse_event_time
from txnrisk.operators.ordered import lower_quantile
from txnrisk.plans.common import current_timed, current_txns
from txnrisk.plans.quality import CURRENT_CTE, EVENT_TIME_SQL
from txnrisk.sources.tables import read_card_txns

# ---------------------------------------------------------------- reference SQL
FRAUD_RATE_BY_CATEGORY_SQL = f"""WITH {CURRENT_CTE}
SELECT nullif(lower(trim(merchant_category)), '') AS merchant_category, count(*)::BIGINT AS transactions,
  count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS frauds,
  (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / count(*) AS fraud_rate,
  coalesce(sum(amount::DECIMAL(38, 2)) FILTER (WHERE is_fraud = 1), 0)::DOUBLE AS fraud_amount
FROM cur WHERE is_fraud IN (0, 1) GROUP BY 1"""

FRAUD_RATE_BY_LOCATION_SQL = f"""WITH {CURRENT_CTE}
SELECT nullif(lower(trim(location)), '') AS location, count(*)::BIGINT AS transactions,
  count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS frauds,
  (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / count(*) AS fraud_rate
FROM cur WHERE is_fraud IN (0, 1) GROUP BY 1"""

FRAUD_RATE_BY_DEVICE_SQL = f"""WITH {CURRENT_CTE}
SELECT nullif(lower(trim(device_type)), '') AS device_type, count(*)::BIGINT AS transactions,
  count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS frauds,
  (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / count(*) AS fraud_rate
FROM cur WHERE is_fraud IN (0, 1) GROUP BY 1"""

FRAUD_RATE_BY_HOUR_WEEKDAY_SQL = f"""WITH {CURRENT_CTE},
t AS (SELECT *, {EVENT_TIME_SQL} AS event_time FROM cur)
SELECT (dayofweek(event_time) + 1)::INT AS day_of_week, hour(event_time)::INT AS hour_of_day,
  count(*)::BIGINT AS transactions, count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS frauds,
  (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / count(*) AS fraud_rate
FROM t WHERE event_time IS NOT NULL AND is_fraud IN (0, 1) GROUP BY 1, 2"""

DAILY_FRAUD_RATE_SQL = f"""WITH {CURRENT_CTE},
t AS (SELECT *, {EVENT_TIME_SQL} AS event_time FROM cur),
g AS (SELECT CAST(event_time AS DATE) AS event_date, count(*)::BIGINT AS transactions,
        count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS frauds,
        count(*) FILTER (WHERE is_fraud = 0)::BIGINT AS genuine,
        count(*) FILTER (WHERE is_fraud IS NULL OR is_fraud NOT IN (0, 1))::BIGINT AS unlabelled,
        coalesce(sum(amount::DECIMAL(38, 2)) FILTER (WHERE is_fraud = 1), 0)::DOUBLE AS fraud_amount
      FROM t WHERE event_time IS NOT NULL GROUP BY 1)
SELECT event_date, transactions, frauds, genuine, unlabelled,
  CASE WHEN frauds + genuine > 0 THEN frauds::DOUBLE / (frauds + genuine) END AS fraud_rate, fraud_amount
FROM g"""

AMOUNT_PROFILE_BY_CLASS_SQL = f"""WITH {CURRENT_CTE}
SELECT is_fraud, count(*)::BIGINT AS transactions, avg(amount) AS mean_amount, stddev_samp(amount) AS stddev_amount,
  min(amount) AS min_amount, max(amount) AS max_amount, quantile_disc(amount, 0.5) AS median_amount
FROM cur WHERE is_fraud IN (0, 1) AND amount IS NOT NULL GROUP BY is_fraud"""

USER_RISK_PROFILE_SQL = f"""WITH {CURRENT_CTE},
t AS (SELECT *, {EVENT_TIME_SQL} AS event_time FROM cur WHERE user_id IS NOT NULL)
SELECT user_id, count(*)::BIGINT AS transactions, count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS frauds,
  coalesce(sum(amount::DECIMAL(38, 2)) FILTER (WHERE is_fraud = 1), 0)::DOUBLE AS fraud_amount,
  min(event_time) AS first_seen, max(event_time) AS last_seen,
  count(DISTINCT nullif(lower(trim(device_type)), ''))::BIGINT AS devices
FROM t GROUP BY user_id"""


# ---------------------------------------------------------------- jobs
def _labelled_current(spark, data_dir, columns) -> DataFrame:
    return current_txns(spark, data_dir, ["is_fraud", *columns]).where(F.col("is_fraud").isin(0, 1))


def _rate_by(df: DataFrame, key: str, with_amount: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("is_fraud") == 1).alias("frauds")]
    if with_amount:
        aggs.append(_fraud_amount())
    g = df.groupBy(key).agg(*aggs)
    cols = [key, "transactions", "frauds", (F.col("frauds") / F.col("transactions")).alias("fraud_rate")]
    if with_amount:
        cols.append("fraud_amount")
    return g.select(*cols)


def _fraud_amount() -> F.Column:
    """Exact sum of non-null fraud amounts (cents are summed as decimals), 0.0 when none."""
    s = F.sum(F.when(F.col("is_fraud") == 1, F.col("amount").cast("decimal(38,2)")))
    return F.coalesce(s, F.lit(0).cast("decimal(38,2)")).cast("double").alias("fraud_amount")


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and fraud amount per normalised merchant category (labelled current rows)."""
    cur = _labelled_current(spark, data_dir, ["merchant_category", "amount"])
    cur = cur.withColumn("merchant_category", normalize_category("merchant_category"))
    return _rate_by(cur, "merchant_category", with_amount=True)


def fraud_rate_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per normalised location (labelled current rows)."""
    cur = _labelled_current(spark, data_dir, ["location"]).withColumn("location", normalize_category("location"))
    return _rate_by(cur, "location")


def fraud_rate_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per normalised device type (labelled current rows)."""
    cur = _labelled_current(spark, data_dir, ["device_type"]).withColumn("device_type", normalize_category("device_type"))
    return _rate_by(cur, "device_type")


def fraud_rate_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate for every (day of week, hour of day) that occurs."""
    cur = current_timed(spark, data_dir, ["timestamp", "is_fraud"])
    cur = cur.where(F.col("event_time").isNotNull() & F.col("is_fraud").isin(0, 1))
    g = cur.groupBy(
        F.dayofweek("event_time").alias("day_of_week"), F.hour("event_time").alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("is_fraud") == 1).alias("frauds"))
    return g.withColumn("fraud_rate", F.col("frauds") / F.col("transactions"))


def daily_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of transactions, fraud, genuine and unlabelled rows, and fraud amount."""
    cur = current_timed(spark, data_dir, ["timestamp", "is_fraud", "amount"]).where(F.col("event_time").isNotNull())
    y = F.col("is_fraud")
    g = cur.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(y == 1).alias("frauds"),
        F.count_if(y == 0).alias("genuine"),
        F.count_if(y.isNull() | ~y.isin(0, 1)).alias("unlabelled"),
        _fraud_amount(),
    )
    labelled = F.col("frauds") + F.col("genuine")
    return g.select(
        "event_date",
        "transactions",
        "frauds",
        "genuine",
        "unlabelled",
        F.when(labelled > 0, F.col("frauds") / labelled).alias("fraud_rate"),
        "fraud_amount",
    )


def amount_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, extremes and exact lower median of amount per class."""
    cur = _labelled_current(spark, data_dir, ["amount"]).where(F.col("amount").isNotNull())
    stats = cur.groupBy("is_fraud").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.avg("amount").alias("mean_amount"),
        F.stddev_samp("amount").alias("stddev_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    med = lower_quantile(cur, ["is_fraud"], "amount", 0.5, "median_amount")
    return stats.join(med, on="is_fraud", how="left")


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card holder: activity, fraud count and amount, first/last payment, devices used."""
    cur = current_timed(spark, data_dir, ["timestamp", "user_id", "is_fraud", "amount", "device_type"])
    cur = cur.where(F.col("user_id").isNotNull())
    return cur.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("is_fraud") == 1).alias("frauds"),
        _fraud_amount(),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count_distinct(normalize_category("device_type")).alias("devices"),
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of amount per merchant category from mergeable sketches."""
    cur = current_txns(spark, data_dir, ["amount", "merchant_category"]).where(F.col("amount").isNotNull())
    g = cur.groupBy(normalize_category("merchant_category").alias("merchant_category")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "merchant_category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_distinct_users_by_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ count of distinct active card holders per payment day, plus exact rows."""
    raw = read_card_txns(spark, data_dir).select("user_id", "timestamp")
    t = raw.where(F.col("user_id").isNotNull()).withColumn("event_time", parse_event_time("timestamp"))
    t = t.where(F.col("event_time").isNotNull())
    return t.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users"), F.count(F.lit(1)).alias("rows")
    )
