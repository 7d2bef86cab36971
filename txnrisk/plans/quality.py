"""Ingestion and data-quality jobs over the raw transaction feed (``card_txns``).

The current version of a transaction is its row with the latest
``ingested_at``.  A time is valid when its trimmed text reads as a real
``yyyy-MM-dd HH:mm:ss`` calendar time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.text import CATEGORY_COLUMNS, normalize_category
from txnrisk.functions.timeparse import epoch_micros, parse_event_time
from txnrisk.operators import cleaning
from txnrisk.operators.versions import current_versions, current_with_delivery_counts
from txnrisk.plans.common import current_timed, current_txns
from txnrisk.session import output_path, source_id
from txnrisk.sources import schemas, sinks
from txnrisk.sources.tables import read_card_txns

# ---------------------------------------------------------------- reference SQL
CURRENT_CTE = """cur AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1)"""

# Event time of a raw time text in DuckDB: strict layout, real calendar time.
EVENT_TIME_SQL = """CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  THEN try_strptime(trim(timestamp), '%Y-%m-%d %H:%M:%S') END"""

INGEST_TRANSACTIONS_SQL = f"""WITH {CURRENT_CTE},
t AS (SELECT *, {EVENT_TIME_SQL} AS event_time FROM cur)
SELECT transaction_id, user_id, event_time, amount,
  nullif(lower(trim(merchant_category)), '') AS merchant_category,
  nullif(lower(trim(location)), '') AS location,
  nullif(lower(trim(device_type)), '') AS device_type,
  CASE WHEN is_fraud IN (0, 1) THEN is_fraud END AS is_fraud, ingested_at
FROM t WHERE event_time IS NOT NULL AND amount IS NOT NULL"""

DEDUPE_TRANSACTIONS_SQL = f"""WITH {CURRENT_CTE},
n AS (SELECT transaction_id, count(*)::BIGINT AS deliveries, count(DISTINCT ingested_at)::BIGINT AS versions
      FROM card_txns GROUP BY transaction_id)
SELECT cur.transaction_id, user_id, timestamp, amount, merchant_category, location, device_type,
  descriptor, is_fraud, ingested_at, deliveries, versions
FROM cur JOIN n USING (transaction_id)"""

CLASS_COUNTS_SQL = f"""WITH {CURRENT_CTE},
c AS (SELECT count(*) FILTER (WHERE is_fraud = 0)::BIGINT AS negatives,
        count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS positives,
        count(*) FILTER (WHERE is_fraud IS NULL)::BIGINT AS unlabelled,
        count(*) FILTER (WHERE is_fraud IS NOT NULL AND is_fraud NOT IN (0, 1))::BIGINT AS invalid
      FROM cur)
SELECT *, CASE WHEN negatives + positives > 0 THEN positives::DOUBLE / (negatives + positives) END AS fraud_share FROM c"""

PARSE_TRANSACTION_TIMES_SQL = f"""WITH {CURRENT_CTE}
SELECT transaction_id, timestamp AS raw, {EVENT_TIME_SQL} AS event_time,
  ({EVENT_TIME_SQL}) IS NOT NULL AS valid
FROM cur"""

ROW_FEATURES_SQL = f"""WITH {CURRENT_CTE},
t AS (SELECT *, {EVENT_TIME_SQL} AS event_time FROM cur)
SELECT transaction_id, hour(event_time)::INT AS hour_of_day, (dayofweek(event_time) + 1)::INT AS day_of_week,
  CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log
FROM t WHERE event_time IS NOT NULL"""

CATEGORY_VALUE_AUDIT_SQL = """WITH u AS (
  SELECT 'merchant_category' AS column_name, merchant_category AS raw_value FROM card_txns
  UNION ALL SELECT 'location', location FROM card_txns
  UNION ALL SELECT 'device_type', device_type FROM card_txns),
g AS (SELECT column_name, raw_value, nullif(lower(trim(raw_value)), '') AS normalized, count(*)::BIGINT AS rows
      FROM u GROUP BY ALL)
SELECT *, (sum(rows) OVER (PARTITION BY column_name, normalized))::BIGINT AS normalized_rows FROM g"""

REJECTED_ROWS_REPORT_SQL = f"""WITH {CURRENT_CTE},
t AS (SELECT *, {EVENT_TIME_SQL} AS event_time FROM cur),
r AS (SELECT CASE WHEN timestamp IS NULL OR trim(timestamp) = '' THEN 'missing_time'
                  WHEN event_time IS NULL THEN 'bad_time'
                  WHEN amount IS NULL THEN 'missing_amount'
                  WHEN amount <= -1 THEN 'bad_amount'
                  WHEN is_fraud IS NOT NULL AND is_fraud NOT IN (0, 1) THEN 'bad_label' END AS reason
      FROM t)
SELECT reason, count(*)::BIGINT AS rows, count(*)::DOUBLE / (SELECT count(*) FROM cur) AS share
FROM r WHERE reason IS NOT NULL GROUP BY reason"""

LABEL_CORRECTIONS_SQL = """WITH f AS (SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at ASC) = 1),
c AS (SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1)
SELECT f.transaction_id, f.is_fraud AS first_label, c.is_fraud AS current_label,
  f.ingested_at AS first_ingested_at, c.ingested_at AS current_ingested_at,
  f.amount IS DISTINCT FROM c.amount AS amount_changed
FROM f JOIN c USING (transaction_id)
WHERE f.is_fraud IS DISTINCT FROM c.is_fraud"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH d AS (SELECT DISTINCT * FROM card_txns),
t AS (SELECT *, {EVENT_TIME_SQL} AS event_time FROM d),
x AS (SELECT CAST(event_time AS DATE) AS event_date,
        (epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 AS delay FROM t WHERE event_time IS NOT NULL)
SELECT event_date, count(*)::BIGINT AS deliveries,
  count(*) FILTER (WHERE delay > 3600)::BIGINT AS late_1h,
  count(*) FILTER (WHERE delay > 86400)::BIGINT AS late_1d,
  count(*) FILTER (WHERE delay > 604800)::BIGINT AS late_7d,
  floor(max(delay))::BIGINT AS max_delay_seconds
FROM x GROUP BY event_date"""

LOAD_OR_CREATE_TRANSACTIONS_SQL = INGEST_TRANSACTIONS_SQL


# ---------------------------------------------------------------- jobs
def _persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each transaction, validated and normalised.

    Reads the feed with its declared schema, keeps each transaction's latest
    version, writes rows whose time or amount is unusable to a quarantine
    table with their reason, writes the clean table, and returns it.
    """
    cur = current_versions(read_card_txns(spark, data_dir))
    tagged = _persisted(cleaning.with_reason(cur, cleaning.INGEST_CHECKS))
    clean = cleaning.normalize(tagged.where(F.col("reason").isNull())).select(*cleaning.CLEAN_COLUMNS)
    rejected = tagged.where(F.col("reason").isNotNull()).drop("event_time")
    sinks.write_parquet_version(rejected, spark, "ingest", "quarantine")
    path = sinks.write_parquet_version(clean, spark, "ingest", "clean")
    tagged.unpersist()
    return spark.read.schema(schemas.CLEAN_TXNS).parquet(path)


def checked_versions(raw: DataFrame) -> DataFrame:
    """Current versions with ``event_time`` and ``reason``, null when valid.

    Only the quarantine holds the time text and the descriptor, so valid rows are shuffled without them.
    """
    checked = cleaning.with_reason(raw, cleaning.INGEST_CHECKS)
    return current_versions(checked.withColumns({c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in ("timestamp", "descriptor")}))


def load_or_create_transactions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Read the clean transaction table at ``target``; build and commit it only when absent.

    An interrupted earlier write leaves no commit marker and is ignored, so a
    rerun or restart either reuses a complete table or writes a fresh one.
    When the table is built, the rows that fail validation are written to a
    quarantine table next to it.
    """
    target = target or output_path(spark, "clean_transactions", source_id(data_dir))

    cached = []

    def build() -> DataFrame:
        tagged = _persisted(checked_versions(read_card_txns(spark, data_dir)))
        cached.append(tagged)
        sinks.write_parquet_version(
            tagged.where(F.col("reason").isNotNull()).drop("event_time"), spark, "clean_transactions_quarantine",
            source_id(data_dir),
        )
        return cleaning.normalize(tagged.where(F.col("reason").isNull())).select(*cleaning.CLEAN_COLUMNS)

    table, _ = sinks.read_or_create(spark, target, build)
    for rows in cached:
        rows.unpersist()
    return table.select(*cleaning.CLEAN_COLUMNS)


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per transaction with its delivery and version counts; written."""
    out = current_with_delivery_counts(read_card_txns(spark, data_dir))
    path = sinks.write_parquet_version(out, spark, "current_transactions")
    return spark.read.parquet(path)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genuine, fraud, unlabelled and invalid-label counts over current versions."""
    cur = current_txns(spark, data_dir, ["is_fraud"])
    y = F.col("is_fraud")
    c = cur.agg(
        F.count_if(y == 0).alias("negatives"),
        F.count_if(y == 1).alias("positives"),
        F.count_if(y.isNull()).alias("unlabelled"),
        F.count_if(y.isNotNull() & ~y.isin(0, 1)).alias("invalid"),
    )
    share = F.when(
        F.col("negatives") + F.col("positives") > 0,
        F.col("positives") / (F.col("negatives") + F.col("positives")),
    )
    return c.withColumn("fraud_share", share)


def parse_transaction_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw time text, parsed event time and validity of each current transaction."""
    cur = current_txns(spark, data_dir, ["timestamp"])
    et = parse_event_time("timestamp")
    return cur.select(
        "transaction_id", F.col("timestamp").alias("raw"), et.alias("event_time"), et.isNotNull().alias("valid")
    )


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day, day of week (1 = Sunday) and ln(1 + amount) of timed current transactions."""
    cur = current_timed(spark, data_dir, ["timestamp", "amount"]).where(F.col("event_time").isNotNull())
    return cur.select(
        "transaction_id",
        F.hour("event_time").alias("hour_of_day"),
        F.dayofweek("event_time").alias("day_of_week"),
        F.when(F.col("amount") > -1, F.log1p("amount")).alias("amount_log"),
    )


def category_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw spelling of the three category columns with its normalised value and counts."""
    raw = read_card_txns(spark, data_dir).select(*CATEGORY_COLUMNS)
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in CATEGORY_COLUMNS])
    )
    g = (
        raw.select(cells.alias("_c"))
        .groupBy(F.col("_c.column_name").alias("column_name"), F.col("_c.raw_value").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", normalize_category("raw_value"))
    )
    w = Window.partitionBy("column_name", "normalized")
    return g.select(
        "column_name", "raw_value", "normalized", "rows", F.sum("rows").over(w).cast("bigint").alias("normalized_rows")
    )


def rejected_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected current transactions by first failing reason; rejected rows are quarantined."""
    cur = current_versions(read_card_txns(spark, data_dir))
    tagged = _persisted(cleaning.with_reason(cur, cleaning.FEATURE_CHECKS))
    sinks.write_parquet_version(
        tagged.where(F.col("reason").isNotNull()).drop("event_time"), spark, "validation", "quarantine"
    )
    reason = F.col("reason")
    counts = tagged.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(reason == r).alias(r) for r in cleaning.FEATURE_CHECKS],
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("rows")) for r in cleaning.FEATURE_CHECKS])
    )
    out = counts.select("_total", rows.alias("_r")).where(F.col("_r.rows") > 0)
    report = out.select("_r.reason", "_r.rows", (F.col("_r.rows") / F.col("_total")).alias("share"))
    path = sinks.write_parquet_version(report, spark, "validation", "report")
    tagged.unpersist()
    return spark.read.parquet(path)


def label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose label changed between their first and current delivery."""
    raw = read_card_txns(spark, data_dir).select("transaction_id", "is_fraud", "amount", "ingested_at")
    v = F.struct("is_fraud", "amount", "ingested_at")
    g = raw.groupBy("transaction_id").agg(
        F.min_by(v, "ingested_at").alias("_f"), F.max_by(v, "ingested_at").alias("_c")
    )
    changed = ~F.col("_f.is_fraud").eqNullSafe(F.col("_c.is_fraud"))
    return g.where(changed).select(
        "transaction_id",
        F.col("_f.is_fraud").alias("first_label"),
        F.col("_c.is_fraud").alias("current_label"),
        F.col("_f.ingested_at").alias("first_ingested_at"),
        F.col("_c.ingested_at").alias("current_ingested_at"),
        (~F.col("_f.amount").eqNullSafe(F.col("_c.amount"))).alias("amount_changed"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment day, how many distinct deliveries arrived more than 1 h, 1 d and 7 d late."""
    raw = read_card_txns(spark, data_dir).select("transaction_id", "ingested_at", "timestamp")
    # Rows equal in (transaction_id, ingested_at) are identical copies.
    d = raw.dropDuplicates(["transaction_id", "ingested_at"]).withColumn("event_time", parse_event_time("timestamp"))
    d = d.where(F.col("event_time").isNotNull())
    delay_us = epoch_micros("ingested_at") - epoch_micros("event_time")
    x = d.select(F.to_date("event_time").alias("event_date"), delay_us.alias("_us"))
    return x.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("_us") > 3_600_000_000).alias("late_1h"),
        F.count_if(F.col("_us") > 86_400_000_000).alias("late_1d"),
        F.count_if(F.col("_us") > 604_800_000_000).alias("late_7d"),
        F.floor(F.max("_us") / 1_000_000).cast("bigint").alias("max_delay_seconds"),
    )
