"""Labelled transactions with a planted fraud signal, in the feed's daily volumes or any multiple, for load tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.hashing import hash32
from txnrisk.plans.common import current_timed
from txnrisk.plans.quality import CURRENT_CTE, EVENT_TIME_SQL
from txnrisk.sources import sinks

CATEGORIES = ("electronics", "grocery", "fashion", "travel", "restaurant", "gas_station")
LOCATIONS = ("New York", "Los Angeles", "Chicago", "Houston", "Miami")
DEVICES = ("mobile", "web", "ATM")
#: Chance of fraud: for any payment, more for a large amount, and more at an ATM by night.
BASE_ODDS, LARGE_ODDS, NIGHT_ODDS, LARGE_AMOUNT = 0.003, 0.2, 0.04, 400
#: Transactions that one row of the plan stands for at most.
CHUNK = 10_000


def _u_sql(name: str) -> str:
    return f"((CAST(('0x' || substr(md5('{name}42:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) + 0.5::DOUBLE) / 4294967296::DOUBLE)"


def _item_sql(name: str, items: tuple[str, ...]) -> str:
    return f"{list(items)}[1 + CAST(floor({len(items)} * {_u_sql(name)}) AS INT)] AS {name}"


SYNTHETIC_TRANSACTIONS_SQL = f"""WITH {CURRENT_CTE},
t AS (SELECT CAST({EVENT_TIME_SQL} AS DATE) AS d FROM cur),
ids AS (SELECT row_number() OVER (ORDER BY d) AS id, d FROM t WHERE d IS NOT NULL),
r AS (SELECT id AS transaction_id, 1000 + CAST(floor(9000 * {_u_sql("user_id")}) AS BIGINT) AS user_id,
        CAST(d AS TIMESTAMP) + to_minutes(CAST(floor(1440 * {_u_sql("timestamp")}) AS BIGINT)) AS "timestamp",
        round(-100 * ln({_u_sql("amount")}), 2) AS amount, {_item_sql("merchant_category", CATEGORIES)},
        {_item_sql("location", LOCATIONS)}, {_item_sql("device_type", DEVICES)}, {_u_sql("is_fraud")} AS chance FROM ids)
SELECT * EXCLUDE (chance), CASE WHEN chance < 0.003::DOUBLE + CASE WHEN amount > 400 THEN 0.2::DOUBLE ELSE 0 END
    + CASE WHEN device_type = 'ATM' AND hour("timestamp") < 6 THEN 0.04::DOUBLE ELSE 0 END THEN 1 ELSE 0 END AS is_fraud FROM r"""


def generate(days: DataFrame, seed: int = 42) -> DataFrame:
    """Transactions for a table of days: ``day`` and ``n``, how many to make.  Ids run from 1 and rise with the day.

    All values are hashes of the id, so they depend neither on partitions nor on each other.
    """
    # One row per day at most, however many transactions it has.
    before = F.coalesce(F.sum("n").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chunks = days.where("n > 0").withColumn("first", before + 1).select(
        "day", (F.col("first") + F.col("n") - 1).alias("last"), F.explode(F.sequence("first", F.col("first") + F.col("n") - 1, F.lit(CHUNK).cast("long"))).alias("start")
    )
    # The plan is small but what it stands for is not, so the number of partitions must not follow its size.
    parts = int(days.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = chunks.repartition(parts, "start").select("day", F.explode(F.sequence("start", F.least("last", F.col("start") + CHUNK - 1))).alias("transaction_id"))

    def u(name: str) -> Column:
        return (hash32(f"{name}{seed}", "transaction_id") + 0.5) / F.lit(4294967296.0)

    def item(name: str, items: tuple[str, ...]) -> Column:
        return F.get(F.array(*[F.lit(i) for i in items]), F.floor(len(items) * u(name)).cast("int")).alias(name)

    rows = ids.withColumn("_minute", F.floor(1440 * u("timestamp"))).select(
        "transaction_id", (1000 + F.floor(9000 * u("user_id"))).alias("user_id"),
        F.expr("timestampadd(MINUTE, _minute, cast(day as timestamp_ntz))").alias("timestamp"), F.round(-100 * F.ln(u("amount")), 2).alias("amount"),
        item("merchant_category", CATEGORIES), item("location", LOCATIONS), item("device_type", DEVICES), u("is_fraud").alias("_chance"),
    )
    odds = F.lit(BASE_ODDS) + F.when(F.col("amount") > LARGE_AMOUNT, LARGE_ODDS).otherwise(0.0)
    odds = odds + F.when((F.col("device_type") == "ATM") & (F.hour("timestamp") < 6), NIGHT_ODDS).otherwise(0.0)
    return rows.withColumn("is_fraud", (F.col("_chance") < odds).cast("int")).drop("_chance")


def synthetic_transactions(spark: SparkSession, data_dir: str, factor: int = 1, seed: int = 42) -> DataFrame:
    """Write ``factor`` times as many made-up transactions for each day as the feed has current ones."""
    days = current_timed(spark, data_dir).where("event_time is not null").groupBy(F.to_date("event_time").alias("day")).agg((F.count(F.lit(1)) * factor).alias("n"))
    return spark.read.parquet(sinks.write_parquet_version(generate(days, seed), spark, "synthetic_transactions"))
