"""Made-up transactions follow the given days and carry a fraud signal."""

import datetime as dt

from pyspark.sql import functions as F

from txnrisk.plans.synthetic import generate


def test_days_and_signal(spark):
    days = [(dt.date(2024, 3, 2), 25_001), (dt.date(2024, 3, 1), 10_000), (dt.date(2024, 3, 3), 0), (dt.date(2024, 3, 9), 1)]
    made = generate(spark.createDataFrame(days, "day date, n long")).persist()
    per_day = made.groupBy(F.to_date("timestamp").alias("d")).agg(F.min("transaction_id"), F.max("transaction_id"), F.countDistinct("transaction_id"))
    assert sorted(map(tuple, per_day.collect())) == [
        (dt.date(2024, 3, 1), 1, 10_000, 10_000), (dt.date(2024, 3, 2), 10_001, 35_001, 25_001), (dt.date(2024, 3, 9), 35_002, 35_002, 1),
    ]
    rate = {r["large"]: r["rate"] for r in made.groupBy((F.col("amount") > 400).alias("large")).agg(F.avg("is_fraud").alias("rate")).collect()}
    assert 0.15 < rate[True] < 0.26 and rate[False] < 0.02
    made.unpersist()


def test_payments_are_made_by_many_tasks(spark):
    days = [(dt.date(2024, 3, day), 20_000) for day in range(1, 31)]
    made = generate(spark.createDataFrame(days, "day date, n long"))
    per_task = [r["count"] for r in made.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 600_000
    assert max(per_task) < 300_000
