"""Shared inputs of the jobs: current transactions, clean rows, score rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.text import normalize_category
from txnrisk.functions.timeparse import parse_event_time
from txnrisk.operators.versions import current_versions
from txnrisk.sources.tables import read_card_txns, read_txn_scores


def current_txns(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Current version of every transaction, only the requested raw columns."""
    return current_versions(read_card_txns(spark, data_dir), columns)


def current_timed(spark: SparkSession, data_dir: str, columns=("timestamp",)) -> DataFrame:
    """Current versions with ``event_time`` (null when the time text is invalid)."""
    cols = list(dict.fromkeys(["timestamp", *columns]))
    return current_txns(spark, data_dir, cols).withColumn("event_time", parse_event_time("timestamp"))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_txn_scores(spark, data_dir)


def txn_lookup(spark: SparkSession, data_dir: str, amount=False, category=False, day=False) -> DataFrame:
    """Per transaction id, attributes of its current version used to segment scores."""
    cols = []
    if amount:
        cols.append("amount")
    if category:
        cols.append("merchant_category")
    if day:
        cols.append("timestamp")
    cur = current_txns(spark, data_dir, cols)
    out = [F.col("transaction_id")]
    if amount:
        out.append(F.col("amount"))
    if category:
        out.append(normalize_category("merchant_category").alias("merchant_category"))
    if day:
        out.append(F.to_date(parse_event_time("timestamp")).alias("day"))
    return cur.select(*out)
