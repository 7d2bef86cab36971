"""Validation and normalisation of raw transaction rows.

Checks are ordered; a row's reason is the first check it fails.  Clean rows
get a parsed ``event_time``, trimmed lower-cased categories (empty as null)
and a label that is 0, 1 or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.text import CATEGORY_COLUMNS, normalize_category
from txnrisk.functions.timeparse import parse_event_time

CLEAN_COLUMNS = (
    "transaction_id",
    "user_id",
    "event_time",
    "amount",
    "merchant_category",
    "location",
    "device_type",
    "is_fraud",
    "ingested_at",
)

# Validation checks in the order they are applied.
INGEST_CHECKS = ("missing_time", "bad_time", "missing_amount")
FEATURE_CHECKS = ("missing_time", "bad_time", "missing_amount", "bad_amount", "bad_label")


def valid_label(c: Column | str = "is_fraud") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isin(0, 1)


def _check(name: str) -> Column:
    if name == "missing_time":
        return F.col("timestamp").isNull() | (F.trim("timestamp") == "")
    if name == "bad_time":
        return F.col("event_time").isNull()
    if name == "missing_amount":
        return F.col("amount").isNull()
    if name == "bad_amount":
        return F.col("amount") <= -1
    if name == "bad_label":
        return F.col("is_fraud").isNotNull() & ~valid_label()
    raise ValueError(f"unknown check {name}")


def with_reason(df: DataFrame, checks=FEATURE_CHECKS) -> DataFrame:
    """Adds ``event_time`` and ``reason``: the first failing check, null when clean."""
    out = df.withColumn("event_time", parse_event_time("timestamp"))
    expr = None
    for name in checks:
        expr = F.when(_check(name), F.lit(name)) if expr is None else expr.when(_check(name), F.lit(name))
    return out.withColumn("reason", expr)


def normalize(df: DataFrame) -> DataFrame:
    """Trim and lower-case categories, keep labels 0/1 only (else null)."""
    out = df
    for c in CATEGORY_COLUMNS:
        if c in df.columns:
            out = out.withColumn(c, normalize_category(c))
    if "is_fraud" in df.columns:
        out = out.withColumn("is_fraud", F.when(valid_label(), F.col("is_fraud")).cast("int"))
    return out


def split_clean(df: DataFrame, checks=INGEST_CHECKS) -> tuple[DataFrame, DataFrame]:
    """(clean rows in the clean schema, rejected rows with their reason)."""
    tagged = with_reason(df, checks)
    clean = normalize(tagged.where(F.col("reason").isNull())).select(*CLEAN_COLUMNS)
    rejected = tagged.where(F.col("reason").isNotNull()).drop("event_time")
    return clean, rejected


def clean_rows(df: DataFrame) -> DataFrame:
    """Rows with a valid time and an amount, normalised; the clean table."""
    return split_clean(df)[0]
