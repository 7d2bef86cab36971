"""Declared schemas of the raw tables.

Reading with a declared schema skips a type-inference pass and pins the
types every downstream operator relies on.
"""

from pyspark.sql import types as T

CARD_TXNS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType(), False),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("merchant_category", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("device_type", T.StringType(), True),
        T.StructField("descriptor", T.StringType(), True),
        T.StructField("is_fraud", T.IntegerType(), True),
        T.StructField("ingested_at", T.TimestampNTZType(), False),
    ]
)

TXN_SCORES = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("model_type", T.StringType(), False),
        T.StructField("transaction_id", T.LongType(), False),
        T.StructField("score", T.DoubleType(), True),
        T.StructField("prediction", T.DoubleType(), True),
        T.StructField("is_fraud", T.IntegerType(), True),
        T.StructField("scored_at", T.TimestampNTZType(), False),
    ]
)

TXN_MERCHANTS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType(), False),
        T.StructField("merchant_id", T.LongType(), True),
        T.StructField("card_present", T.BooleanType(), True),
    ]
)

MODEL_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("experiment", T.StringType(), False),
        T.StructField("run_name", T.StringType(), False),
        T.StructField("model_type", T.StringType(), False),
        T.StructField("metric", T.StringType(), False),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("logged_at", T.TimestampNTZType(), False),
    ]
)

# Clean, typed transaction table produced by ingestion.
CLEAN_TXNS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType(), False),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("event_time", T.TimestampNTZType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("merchant_category", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("device_type", T.StringType(), True),
        T.StructField("is_fraud", T.IntegerType(), True),
        T.StructField("ingested_at", T.TimestampNTZType(), False),
    ]
)
