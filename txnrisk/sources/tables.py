"""Readers for the raw tables.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
part files).  Transactions may also come from a CSV export: give its path,
ending in ``.csv``, in place of the data folder.  Columns are read with the declared schema, so Parquet column
pruning and predicate pushdown apply to every downstream projection/filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_card_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    if data_dir.rstrip("/").endswith(".csv"):
        return read_csv_transactions(spark, data_dir)
    return spark.read.schema(schemas.CARD_TXNS).parquet(table_path(data_dir, "card_txns"))


def read_txn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.TXN_SCORES).parquet(table_path(data_dir, "txn_scores"))


def read_txn_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.TXN_MERCHANTS).parquet(table_path(data_dir, "txn_merchants"))


def read_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.MODEL_RUNS).parquet(table_path(data_dir, "model_runs"))


# CSV options that make a write/read round trip exact: text keeps its
# surrounding spaces and line breaks, and times keep their microseconds.
# A quote within quoted text is doubled, as most tools write it.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_csv_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Raw transactions of a CSV export, a file or a folder of files with one header.

    Columns are found by their name in the header, in any order; others are
    ignored, and absent ones are null.  Without ``ingested_at``, a row arrived
    when its file was last modified: the newest file holds the current versions.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    declared = {f.name: f.dataType for f in schemas.CARD_TXNS}
    rows = spark.read.options(**CSV_OPTIONS, enforceSchema="false").schema(
        T.StructType([T.StructField(name, declared.get(name, T.StringType())) for name in header])
    ).csv(path)
    absent = {"ingested_at": F.col("_metadata.file_modification_time")}
    return rows.select(
        *[(F.col(n) if n in header else absent.get(n, F.lit(None))).cast(kind).alias(n) for n, kind in declared.items()]
    )
