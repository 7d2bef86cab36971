"""Stream sources, job folders and append-only tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txnrisk.session import output_path, source_id
from txnrisk.sources import schemas
from txnrisk.sources.sinks import _FS
from txnrisk.sources.tables import table_path

# A file counts as new however old its modification time is.
MAX_FILE_AGE = "36500d"


def source_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A folder of Parquet files streams as is; a single file is matched by a glob."""
    path = table_path(data_dir, name)
    fs = _FS(spark, path)
    if fs.exists() and fs.fs.getFileStatus(fs.path).isDirectory():
        return path
    return path + "*"


def read_card_txns_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.CARD_TXNS).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_path(spark, data_dir, "card_txns"))


def read_txn_scores_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.TXN_SCORES).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_path(spark, data_dir, "txn_scores"))


# Layout version of the stream state and outputs; a new layout starts fresh.
STATE_LAYOUT = "v5"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Checkpoint and output folder of a streaming job over one source."""
    return output_path(spark, "streams", STATE_LAYOUT, job, source_id(data_dir))


def run_available(query: StreamingQuery) -> None:
    """Wait for an availableNow query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def append_available(rows: DataFrame, base: str, name: str, partition_by: Sequence[str] = ()) -> None:
    """Write what a stream has to offer to the table ``<base>/<name>`` and stop.

    State is kept in RocksDB, on disk and in the checkpoint, so it may outgrow memory.
    Spark's file sink lists the files of each finished batch, so a restart repeats and loses nothing.
    """
    spark = rows.sparkSession
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, ROCKSDB)
    try:
        query = (
            rows.writeStream.format("parquet").partitionBy(*partition_by)
            .option("path", f"{base}/{name}").option("checkpointLocation", f"{base}/checkpoint")
            .trigger(availableNow=True).start()
        )
        run_available(query)
    finally:
        spark.conf.set(provider, before)


def appended(spark: SparkSession, base: str, name: str, schema: T.StructType) -> DataFrame:
    """All rows that :func:`append_available` has written to a table."""
    path = f"{base}/{name}"
    if not _FS(spark, path).exists():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
