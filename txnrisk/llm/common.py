"""Shared helpers: corpus tables, repeatable folds, intermediate tables and Arrow batches."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources.sinks import new_version_path
from txnrisk.sources.tables import table_path

#: Text that one step of a Python task handles at a time.  It bounds a task's memory.
SLICE_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(key: str, folds: int) -> Column:
    """Repeatable fold of a row: crc32 of the key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def plain_letters(text: str) -> str:
    """The text in small letters without accents, as word lists spell it."""
    text = text.lower()
    return text if text.isascii() else "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to shared storage and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its running tasks, and nothing is computed twice.
    """
    spark = df.sparkSession
    path = new_version_path(spark, "corpus", name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with about ``limit`` bytes of text.

    A single row is never cut: whole texts reach the caller.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        start = size = 0
        for i, n in enumerate(pc.binary_length(column).to_pylist()):
            if size and size + (n or 0) > limit:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if start < batch.num_rows:
            yield batch.slice(start)
