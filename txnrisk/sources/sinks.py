"""Writers for result tables, documents, the run log and committed tables.

Outputs are never deleted or rewritten in place.  Each write of a result
goes to a fresh version folder ``<root>/<name>/<stamp>-<id>``; readers take
the newest version that finished (it holds Spark's ``_SUCCESS`` marker).
A stopped write therefore never hides the previous good result.

The run log is an append-only Parquet table partitioned by experiment.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.session import output_path, unique_suffix
from txnrisk.sources.tables import CSV_OPTIONS


class _FS:
    """Thin access to the Hadoop file system behind a path (HDFS, S3A, local...)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self.path = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self.path, name)

    def exists(self, p=None) -> bool:
        return bool(self.fs.exists(p if p is not None else self.path))

    def list_names(self) -> list[str]:
        if not self.exists():
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path)]

    def create_new(self, p, text: str) -> bool:
        """Atomically create a small file; False when it already exists.  Other failures are raised."""
        try:
            out = self.fs.create(p, False)
        except Exception:
            if self.exists(p):
                return False
            raise
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return True

    def read_text(self, p) -> str:
        stream = self.fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


def _stamp() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + unique_suffix()


def new_version_path(spark: SparkSession, *name: str) -> str:
    """A fresh, never-used folder for one write of the named result."""
    return output_path(spark, *name, _stamp())


def latest_version_path(spark: SparkSession, *name: str, marker: str = "_SUCCESS") -> str | None:
    """Newest finished version of the named result (it holds ``marker``), or None."""
    base = output_path(spark, *name)
    fs = _FS(spark, base)
    for v in sorted(fs.list_names(), reverse=True):
        if v.startswith("_") or v.startswith("."):
            continue
        if fs.exists(fs._jvm.org.apache.hadoop.fs.Path(fs.child(v), marker)):
            return f"{base}/{v}"
    return None


def mark_complete(spark: SparkSession, path: str, marker: str = "_COMPLETE") -> None:
    """Flag a folder written by something other than a DataFrame writer as finished."""
    fs = _FS(spark, path)
    fs.create_new(fs.child(marker), "ok")


def write_parquet_version(df: DataFrame, spark: SparkSession, *name: str) -> str:
    path = new_version_path(spark, *name)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_csv_version(df: DataFrame, spark: SparkSession, *name: str, single_file: bool = False) -> str:
    """CSV with a header.  ``single_file`` is for small result tables only."""
    path = new_version_path(spark, *name)
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a CSV written by :func:`write_csv_version` with its schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def write_json_document(df: DataFrame, spark: SparkSession, *name: str) -> str:
    """One JSON document per row, null fields kept."""
    path = new_version_path(spark, *name)
    df.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    return path


def append_run_log(entries: DataFrame, spark: SparkSession, path: str | None = None) -> str:
    """Append run-log rows (run_id, experiment, run_name, model_type, metric, value, logged_at).

    Appends only; earlier rows are never rewritten.  Partitioned by
    experiment so readers of one experiment prune the rest.
    """
    target = path or output_path(spark, "run_log")
    cols = ["run_id", "experiment", "run_name", "model_type", "metric", "value", "logged_at"]
    # A batch of entries is a few rows per model: one file per experiment.
    entries.select(*cols).repartition("experiment").write.mode("append").partitionBy("experiment").parquet(target)
    return target


def long_metrics(metrics: DataFrame, id_cols: list[str], metric_names: list[str]) -> DataFrame:
    """Unpivot metric columns into (metric, value double) rows."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metric_names])
    )
    return metrics.select(*id_cols, stacked.alias("_m")).select(*id_cols, "_m.metric", "_m.value")


def read_or_create(spark: SparkSession, target: str, build) -> tuple[DataFrame, bool]:
    """Read the committed table at ``target``, or build, write and commit it.

    Layout: ``<target>/data-<id>/`` holds the rows and ``<target>/_COMMITTED``
    names the finished data folder.  The marker is created atomically only
    after the write job succeeded, so an interrupted write is ignored on
    restart.  Returns (table, created).
    """
    fs = _FS(spark, target)
    marker = fs.child("_COMMITTED")
    if fs.exists(marker):
        return spark.read.parquet(f"{target}/{fs.read_text(marker).strip()}"), False
    name = "data-" + _stamp()
    build().write.mode("errorifexists").parquet(f"{target}/{name}")
    if not fs.create_new(marker, name):
        # Another run committed first; use its table.
        return spark.read.parquet(f"{target}/{fs.read_text(marker).strip()}"), False
    return spark.read.parquet(f"{target}/{name}"), True
