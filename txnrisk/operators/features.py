"""Model features of a transaction.

Six features, in this order: hour_of_day, day_of_week (1 = Sunday),
amount_log = ln(1 + amount), and the frequency-ranked indexes of merchant
category, location and device type.  A row is usable when its time is
valid, its amount is not null and above -1, and (for training) its label
is 0 or 1.

Category indexes are fitted with one distributed aggregation: values are
ranked by descending count, ties by ascending text, from 0.0; null and
values unseen at fit time get k, the number of fitted values.  The fitted
ranking is a table of any size, which feature tables and classifiers join.  A saved
model holds it as the table of its ``CategoryIndex`` stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.text import CATEGORY_COLUMNS, normalize_category
from txnrisk.functions.timeparse import parse_event_time

INDEX_COLUMNS = tuple(f"{c}_index" for c in CATEGORY_COLUMNS)
FEATURE_COLUMNS = ("hour_of_day", "day_of_week", "amount_log", *INDEX_COLUMNS)
RAW_FEATURE_INPUTS = ("timestamp", "amount", *CATEGORY_COLUMNS, "is_fraud")


def feature_rows(current: DataFrame, require_label: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Usable current transactions with calendar/amount features and normalised categories.

    Accepts raw rows (time as text in ``timestamp``) or clean rows that
    already carry a parsed ``event_time``.
    """
    t = current if "event_time" in current.columns else current.withColumn("event_time", parse_event_time("timestamp"))
    cond = F.col("event_time").isNotNull() & F.col("amount").isNotNull() & (F.col("amount") > -1)
    if require_label:
        cond = cond & F.col("is_fraud").isin(0, 1)
    t = t.where(cond)
    cols = [
        F.col("transaction_id"),
        *[F.col(k) for k in keep],
        F.hour("event_time").alias("hour_of_day"),
        F.dayofweek("event_time").alias("day_of_week"),
        F.log1p("amount").alias("amount_log"),
        *[normalize_category(c).alias(c) for c in CATEGORY_COLUMNS],
    ]
    if "is_fraud" in current.columns:
        cols.append(F.col("is_fraud").cast("int").alias("is_fraud"))
    return t.select(*cols)


def category_counts(rows: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column_name, value, row_count) over normalised values, nulls included."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    return (
        rows.select(cells.alias("_c"))
        .groupBy(F.col("_c.column_name").alias("column_name"), F.col("_c.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def fit_category_index(rows: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Fitted mapping (column_name, value, row_count, index) incl. a null row with index k.

    Values are ranked among those of equal count and equal first letters, and
    the sizes of such groups are added up, so no task ranks a whole column.
    """
    return rank_categories(category_counts(rows, columns))


def rank_categories(counts: DataFrame) -> DataFrame:
    """The fitted mapping from ``category_counts``, which it reads three times."""
    seen = counts.where(F.col("value").isNotNull())
    group = ["column_name", "row_count", "_start"]
    seen = seen.withColumn("_start", F.substring("value", 1, 2))
    earlier = Window.partitionBy("column_name").orderBy(F.col("row_count").desc(), "_start").rowsBetween(Window.unboundedPreceding, -1)
    sizes = seen.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    nth = F.row_number().over(Window.partitionBy(*group).orderBy("value")) - 1
    ranked = seen.withColumn("_nth", nth).join(sizes, group).withColumn("index", (F.col("_before") + F.col("_nth")).cast("double"))
    stats = counts.groupBy("column_name").agg(
        F.count_if(F.col("value").isNotNull()).cast("double").alias("index"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("row_count"))), F.lit(0)).alias("row_count"),
    )
    nulls = stats.select(
        "column_name", F.lit(None).cast("string").alias("value"), F.col("row_count").cast("bigint"), "index"
    )
    return ranked.select("column_name", "value", "row_count", "index").unionByName(nulls)


def encode_categories(
    rows: DataFrame, mapping: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS, unseen: dict[str, float] | None = None
) -> DataFrame:
    """Add ``<column>_index`` from a stored mapping by one join per column (null/unseen -> k)."""
    if unseen is None:
        unseen = {r["column_name"]: r["index"] for r in mapping.where(F.col("value").isNull()).collect()}  # one row per column
    out = rows
    for c in columns:
        index = f"{c}_index"
        fitted = mapping.where((F.col("column_name") == c) & F.col("value").isNotNull()).select(F.col("value").alias(c), F.col("index").alias(index))
        out = out.join(fitted, c, "left").withColumn(index, F.coalesce(index, F.lit(unseen.get(c, 0.0))))
    return out


class CategoryIndex(Transformer, MLWritable, MLReadable):
    """Pipeline stage that adds ``<column>_index`` from a fitted mapping, by joins.

    The mapping stays a table, also when the stage is saved, so a column may have any number
    of values.  The index columns say how many, so that trees take them as categories.
    """

    def __init__(self, mapping: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS):
        super().__init__()
        self.mapping, self.columns = mapping, tuple(columns)
        # One row per column: null and unseen values get the number of fitted ones.
        self.unseen = {r["column_name"]: r["index"] for r in mapping.where(F.col("value").isNull()).collect()}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = encode_categories(dataset, self.mapping, self.columns, self.unseen)
        for c in self.columns:
            kind = {"ml_attr": {"type": "nominal", "name": f"{c}_index", "num_vals": int(self.unseen.get(c, 0)) + 1}}
            out = out.withColumn(f"{c}_index", F.col(f"{c}_index").alias(f"{c}_index", metadata=kind))
        return out

    def write(self) -> MLWriter:
        return _CategoryIndexWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _CategoryIndexReader()


class _CategoryIndexWriter(MLWriter):
    def __init__(self, stage: CategoryIndex):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession, extraMetadata={"columns": list(self.stage.columns)})
        self.stage.mapping.write.parquet(f"{path}/mapping")


class _CategoryIndexReader(MLReader):
    def load(self, path: str) -> CategoryIndex:
        columns = DefaultParamsReader.loadMetadata(path, self.sparkSession)["columns"]
        return CategoryIndex(self.sparkSession.read.parquet(f"{path}/mapping"), columns)


def assembler(output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol=output, handleInvalid="error")


def feature_array(df: DataFrame, output: str = "features") -> DataFrame:
    """The six features as one ordered array<double> column."""
    return df.withColumn(output, F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]))


def max_bins(index: CategoryIndex) -> int:
    """Tree bins large enough for every index, including the one of null and unseen values."""
    return max([32, *(int(k) + 1 for k in index.unseen.values())])
