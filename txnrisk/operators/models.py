"""Classifiers, training sets and scoring on Spark MLlib.

A fitted model is one ``PipelineModel``: the category index (the
feature encoding), the vector assembler and the classifier.  Saving it
saves the encoding with the model, so batch and stream scoring apply
exactly the training-time encoding (unseen or null categories -> k).

Trees only ask on which side of a few thresholds a value lies, and many
payments look alike then.  So large training tables are grouped for them:
equal rows are one row with their number as weight (``equal_rows``).

Training data is persisted once and reused by every fit; the three
classifiers and the grid points of a search are fitted concurrently from a
thread pool (Spark schedules the jobs side by side).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.hashing import is_train
from txnrisk.operators import features as fx
from txnrisk.operators import sampling
from txnrisk.sources import sinks

MODEL_TYPES = ("logistic", "random_forest", "gbt")
SEED = 42
#: A training table has this many partitions, and more if each would have more rows than this.
LEAST_PARTITIONS = 24
PARTITION_ROWS = 500_000
#: Grouped rows of one partition, if that makes fewer.
PARTITION_GROUPS = 25_000
#: Trees take smaller training tables row by row: grouping these would save nothing.
GROUPED_FROM = 100_000
#: With more tree bins than this, few amounts would share one, and they stay as they are.
MOST_LEVELS = 256


def estimator(model_type: str, max_bins: int = 32, seed: int = SEED, **params):
    """The classifier of a model type with the job's settings.

    logistic: no regularisation, intercept, standardised features.
    random_forest: 50 trees of depth 5, gini, bootstrap.
    gbt: 10 iterations of depth 5, step 0.1, logistic loss.
    Tree models read the category indexes as categorical (from column
    metadata) with ``max_bins`` large enough for every index.
    """
    common = {"featuresCol": "features", "labelCol": "label"}
    if model_type == "logistic":
        args = dict(regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=True, maxIter=100, tol=1e-6)
        args.update(params)
        return LogisticRegression(**common, **args)
    if model_type == "random_forest":
        # maxMemoryInMB and cacheNodeIds only change how many nodes are split per
        # pass over the data and where node assignments are kept, not the trees.
        args = dict(
            numTrees=50, maxDepth=5, maxBins=max_bins, impurity="gini", bootstrap=True,
            featureSubsetStrategy="auto", seed=seed, maxMemoryInMB=1024, cacheNodeIds=True,
        )
        args.update(params)
        return RandomForestClassifier(**common, **args)
    if model_type == "gbt":
        args = dict(maxIter=10, maxDepth=5, stepSize=0.1, lossType="logistic", maxBins=max_bins, seed=seed)
        args.update(params)
        return GBTClassifier(**common, **args)
    raise ValueError(f"no classifier is called {model_type!r}; there are {', '.join(MODEL_TYPES)}")


@dataclass
class PreparedData:
    """Encoded, persisted training and test sides of one split."""

    train: DataFrame  # training rows, positives copied; columns incl. copy_no, label
    test: DataFrame  # test rows, each once; column label
    index: fx.CategoryIndex
    max_bins: int
    plan: sampling.OversamplePlan | None
    written: DataFrame  # the rows of train as they are stored
    grouped: DataFrame | None = None

    def rows_for(self, model_type: str) -> DataFrame:
        """What a model of this type is fitted on: every row, or for trees equal rows once with a weight."""
        if model_type == "logistic":
            return self.train
        if self.grouped is None:
            self.grouped = equal_rows(self.written, self.max_bins)
        return self.train if self.grouped is None else self.grouped

    def release(self) -> None:
        if self.grouped is not None:
            self.grouped.unpersist()
        self.train.unpersist()
        self.test.unpersist()


def training_partitions(rows: int, at_most: int) -> int:
    """Partitions of a training table with so many rows.

    For each level of its trees, a forest merges the statistics of all nodes from every partition, so
    their number follows the rows: with many small partitions, that takes longer than reading the rows.
    """
    return min(at_most, max(LEAST_PARTITIONS, -(-rows // PARTITION_ROWS)))


def stable(df: DataFrame, keys: Sequence[str], rows: int, at_most: int | None = None) -> DataFrame:
    """Fixed partitioning and row order, so tree sampling is repeatable for a seed.

    ``rows`` is the number of rows, or about that; there are no more partitions than ``at_most``.
    """
    n = training_partitions(rows, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    n = n if at_most is None else min(n, at_most)
    return df.repartition(n, *keys).sortWithinPartitions(*keys)


def nearest_level(value: Column, levels: Sequence[float]) -> Column:
    """The closest of the ascending levels, the lower one of two; NaN stays."""
    if len(levels) == 1:
        return F.when(F.isnan(value), value).otherwise(F.lit(levels[0]))
    half = len(levels) // 2
    middle = F.lit((levels[half - 1] + levels[half]) / 2)
    return F.when(value <= middle, nearest_level(value, levels[:half])).otherwise(nearest_level(value, levels[half:]))


def merged_rows(rows: DataFrame) -> DataFrame:
    """Weighted rows with equal features and labels as one, with their total weight; persisted."""
    return _grouped(rows, [*fx.FEATURE_COLUMNS, "label"], F.sum("weight"))


def _grouped(rows: DataFrame, keys: Sequence[str], weight: Column) -> DataFrame:
    found = rows.groupBy(*keys).agg(weight.cast("double").alias("weight")).persist(StorageLevel.MEMORY_AND_DISK)
    # The metadata say which features are categories.
    kept = [F.col(c).alias(c, metadata=rows.schema[c].metadata) for c in keys]
    n = found.count()
    out = stable(found, keys, n, at_most=-(-n // PARTITION_GROUPS) or 1).select(*kept, "weight").persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    found.unpersist()
    return out


def equal_rows(train: DataFrame, max_bins: int, least: int = GROUPED_FROM, by: Sequence[str] = ()) -> DataFrame | None:
    """Encoded training rows for trees: the features, label and ``weight``, the number of equal rows; persisted.

    A tree compares amounts with at most ``max_bins`` - 1 thresholds, which it places midway between
    neighbouring values.  So each amount first becomes the nearest of ``max_bins`` quantiles: it then lies on the same
    side of every threshold as before, and the trees hold for amounts as they are.  Rows that differ in the
    columns ``by`` stay apart.  None if there are fewer than ``least`` rows.
    """
    if train.count() < least:
        return None
    if max_bins <= MOST_LEVELS:
        middles = [(i + 0.5) / max_bins for i in range(max_bins)]
        levels = sorted(set(train.approxQuantile("amount_log", middles, 0.1 / max_bins)))
        if levels:
            train = train.withColumn("amount_log", nearest_level(F.col("amount_log"), levels))
    return _grouped(train, [*by, *fx.FEATURE_COLUMNS, "label"], F.count(F.lit(1)))


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("is_fraud").cast("double"))


def prepare_split(rows: DataFrame, ratio: float | None = 0.3) -> PreparedData:
    """Split usable rows by id hash, fit the encoding on training rows, oversample training fraud.

    ``rows`` are un-encoded feature rows (``features.feature_rows``).  With
    ``ratio=None`` the training side is not oversampled (each row once).
    """
    return prepare_sides(*stored_sides(rows), ratio)


def stored_sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and test rows, by id hash, from files.

    Both are read several times.  Files make partitions by size, however many the rows had, and each id is hashed once.
    """
    spark = rows.sparkSession
    rows = spark.read.parquet(sinks.write_parquet_version(rows.withColumn("_train", is_train("transaction_id")), spark, "training", "split_rows"))
    return rows.where("_train").drop("_train"), rows.where("not _train").drop("_train")


def fitted_index(rows: DataFrame) -> fx.CategoryIndex:
    """The category index of the rows, with its mapping as a stored table."""
    spark = rows.sparkSession
    counts = spark.read.parquet(sinks.write_parquet_version(fx.category_counts(rows), spark, "training", "category_counts"))
    return fx.CategoryIndex(spark.read.parquet(sinks.write_parquet_version(fx.rank_categories(counts), spark, "training", "category_index")))


def prepare_sides(train: DataFrame, test: DataFrame, ratio: float | None = 0.3) -> PreparedData:
    """Fit the encoding on training rows, oversample training fraud, and encode both sides."""
    index = fitted_index(train)
    plan = None
    if ratio is not None:
        n0, n1 = sampling.class_sizes(train)
        plan = sampling.plan_oversampling(n0, n1, ratio)
        balanced = sampling.oversample(train, plan)
    else:
        balanced = train.withColumn("copy_no", F.lit(1))
    enc_train = with_label(index.transform(balanced))
    enc_test = with_label(index.transform(test))
    spark = train.sparkSession
    # Every fit re-reads these tables: write them to shared storage so a lost
    # executor costs a re-read, not a recomputation from the raw feed.
    train_path = sinks.write_parquet_version(enc_train, spark, "training", "prepared_train")
    test_path = sinks.write_parquet_version(enc_test, spark, "training", "prepared_test")
    # Partitioned after the read, which groups files by size and core count.
    written = spark.read.parquet(train_path)
    enc_train = stable(written, ["transaction_id", "copy_no"], written.count()).persist(StorageLevel.MEMORY_AND_DISK)
    enc_test = spark.read.parquet(test_path).persist(StorageLevel.MEMORY_AND_DISK)
    return PreparedData(enc_train, enc_test, index, fx.max_bins(index), plan, written)


def filled_features(train: DataFrame, columns: Sequence[str], output: str = "features") -> PipelineModel:
    """Stages that make a vector of any numeric columns, with the training mean where a value is missing or NaN.

    The means are part of the stages and saved with them.  A column without any value is 0.
    """
    quoted = {c: f"`{c.replace('`', '``')}`" for c in columns}
    known = {c: F.when(~F.isnan(F.col(q).cast("double")), F.col(q).cast("double")) for c, q in quoted.items()}
    means = train.agg(*[F.coalesce(F.avg(known[c]), F.lit(0.0)).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    filled = [
        f"CASE WHEN {q} IS NULL OR isnan(CAST({q} AS DOUBLE)) THEN CAST('{means[i]!r}' AS DOUBLE) ELSE CAST({q} AS DOUBLE) END AS _feature_{i}"
        for i, q in enumerate(quoted.values())
    ]
    names = [f"_feature_{i}" for i in range(len(columns))]
    return PipelineModel(
        stages=[
            SQLTransformer(statement=f"SELECT *, {', '.join(filled)} FROM __THIS__"),
            VectorAssembler(inputCols=names, outputCol=output),
            SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(names)}) FROM __THIS__"),
        ]
    )


def fit_encoded(classifier, train: DataFrame):
    """Fit only the classifier on encoded rows (no encoding stages), by their ``weight`` if they have one."""
    if "weight" in train.columns:
        classifier = classifier.copy({classifier.weightCol: "weight"})
    return classifier.fit(fx.assembler().transform(train))


def score(model, rows: DataFrame, encoded: bool = True, keep: Sequence[str] = ("transaction_id", "is_fraud")) -> DataFrame:
    """P(fraud) as ``score`` and the 0.5 decision as ``prediction``.

    ``model`` is either a full PipelineModel (raw category text in ``rows``)
    or a bare classifier model (``rows`` already encoded).
    """
    if isinstance(model, PipelineModel):
        out = model.transform(rows)
    else:
        out = model.transform(fx.assembler().transform(rows) if encoded else rows)
    p = vector_to_array(F.col("probability"))[1]
    return out.select(*keep, p.alias("score")).withColumn(
        "prediction", F.when(F.col("score") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def encoded_pipeline(index: fx.CategoryIndex, classifier_model) -> PipelineModel:
    """Wrap a classifier fitted on encoded rows with its encoding, for saving and raw scoring."""
    return PipelineModel(stages=[index, fx.assembler(), classifier_model])


def run_parallel(
    tasks: Sequence[Callable[[], object]], parallelism: int = 4, costs: Sequence[float] | None = None
) -> list:
    """Run independent Spark fits concurrently; results in task order.

    With ``costs``, the most expensive tasks are started first, which
    shortens the time until the last one finishes.
    """
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    order = range(len(tasks)) if costs is None else sorted(range(len(tasks)), key=lambda i: -costs[i])
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        futures = {i: pool.submit(tasks[i]) for i in order}
        return [futures[i].result() for i in range(len(tasks))]


# Rough relative cost of one fit, used only to order concurrent fits.
FIT_COST = {"logistic": 100.0, "random_forest": 250.0, "gbt": 350.0}
