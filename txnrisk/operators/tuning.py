"""Grid search by k-fold cross-validated exact AUC, with folds by id hash.

Spark's ``CrossValidator`` returns only fold means.  This search keeps the
per-fold AUC of every grid point: all (grid point, fold) models are fitted
concurrently from a thread pool, and each task measures its held-out fold
with the distributed exact AUC right after fitting.  Folds hash the
transaction id, so every copy of an oversampled row stays in one fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.hashing import fold_of
from txnrisk.operators.models import GROUPED_FROM, equal_rows, estimator, fit_encoded, merged_rows, run_parallel, score
from txnrisk.operators.ordered import exact_auc_from_counts

GRID_TREES = (20, 50)
GRID_DEPTHS = (5, 10)


def with_folds(train: DataFrame, folds: int = 3) -> DataFrame:
    return train.withColumn("_fold", fold_of("transaction_id", folds))


def grid_points(folds: int = 3, trees: Sequence[int] = GRID_TREES, depths: Sequence[int] = GRID_DEPTHS):
    return list(product(trees, depths, range(folds)))


@dataclass
class FoldRows:
    """The training rows as each fold's forests read them, cached until ``release``."""

    fitted: dict[int, DataFrame]  # per fold, the rows of the others
    held_out: dict[int, DataFrame]  # per fold, its own rows, with their number as ``weight``
    cached: list[DataFrame]

    def release(self) -> None:
        for rows in self.cached:
            rows.unpersist()


def fold_rows(folded: DataFrame, max_bins: int, folds: int = 3, least: int = GROUPED_FROM) -> FoldRows:
    """Group the rows of each fold once, for the fits and the scores of all grid points.

    Equal rows get equal scores, so a fold's AUC follows from their numbers.
    """
    grouped = equal_rows(folded, max_bins, least, by=["_fold"])
    if grouped is None:
        held_out = folded.withColumn("weight", F.lit(1.0))
        return FoldRows({f: folded.where(F.col("_fold") != f) for f in range(folds)}, {f: held_out.where(F.col("_fold") == f) for f in range(folds)}, [])
    fitted = {f: merged_rows(grouped.where(F.col("_fold") != f)) for f in range(folds)}
    return FoldRows(fitted, {f: grouped.where(F.col("_fold") == f) for f in range(folds)}, [grouped, *fitted.values()])


def weighted_auc(scored: DataFrame) -> DataFrame:
    """Exact AUC of rows that stand for ``weight`` equal ones each."""
    number = F.col("weight").cast("long")
    counts = scored.groupBy("score").agg(
        F.sum(F.when(F.col("label") == 1, number).otherwise(0)).alias("_pos"), F.sum(F.when(F.col("label") == 0, number).otherwise(0)).alias("_neg")
    )
    return exact_auc_from_counts(counts, [])


def fold_fit_tasks(rows: FoldRows, grid, max_bins: int, seed: int = 42):
    """One callable per (num_trees, max_depth, fold): fit on the other folds, score this one.

    Each task returns (num_trees, max_depth, fold, auc, rows).  Scoring and
    the exact AUC run inside the task, so they overlap with other fits in
    the pool instead of waiting for the slowest fit.
    """

    def task(nt: int, md: int, f: int):
        def run():
            clf = estimator("random_forest", max_bins=max_bins, seed=seed, numTrees=nt, maxDepth=md)
            model = fit_encoded(clf, rows.fitted[f])
            r = weighted_auc(score(model, rows.held_out[f], keep=("label", "weight"))).collect()[0]
            return (nt, md, f, r["AUC"], int(r["positives"] + r["negatives"]))

        return run

    return [task(*g) for g in grid]


FOLD_SCHEMA = "num_trees int, max_depth int, fold int, auc double, rows bigint"


def fold_auc_table(spark, results) -> DataFrame:
    """The per-fold results of :func:`fold_fit_tasks` as a table (one row per fit)."""
    return spark.createDataFrame(list(results), FOLD_SCHEMA)


def fold_aucs(
    train: DataFrame,
    max_bins: int,
    folds: int = 3,
    trees: Sequence[int] = GRID_TREES,
    depths: Sequence[int] = GRID_DEPTHS,
    parallelism: int = 4,
    seed: int = 42,
) -> DataFrame:
    """One row per (num_trees, max_depth, fold): AUC of a forest fitted on the other folds."""
    folded = with_folds(train, folds)
    grid = grid_points(folds, trees, depths)
    rows = fold_rows(folded, max_bins, folds)
    results = run_parallel(fold_fit_tasks(rows, grid, max_bins, seed), parallelism, [nt * md for nt, md, _ in grid])
    rows.release()
    return fold_auc_table(train.sparkSession, results)


def grid_means(per_fold: DataFrame) -> DataFrame:
    """Mean fold AUC per grid point with the winner flagged (ties: fewer trees, lower depth)."""
    from pyspark.sql import Window

    g = per_fold.groupBy("num_trees", "max_depth").agg(F.avg("auc").alias("cv_mean_auc"))
    # Four grid rows: ranking them in one window partition is trivial.
    w = Window.partitionBy().orderBy(F.col("cv_mean_auc").desc_nulls_last(), "num_trees", "max_depth")
    return g.withColumn("is_best", F.row_number().over(w) == 1)
