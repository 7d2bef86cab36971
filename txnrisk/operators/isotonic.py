"""Isotonic regression of a 0/1 label on a score, without sorting a group in one task.

The best non-decreasing fit pools neighbouring scores until no pool has a lower share
of positives than the one before.  Pools made within a range of scores stay
together in the fit of the whole group, so ranges are pooled side by side first, and
then only their pools are pooled.  The final pools are the edges of a convex chain through whole
numbers, so n rows have at most about n^(2/3) of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.buckets import float_bucket
from txnrisk.sources import sinks

#: Ranges of scores per power of two, as bits.
RANGE_BITS = 4


def pools(rows: list[int], positives: list[int]) -> list[int]:
    """Pool number of each entry, for entries in the order of their scores."""
    stack: list[list[int]] = []  # rows, positives, entries
    for n, k in zip(rows, positives):
        pool = [n, k, 1]
        while stack and stack[-1][1] * pool[0] >= pool[1] * stack[-1][0]:
            pool = [a + b for a, b in zip(stack.pop(), pool)]
        stack.append(pool)
    return [i for i, (_, _, entries) in enumerate(stack) for _ in range(entries)]


def isotonic_fit(scored: DataFrame, by: Sequence[str], score: str = "score", label: str = "is_fraud") -> DataFrame:
    """One row per group and different score: ``by``, score, rows, positives and probability.

    ``scored`` holds numeric scores and labels 0 or 1.
    """
    by, spark = list(by), scored.sparkSession
    types = dict(scored.dtypes)
    group = ", ".join(f"{c} {types[c]}" for c in by)

    def pooled(order: str, out: str):
        def run(part: pa.Table) -> pa.Table:
            part = part.sort_by(order)
            found = pools(part["rows"].to_pylist(), part["positives"].to_pylist())
            return part.append_column(out, pa.array(found, pa.int64()))

        return run

    counts = scored.groupBy(*by, score).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("positives"))
    # -0.0 and 0.0 are one score and one range.
    ranged = counts.withColumn("_range", float_bucket(score, RANGE_BITS))
    inner = ranged.groupBy(*by, "_range").applyInArrow(
        pooled(score, "_pool"), f"{group}, {score} double, rows long, positives long, _range long, _pool long"
    )
    inner = spark.read.parquet(sinks.write_parquet_version(inner, spark, "calibration", "pools"))
    sums = [F.sum("rows").alias("rows"), F.sum("positives").alias("positives")]
    edges = inner.groupBy(*by, "_range", "_pool").agg(F.min(score).alias("_low"), *sums)
    outer = edges.groupBy(*by).applyInArrow(
        pooled("_low", "_final"), f"{group}, _range long, _pool long, _low double, rows long, positives long, _final long"
    )
    outer = spark.read.parquet(sinks.write_parquet_version(outer.drop("_low"), spark, "calibration", "final_pools"))
    final = outer.groupBy(*by, "_final").agg((F.sum("positives") / F.sum("rows")).alias("probability"))
    fitted = outer.select(*by, "_range", "_pool", "_final").join(final, [*by, "_final"])
    return inner.join(fitted, [*by, "_range", "_pool"]).select(*by, score, "rows", "positives", "probability")
