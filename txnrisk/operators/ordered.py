"""Ordered computations without a single-task window.

Exact AUC, exact quantiles and global row numbers all need running sums
along a sort order.  A window over a whole group runs in one task, which
fails when one group holds a large share of the data.  These operators
bucket the order key with an order-preserving key, window only inside a
bucket, and combine with running sums over bucket totals -- a table whose
size is bounded by the number of buckets, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.buckets import float_bucket, hash_prefix_bucket


def exact_auc(
    scored: DataFrame,
    by: Sequence[str],
    score: str = "score",
    label: str = "is_fraud",
) -> DataFrame:
    """Exact ROC AUC per group: P(positive outscores negative), ties counting half.

    ``scored`` must hold only rows with a numeric score and a 0/1 label.
    Returns ``by + [AUC, positives, negatives]``; AUC is null with one class.

    Plan: (1) count positives/negatives per distinct score (partial
    aggregation map-side); (2) inside each (group, score bucket) add up
    negatives below each score; (3) reduce to one row per bucket; (4) a
    running sum over bucket totals gives negatives in lower buckets.
    The numerator is summed as an exact decimal.
    """
    by = list(by)
    per_score = scored.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) == 0).alias("_neg"),
    )
    return exact_auc_from_counts(per_score, by, score, "_pos", "_neg")


def exact_auc_from_counts(
    per_score: DataFrame, by: Sequence[str], score: str = "score", pos: str = "_pos", neg: str = "_neg",
    sums: Sequence[str] = (), largest: Sequence[str] = (),
) -> DataFrame:
    """Exact AUC from one row per (group, distinct score) with positive and negative counts.

    The columns ``sums`` are added up per group on the way, and of ``largest`` the
    greatest value is kept, so other measures need no second pass over the scores.
    """
    by = list(by)
    carried = [F.sum(c).alias(c) for c in sums] + [F.max(c).alias(c) for c in largest]
    per_score = per_score.select(*by, score, F.col(pos).alias("_pos"), F.col(neg).alias("_neg"), *sums, *largest)
    per_score = per_score.withColumn("_b", float_bucket(score))
    inner = Window.partitionBy(*by, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    per_score = per_score.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(inner), F.lit(0)))
    dec = "decimal(38,0)"
    per_bucket = per_score.groupBy(*by, "_b").agg(
        # twice the tie-aware numerator: 2 * pos * below + pos * ties
        F.sum(
            (F.col("_pos").cast(dec) * F.col("_neg_below").cast(dec) * 2)
            + F.col("_pos").cast(dec) * F.col("_neg").cast(dec)
        ).alias("_inner2"),
        F.sum("_pos").alias("_bpos"),
        F.sum("_neg").alias("_bneg"),
        *carried,
    )
    outer = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_lower", F.coalesce(F.sum("_bneg").over(outer), F.lit(0)))
    res = per_bucket.groupBy(*by).agg(
        F.sum(F.col("_inner2") + F.col("_bpos").cast(dec) * F.col("_lower").cast(dec) * 2).alias("_num2"),
        F.sum("_bpos").alias("positives"),
        F.sum("_bneg").alias("negatives"),
        *carried,
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_num2").cast("double")
        / (F.col("positives").cast("double") * F.col("negatives").cast("double") * 2.0),
    )
    return res.select(*by, auc.alias("AUC"), "positives", "negatives", *sums, *largest)


def cumulative_before(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    weights: Sequence[str],
) -> DataFrame:
    """Adds ``<w>_before``: the sum of ``w`` over rows of the group with a smaller key.

    ``df`` must hold one row per (group, key).  Runs window work per
    (group, key bucket) and joins bucket offsets back on (group, bucket).
    """
    by = list(by)
    b = df.withColumn("_b", float_bucket(key))
    inner = Window.partitionBy(*by, "_b").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    for w in weights:
        b = b.withColumn(f"_{w}_in", F.coalesce(F.sum(w).over(inner), F.lit(0)))
    totals = b.groupBy(*by, "_b").agg(*[F.sum(w).alias(f"_{w}_tot") for w in weights])
    outer = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    for w in weights:
        totals = totals.withColumn(f"_{w}_off", F.coalesce(F.sum(f"_{w}_tot").over(outer), F.lit(0)))
    totals = totals.select(*by, "_b", *[f"_{w}_off" for w in weights])
    joined = b.join(totals, on=[*by, "_b"], how="inner")
    for w in weights:
        joined = joined.withColumn(f"{w}_before", F.col(f"_{w}_off") + F.col(f"_{w}_in"))
    return joined.drop("_b", *[f"_{w}_in" for w in weights], *[f"_{w}_off" for w in weights])


def lower_quantile(df: DataFrame, by: Sequence[str], value: str, q: float, out: str) -> DataFrame:
    """Exact lower quantile per group: the smallest v with count(x <= v) >= q * n.

    Null values are ignored.  Returns ``by + [out]``.
    """
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    cum = cumulative_before(counts, by, value, ["_n"])
    totals = counts.groupBy(*by).agg(F.sum("_n").alias("_total"))
    hit = cum.join(totals, on=by, how="inner").where(
        (F.col("_n_before") + F.col("_n")).cast("double") >= F.col("_total").cast("double") * F.lit(q)
    )
    return hit.groupBy(*by).agg(F.min(value).alias(out))


def global_row_number(
    df: DataFrame,
    hash_col: str,
    tiebreak: str,
    out: str = "position",
    bits: int = 16,
) -> DataFrame:
    """Numbers rows 1..n by (hash_col, tiebreak) ascending without a single-task sort.

    ``hash_col`` is an unsigned 32-bit hash, so its top ``bits`` bits are
    order-preserving, uniform buckets.  Each bucket is ranked in its own
    window partition; bucket offsets come from a running sum over at most
    2^bits bucket totals, broadcast back (that table's size is bounded by
    ``bits``, not by the data).
    """
    b = df.withColumn("_b", hash_prefix_bucket(hash_col, bits))
    w = Window.partitionBy("_b").orderBy(hash_col, tiebreak)
    ranked = b.withColumn("_rn", F.row_number().over(w))
    totals = b.groupBy("_b").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = totals.withColumn(
        "_off",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_b", "_off")
    joined = ranked.join(F.broadcast(offsets), on="_b", how="inner")
    return joined.withColumn(out, (F.col("_off") + F.col("_rn")).cast("bigint")).drop("_b", "_rn", "_off")

