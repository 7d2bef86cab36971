"""Evaluation of logged fraud scores.

All operators work on a *score table* with columns ``run_id``,
``transaction_id``, ``score``, ``prediction`` and ``is_fraud`` and return
one row per group (by default per scoring run), so a single plan serves any
number of models, runs or segments.  Every count comes from one grouped
aggregation with partial (map-side) aggregation; nothing re-scans the
input per threshold or per cell of a confusion matrix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.ratios import f1, precision, recall
from txnrisk.operators.ordered import exact_auc_from_counts

DEFAULT_THRESHOLDS = (0.05, 0.10, 0.20, 0.30, 0.40, 0.50)
SCORE_KEY = ("run_id", "transaction_id")


def numeric(c: str = "score") -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def labelled(c: str = "is_fraud") -> Column:
    return F.col(c).isin(0, 1)


def distinct_scores(scores: DataFrame, key: Sequence[str] = SCORE_KEY) -> DataFrame:
    """One row per (run, transaction); repeated rows are identical copies."""
    return scores.dropDuplicates(list(key))


def valid_scores(scores: DataFrame, require_label: bool = True, key: Sequence[str] = SCORE_KEY) -> DataFrame:
    """Distinct score rows with a numeric score (and a 0/1 label when required).

    The filter runs before the de-duplication (copies are identical, so the
    result is the same) to cut the rows that cross the shuffle.
    """
    cond = numeric("score")
    if require_label:
        cond = cond & labelled("is_fraud")
    return distinct_scores(scores.where(cond), key)


def confusion_counts(valid: DataFrame, by: Sequence[str], flagged: Column) -> DataFrame:
    """TP, TN, FP, FN per group in one aggregation."""
    y = F.col("is_fraud")
    return valid.groupBy(*by).agg(
        F.count_if(flagged & (y == 1)).alias("TP"),
        F.count_if(~flagged & (y == 0)).alias("TN"),
        F.count_if(flagged & (y == 0)).alias("FP"),
        F.count_if(~flagged & (y == 1)).alias("FN"),
    )


def predicted_flag() -> Column:
    return F.col("prediction") == 1.0


def threshold_flag(t: float, score: str = "score") -> Column:
    return F.col(score) >= F.lit(float(t))


def run_confusion(valid: DataFrame, by: Sequence[str] = ("run_id",), *more: Column) -> DataFrame:
    """Confusion counts of the logged hard predictions, with the run's model type and any more aggregates."""
    y = F.col("is_fraud")
    flagged = predicted_flag()
    return valid.groupBy(*by).agg(
        F.max("model_type").alias("model_type"),
        F.count_if(flagged & (y == 1)).alias("TP"),
        F.count_if(~flagged & (y == 0)).alias("TN"),
        F.count_if(flagged & (y == 0)).alias("FP"),
        F.count_if(~flagged & (y == 1)).alias("FN"),
        *more,
    )


def normalize_thresholds(thresholds: Sequence[float] | None) -> list[float]:
    """Distinct thresholds in ascending order; NaN is not a threshold."""
    if thresholds is None:
        thresholds = DEFAULT_THRESHOLDS
    return sorted({float(t) for t in thresholds if t == t})


def threshold_sweep(
    valid: DataFrame,
    by: Sequence[str] = ("run_id",),
    thresholds: Sequence[float] | None = None,
    score: str = "score",
    label: str = "is_fraud",
) -> DataFrame:
    """TP/TN/FP/FN and ratios per group and threshold, from one scan.

    One grouped aggregation computes, for every threshold, the positives and
    negatives at or above it (2k+2 counters, combined map-side); an array of
    k structs is then exploded, so thresholds that flag nothing still get a
    row.  Cost is one pass and one tiny shuffle regardless of k.
    """
    ts = normalize_thresholds(thresholds)
    y = F.col(label)
    aggs = [F.count_if(y == 1).alias("_P"), F.count_if(y == 0).alias("_N")]
    for i, t in enumerate(ts):
        hit = F.col(score) >= F.lit(t)
        aggs.append(F.count_if(hit & (y == 1)).alias(f"_tp{i}"))
        aggs.append(F.count_if(hit & (y == 0)).alias(f"_fp{i}"))
    g = valid.groupBy(*by).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(t).alias("threshold"),
                F.col(f"_tp{i}").alias("TP"),
                F.col(f"_fp{i}").alias("FP"),
            )
            for i, t in enumerate(ts)
        ]
    )
    exploded = g.select(*by, "_P", "_N", F.explode(rows).alias("_r"))
    out = exploded.select(
        *by,
        F.col("_r.threshold").alias("threshold"),
        F.col("_r.TP").alias("TP"),
        (F.col("_N") - F.col("_r.FP")).alias("TN"),
        F.col("_r.FP").alias("FP"),
        (F.col("_P") - F.col("_r.TP")).alias("FN"),
    )
    return with_ratios(out)


def with_ratios(df: DataFrame, include_f1: bool = True) -> DataFrame:
    out = df.withColumn("Precision", precision()).withColumn("Recall", recall())
    if include_f1:
        out = out.withColumn("F1", f1())
    return out


def model_metrics(valid: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Eight metrics per run: exact AUC plus counts and ratios of the hard predictions.

    The counts are carried through the aggregations of the AUC: one pass.
    """
    y = F.col("is_fraud")
    per_score = run_confusion(valid, [*by, "score"], F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
    counts = ["TP", "TN", "FP", "FN"]
    measured = exact_auc_from_counts(per_score, by, sums=counts, largest=["model_type"])
    return with_ratios(measured.select(*by, "model_type", *counts, "AUC"))


def check_threshold_listed(thresholds: Sequence[float], t: float, tol: float = 1e-9) -> float:
    """The listed threshold within ``tol`` of ``t``; ValueError when none is."""
    for x in normalize_thresholds(thresholds):
        if abs(x - t) < tol:
            return x
    raise ValueError(f"threshold {t} is not one of the sweep thresholds {normalize_thresholds(thresholds)}")


def confusion_matrix(valid: DataFrame, by: Sequence[str], flagged: Column) -> DataFrame:
    """Two rows per group (actual 0 and 1), columns pred_0 and pred_1; empty cells are 0."""
    c = confusion_counts(valid, by, flagged)
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.col("TN").alias("pred_0"), F.col("FP").alias("pred_1")),
        F.struct(F.lit(1).alias("actual"), F.col("FN").alias("pred_0"), F.col("TP").alias("pred_1")),
    )
    return c.select(*by, F.explode(cells).alias("_c")).select(*by, "_c.actual", "_c.pred_0", "_c.pred_1")


def best_by(df: DataFrame, by: Sequence[str], metric: str, higher: bool, tie: str, tie_ascending: bool = True):
    """Per group, the row with the best metric, ties to the smallest ``tie``."""
    from pyspark.sql import Window

    m = F.col(metric)
    order = [m.desc_nulls_last() if higher else m.asc_nulls_last()]
    order.append(F.col(tie).asc() if tie_ascending else F.col(tie).desc())
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").drop("_rk")


def binned_auc(
    scored: DataFrame,
    by: Sequence[str],
    bins: int = 1 << 16,
    score: str = "score",
    label: str = "is_fraud",
) -> DataFrame:
    """AUC from a fixed-width score histogram over [0, 1] (scores clamped).

    One aggregation to (group, bin) counts -- at most ``bins`` rows per group
    -- then a running sum over bins.  Pairs inside one bin count as ties, so
    the error is at most sum_b(pos_b * neg_b) / (2 P N); ``auc_error_bound``
    reports it.
    """
    from pyspark.sql import Window

    by = list(by)
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    hist = scored.groupBy(*by, b.alias("_bin")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    w = Window.partitionBy(*by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    dec = "decimal(38,0)"
    res = hist.groupBy(*by).agg(
        F.sum(F.col("_pos").cast(dec) * (F.col("_below").cast(dec) * 2 + F.col("_neg").cast(dec))).alias("_num2"),
        F.sum(F.col("_pos").cast(dec) * F.col("_neg").cast(dec)).alias("_ties"),
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
    )
    ok = (F.col("positives") > 0) & (F.col("negatives") > 0)
    pn = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return res.select(
        *by,
        F.when(ok, F.col("_num2").cast("double") / (pn * 2.0)).alias("AUC"),
        "positives",
        "negatives",
        F.when(ok, F.col("_ties").cast("double") / (pn * 2.0)).alias("auc_error_bound"),
    )
