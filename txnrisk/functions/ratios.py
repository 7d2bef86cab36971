"""Ratios of confusion counts, defined as 0.0 when a denominator is 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ratio_or_zero(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def precision(tp="TP", fp="FP") -> Column:
    return ratio_or_zero(_c(tp), _c(tp) + _c(fp))


def recall(tp="TP", fn="FN") -> Column:
    return ratio_or_zero(_c(tp), _c(tp) + _c(fn))


def f1(tp="TP", fp="FP", fn="FN") -> Column:
    return ratio_or_zero(2 * _c(tp), 2 * _c(tp) + _c(fp) + _c(fn))

