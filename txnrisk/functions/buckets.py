"""Order-preserving bucket keys for distributed ordered computations.

A running sum over a whole group in one window puts the group into one
task.  Instead, operators cut the ordering key into buckets that preserve
order, total each bucket, run the (small) running sum over bucket totals,
and window only within a bucket.  ``float_bucket`` gives relative-width
buckets for any finite double (like a log-linear histogram), so values
bunched near zero -- typical for rare-event scores -- still spread over
many buckets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MANTISSA_BITS = 10
_EXP_OFFSET = 1100


def float_bucket(x: Column | str, mantissa_bits: int = MANTISSA_BITS) -> Column:
    """Non-decreasing bigint key of a double: equal keys hold a 2^-bits relative range."""
    v = F.col(x) if isinstance(x, str) else x
    a = F.abs(v)
    e0 = F.floor(F.log2(a))
    # log2 can be off by one next to powers of two; correct it exactly.
    m0 = a / F.pow(F.lit(2.0), e0)
    e = F.when(m0 >= 2.0, e0 + 1).when(m0 < 1.0, e0 - 1).otherwise(e0)
    m = a / F.pow(F.lit(2.0), e)
    scale = 1 << mantissa_bits
    frac = F.least(F.floor((m - 1.0) * scale), F.lit(scale - 1))
    mag = (e + _EXP_OFFSET) * scale + frac
    top = F.lit((2100 + _EXP_OFFSET) * scale)
    inf = F.lit(float("inf"))
    return (
        F.when(v == inf, top)
        .when(v == -inf, -top)
        .when(v > 0, mag)
        .when(v < 0, -mag)
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def hash_prefix_bucket(h: Column | str, bits: int = 16) -> Column:
    """Top ``bits`` of an unsigned 32-bit hash: order-preserving for that hash."""
    c = F.col(h) if isinstance(h, str) else h
    return F.shiftright(c, 32 - bits)
