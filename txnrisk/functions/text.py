"""Normalisation of free-text category fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CATEGORY_COLUMNS = ("merchant_category", "location", "device_type")

#: Every character that Unicode calls white space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_category(c: Column | str) -> Column:
    """Trim surrounding white space and lower-case (Unicode-aware); empty becomes null."""
    col = F.col(c) if isinstance(c, str) else c
    cleaned = F.lower(F.btrim(col, F.lit(WHITE_SPACE)))
    return F.when(cleaned != F.lit(""), cleaned)
