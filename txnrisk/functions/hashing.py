"""Portable salted hash used for every row-level random choice.

``hash32(salt, x)`` is the first 32 bits of ``md5('<salt>:<x>')`` read as an
unsigned integer.  It depends only on the key, never on partitioning or
task order, so splits, folds, remainders and shuffles are repeatable on any
cluster size and agree with any engine that has md5.  Different salts keep
the choices independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salts of the repeatable random choices.
SPLIT_SALT = "split42"
FOLD_SALT = "fold42"
EXTRA_SALT = "extra42"
SHUFFLE_SALT = "shuffle42"


def hash32(salt: str, *keys: Column | str) -> Column:
    """Unsigned 32-bit hash of ``salt:key1:key2...`` as a bigint."""
    parts: list[Column] = [F.lit(salt)]
    for k in keys:
        parts.append(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"))
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def is_train(id_col: Column | str, salt: str = SPLIT_SALT, train_percent: int = 80) -> Column:
    """True for the training side of the 80/20 split by key hash."""
    return (hash32(salt, id_col) % 100) < train_percent


def fold_of(id_col: Column | str, folds: int = 3, salt: str = FOLD_SALT) -> Column:
    return (hash32(salt, id_col) % folds).cast("int")
