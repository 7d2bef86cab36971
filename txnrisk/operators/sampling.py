"""Splits, folds, shuffles and minority oversampling.

Every random choice is a salted hash of the transaction id
(``txnrisk.functions.hashing``), so results do not depend on partitioning
and all copies of one transaction share a side and a fold.

Oversampling (classic formula): with n0 negatives, n1 positives and a
target share r, the target number of positives is
D = trunc(r * (n0 + n1) / (1 - r)) in double arithmetic.  When D > n1,
each positive is copied D div n1 times and the D mod n1 positives with the
lowest (hash('extra42', id), id) get one more copy.  Copies are made with
``explode(sequence(1, n))`` -- one pass, no self-unions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.hashing import EXTRA_SALT, SHUFFLE_SALT, SPLIT_SALT, fold_of, hash32, is_train
from txnrisk.operators.ordered import global_row_number


@dataclass(frozen=True)
class OversamplePlan:
    n0: int
    n1: int
    ratio: float
    target: int
    copies: int
    remainder: int

    @property
    def positives_out(self) -> int:
        return max(self.target, self.n1)

    @property
    def fraud_share_out(self) -> float:
        total = self.n0 + self.positives_out
        return self.positives_out / total if total else float("nan")


def plan_oversampling(n0: int, n1: int, ratio: float = 0.3, basis: str = "all") -> OversamplePlan:
    """Target count, copies per positive and remainder.

    ``basis="all"`` is the classic formula (it sizes from all rows and
    overshoots the stated share); ``basis="majority"`` gives r * n0 / (1 - r).
    """
    if not (0.0 < ratio < 1.0):
        raise ValueError(f"target ratio must lie strictly between 0 and 1, got {ratio}")
    if n1 <= 0:
        raise ValueError("cannot oversample: there is no positive row")
    base = n0 + n1 if basis == "all" else n0
    target = int(ratio * base / (1 - ratio))
    copies = max(1, target // n1)
    remainder = target % n1 if target > n1 else 0
    return OversamplePlan(n0, n1, ratio, target, copies, remainder)


def class_sizes(rows: DataFrame, label: str = "is_fraud") -> tuple[int, int]:
    r = rows.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1")).collect()[0]
    return int(r["n0"]), int(r["n1"])


def oversample(rows: DataFrame, plan: OversamplePlan, key: str = "transaction_id", label: str = "is_fraud",
               bits: int = 16) -> DataFrame:
    """Negatives once (copy_no 1); positives ``copies`` times plus remainder extras.

    All other columns of ``rows`` are carried along.  The remainder
    positives are the lowest by (hash('extra42', id), id), ranked with a
    bucketed global row number, so no single task sorts all positives.
    """
    neg = rows.where(F.col(label) == 0).withColumn("copy_no", F.lit(1))
    pos = rows.where(F.col(label) == 1)
    if plan.remainder > 0:
        ranked = global_row_number(pos.withColumn("_h", hash32(EXTRA_SALT, key)), "_h", key, out="_rank", bits=bits)
        n_copies = F.lit(plan.copies) + (F.col("_rank") <= plan.remainder).cast("int")
        pos = ranked.withColumn("_n", n_copies).drop("_h", "_rank")
    else:
        pos = pos.withColumn("_n", F.lit(plan.copies))
    pos = pos.withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_n")
    return neg.unionByName(pos)


def with_split(rows: DataFrame, key: str = "transaction_id") -> DataFrame:
    return rows.withColumn("split", F.when(is_train(key), F.lit("train")).otherwise(F.lit("test")))


def train_rows(rows: DataFrame, key: str = "transaction_id") -> DataFrame:
    return rows.where(is_train(key))


def test_rows(rows: DataFrame, key: str = "transaction_id") -> DataFrame:
    return rows.where(~is_train(key))


def with_fold(rows: DataFrame, folds: int = 3, key: str = "transaction_id") -> DataFrame:
    return rows.withColumn("fold", fold_of(key, folds))


def copy_is_test(key: str = "transaction_id", copy: str = "copy_no"):
    """Split of an individual copy, hashing ``id:copy_no`` (copies may straddle the split)."""
    return (hash32(SPLIT_SALT, key, copy) % 100) >= 80


def shuffled(ids: DataFrame, key: str = "transaction_id", bits: int = 16) -> DataFrame:
    """Seeded, repeatable order: sort_key = hash('shuffle42', id), position 1..n."""
    keyed = ids.withColumn("sort_key", hash32(SHUFFLE_SALT, key))
    return global_row_number(keyed, "sort_key", key, out="position", bits=bits)
