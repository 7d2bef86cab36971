"""Current versions of a re-delivered feed.

The feed can deliver a transaction many times: exact repeats, and corrected
re-sends with a later ``ingested_at``.  The current version of a key is its
row with the latest ``ingested_at``; rows equal in key and ``ingested_at``
are identical, so any of them is the current version.

Plan: one hash shuffle on the key.  ``row_number() ... = 1`` lets Spark
insert a map-side group limit before the exchange, so repeats are dropped
before they cross the network, and the projection the caller passes in is
pushed into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "transaction_id"
ARRIVAL = "ingested_at"


def current_versions(
    raw: DataFrame,
    columns: Sequence[str] | None = None,
    key: str = KEY,
    arrival: str = ARRIVAL,
) -> DataFrame:
    """One row per key: the row with the latest arrival time."""
    if columns is not None:
        keep = list(dict.fromkeys([key, arrival, *columns]))
        raw = raw.select(*keep)
    w = Window.partitionBy(key).orderBy(F.col(arrival).desc())
    return raw.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def current_with_delivery_counts(raw: DataFrame, key: str = KEY, arrival: str = ARRIVAL) -> DataFrame:
    """Current version of every key plus how often and in how many versions it arrived.

    A single aggregation: the latest row is carried as a struct via max_by,
    next to the delivery count and the number of distinct arrival times.
    """
    others = [c for c in raw.columns if c != key]
    agg = raw.groupBy(key).agg(
        F.max_by(F.struct(*others), F.col(arrival)).alias("_cur"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.col(arrival)).alias("versions"),
    )
    return agg.select(key, *[F.col(f"_cur.{c}").alias(c) for c in others], "deliveries", "versions")
