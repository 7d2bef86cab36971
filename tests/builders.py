"""Small tables built by tests, written as Parquet with the production schemas."""

from __future__ import annotations

import datetime as dt
import os

from txnrisk.sources import schemas

BASE = dt.datetime(2024, 3, 1, 0, 0, 0)


def write(spark, folder: str, name: str, rows, schema) -> str:
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return path


def txn(tid, user=1, ts="2024-03-01 10:00:00", amount=10.0, cat="grocery", loc="calder bay", dev="web",
        desc=None, label=0, arrived=None):
    """One raw card_txns row; ``arrived`` is seconds after 2024-03-01 00:00."""
    arrived = BASE + dt.timedelta(seconds=arrived if arrived is not None else tid)
    return (tid, user, ts, amount, cat, loc, dev, desc, label, arrived)


def write_txns(spark, folder, rows) -> str:
    return write(spark, folder, "card_txns", rows, schemas.CARD_TXNS)


def score_row(run, tid, score, label, prediction=None, model="gbt", at=0):
    if prediction is None and score is not None and score == score:
        prediction = 1.0 if score > 0.5 else 0.0
    return (run, model, tid, score, prediction, label, BASE + dt.timedelta(seconds=at))


def write_scores(spark, folder, rows) -> str:
    return write(spark, folder, "txn_scores", rows, schemas.TXN_SCORES)
