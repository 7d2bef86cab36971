"""Streaming jobs converge to the batch results whatever the delivery order, across restarts."""

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import BASE, score_row, write_scores
from txnrisk.plans import  scoring
from txnrisk.streaming import alerts, ingest

ARROW_SCHEMA = pa.schema(
    [
        ("transaction_id", pa.int64()),
        ("user_id", pa.int64()),
        ("timestamp", pa.string()),
        ("amount", pa.float64()),
        ("merchant_category", pa.string()),
        ("location", pa.string()),
        ("device_type", pa.string()),
        ("descriptor", pa.string()),
        ("is_fraud", pa.int32()),
        ("ingested_at", pa.timestamp("us")),
    ]
)


def d(tid, arrived, ts="2024-03-05 10:15:00", amount=20.0, label=0, user=7, cat="Grocery "):
    return (tid, user, ts, amount, cat, "Sørvik", "WEB", None, label, BASE + dt.timedelta(seconds=arrived))


# Made-up deliveries; files are listed in the order the stream sees them.
FILES = [
    [d(1, 200, label=1), d(3, 50), d(2, 300, ts="N/A")],  # correction and invalid version come first
    [d(1, 100, label=0), d(3, 50), d(4, 60, ts="2024-03-05 10:59:59", amount=None)],
    [d(2, 100), d(5, 400, ts="2024-02-01 08:00:00", label=None), d(6, 70, user=None)],
    [d(7, 80, ts=" 2024-03-05 11:00:00 ", amount=5.5, label=2), d(8, 90, ts="2024-03-06 00:00:00", amount=1.25)],
]


def write_feed(folder, files):
    feed = os.path.join(folder, "card_txns.parquet")
    os.makedirs(feed, exist_ok=True)
    for i, rows in enumerate(files):
        cols = list(zip(*rows))
        table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(ARROW_SCHEMA, cols)}, schema=ARROW_SCHEMA)
        path = os.path.join(feed, f"part-{i:03d}.parquet")
        pq.write_table(table, path)
        stamp = time.time() - 1000 + i * 10
        os.utime(path, (stamp, stamp))
    return folder


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_keeps_every_clean_version_once(spark, tmp_path):
    folder = write_feed(str(tmp_path / "feed"), FILES)
    got = ingest.stream_ingest_transactions(spark, folder, max_files=2)
    keys = [(r["transaction_id"], r["ingested_at"]) for r in got.collect()]
    assert len(keys) == len(set(keys))
    assert sorted(k[0] for k in keys) == [1, 1, 2, 3, 5, 6, 7, 8]
    bad = ingest.stream_quarantine(spark, folder).collect()
    assert sorted((r["transaction_id"], r["reason"]) for r in bad) == [(2, "bad_time"), (4, "missing_amount")]
    assert ingest.stream_ingest_transactions(spark, folder).count() == len(keys)


def test_alerts_once_per_score(spark, tmp_path):
    rows = [score_row("r", i, s, 0, at=i) for i, s in enumerate([0.1, 0.3, 0.31, float("nan"), None, 0.9])]
    rows.append(score_row("r", 5, 0.9, 0, at=5))  # repeated row
    folder = str(tmp_path)
    write_scores(spark, folder, rows)
    got = alerts.stream_alerts(spark, folder)
    assert sorted(r["transaction_id"] for r in got.collect()) == [1, 2, 5]
    assert alerts.stream_alerts(spark, folder).count() == 3
    flagged = scoring.alert_flags(spark, folder).where("alert = 1.0").count()
    assert flagged == 3


@pytest.mark.parametrize("mf", [1])
def test_score_stream_matches_batch_for_current_versions(spark, sf0001, mf):
    from txnrisk.plans.modeling import batch_score_transactions
    from txnrisk.plans.common import current_txns

    streamed = ingest.stream_score_transactions(spark, sf0001, max_files=mf)
    batch = batch_score_transactions(spark, sf0001).withColumnRenamed("score", "b")
    cur = current_txns(spark, sf0001, []).select("transaction_id", "ingested_at")
    j = streamed.join(cur, ["transaction_id", "ingested_at"]).join(batch, "transaction_id")
    assert j.count() == batch.count()
    assert j.where(F.abs(F.col("score") - F.col("b")) > 1e-12).count() == 0


LATE = [
    [d(1, 0), d(2, 10 * 86400)],
    [d(3, 20 * 86400, label=1), d(2, 10 * 86400)],
    [d(4, -10 * 86400), d(1, 0), d(5, 5 * 86400, amount=None)],
]


def test_late_scores_still_alert(spark, tmp_path):
    folder = str(tmp_path)
    write_scores(spark, folder, [score_row("r", 1, 0.9, 0, at=0), score_row("r", 2, 0.9, 0, at=30 * 86400), score_row("r", 3, 0.9, 0, at=5)])
    assert sorted(r["transaction_id"] for r in alerts.stream_alerts(spark, folder, max_files=1).collect()) == [1, 2, 3]
