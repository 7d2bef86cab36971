"""Features known at decision time equal brute force, and later deliveries change only the label."""

import datetime as dt
import random

from builders import BASE, txn, write_txns
from txnrisk.plans.decisions import decision_time_features


def _feed(seed=8, n=700):
    """Made-up deliveries: card holder 1 has half of the payments; some arrive late, together, or again with other values."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        arrived, paid = rng.randrange(0, 400_000, 50), rng.randrange(400_000)
        for again in range(rng.choice([1, 1, 1, 2, 3])):
            user = rng.choice([1, 1, 1, 2, 3, None]) if again or not i % 9 else rng.choice([1, 2])
            time = "no time" if rng.random() < 0.05 else str(BASE + dt.timedelta(seconds=paid))
            rows.append(txn(i, user, time, rng.choice([None, 2.5, -1.0, 40.25]), label=rng.choice([0, 0, 1, 2, None]), arrived=arrived))
            arrived += rng.choice([50, 5000, 90_000])
            paid -= rng.choice([0, 0, 86_400])
    return rows


def _values(spark, folder):
    return {r["transaction_id"]: tuple(r) for r in decision_time_features(spark, folder).collect()}


def _time(row):
    return None if row[2] == "no time" else dt.datetime.fromisoformat(row[2])


def test_equals_brute_force(spark, table_dir):
    rows = _feed()
    write_txns(spark, table_dir, rows + rows[:40])
    versions = {}
    for r in sorted(rows, key=lambda r: r[-1]):
        versions.setdefault(r[0], []).append(r)
    expected = {}
    for i, (first, *_) in versions.items():
        if first[1] is None or _time(first) is None:
            continue
        latest = [[v for v in mine if v[-1] < first[-1]][-1:] for j, mine in versions.items() if j != i]
        known = [v[0] for v in latest if v and v[0][1] == first[1] and _time(v[0])]
        day = [v for v in known if _time(first) - dt.timedelta(days=1) <= _time(v) <= _time(first)]
        frauds = sum(v[8] == 1 for v in known)
        expected[i] = (i, first[1], _time(first), first[-1], first[3], len(known), frauds, len(day), sum(v[3] or 0 for v in day), versions[i][-1][8])
    assert _values(spark, table_dir) == expected


def test_later_deliveries_change_only_the_label(spark, tmp_path):
    rows = [txn(i, ts=str(BASE + dt.timedelta(seconds=i)), arrived=i) for i in range(20)]
    (tmp_path / "a").mkdir(), (tmp_path / "b").mkdir()
    write_txns(spark, str(tmp_path / "a"), rows)
    write_txns(spark, str(tmp_path / "b"), rows + [txn(i, user=2, label=1, amount=99.0, arrived=20) for i in range(20)])
    before, after = _values(spark, str(tmp_path / "a")), _values(spark, str(tmp_path / "b"))
    assert [r[5] for r in before.values()] and before[19][5:9] == (19, 0, 19, 190.0)
    assert {i: r[:9] for i, r in before.items()} == {i: r[:9] for i, r in after.items()}
    assert {r[9] for r in after.values()} == {1}


def test_an_empty_feed_has_no_rows(spark, table_dir):
    write_txns(spark, table_dir, [])
    assert _values(spark, table_dir) == {}
