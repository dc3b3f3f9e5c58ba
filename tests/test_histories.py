"""Card velocity, correction histories, prediction lineage and drift, on rows worked out by hand."""

import datetime as dt
import random

from txnguard.operators import drift, history, velocity

T0 = dt.datetime(2024, 3, 4)
DAY = dt.timedelta(days=1)
CURRENT = "txn_id long, card_id long, time_seconds long, amount double"
RAW = "txn_id long, v1 double, v9 string, amount double, class long, ingested_at timestamp"


def velocities(spark, rows):
    return {r.txn_id: tuple(r)[3:] for r in velocity.card_velocity(spark.createDataFrame(rows, CURRENT)).collect()}


def test_velocity_by_hand(spark):
    got = velocities(spark, [(1, 7, 0, 5.0), (2, 7, 3600, 7.0), (3, 7, 3601, 9.0), (4, 7, 3601, None), (5, 7, None, 1.0),
                             (6, 8, 3601, -2.5), (7, 8, 90_001, float("nan")), (8, 8, 90_002, 1.0)])
    assert got == {1: (0, 0.0, 0, 0.0), 2: (1, 5.0, 1, 5.0), 3: (1, 7.0, 2, 12.0), 4: (1, 7.0, 2, 12.0), 5: (None,) * 4,
                   6: (0, 0.0, 0, 0.0), 7: (0, 0.0, 1, -2.5), 8: (1, 0.0, 1, 0.0)}


def test_velocity_of_vast_amounts(spark):
    inf = float("inf")
    got = velocities(spark, [(i, 1, 1_000 * i, a) for i, a in enumerate((2e18, -5e17, inf, 3.0, -inf, 1.0))] + [(9, 1, 90_000, 1.0)])
    assert [got[i][1] for i in range(5)] == [0.0, 2e18, 1.5e18, inf, inf] and got[5][1] != got[5][1]
    assert [got[i][3] == inf for i in range(4)] == [False, False, False, True] and got[5][3] != got[5][3] and got[9][3] == -inf


def test_velocity_of_a_busy_card_by_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, int(rng.random() < 0.3), rng.randrange(-50_000, 250_000), rng.randrange(-500, 9_999) / 100) for i in range(900)]
    got = velocities(spark, rows)
    for key, card, t, _ in rows:
        for place, period in ((0, 3_600), (2, 86_400)):
            before = [a for _, c, s, a in rows if c == card and t - period <= s < t]
            assert got[key][place] == len(before)
            assert abs(got[key][place + 1] - sum(before)) < 1e-9


def test_history_by_hand(spark, scratch):
    nan = float("nan")
    rows = [(1, nan, "a", 5.0, 0, T0), (1, nan, "a", 5.0, 0, T0), (1, nan, "a", 6.0, 1, T0 + DAY),
            (1, nan, "a", 6.0, 1, T0 + 2 * DAY), (1, None, "A", 6.0, None, T0 + 3 * DAY), (2, 1.0, None, None, 0, T0)]
    got = sorted(map(tuple, history.transaction_history(spark.createDataFrame(rows, RAW), scratch).collect()), key=lambda r: r[:2])
    assert got == [
        (1, 1, T0, T0 + DAY, [], 5.0, 0),
        (1, 2, T0 + DAY, T0 + 2 * DAY, ["amount", "class"], 6.0, 1),
        (1, 3, T0 + 2 * DAY, T0 + 3 * DAY, [], 6.0, 1),
        (1, 4, T0 + 3 * DAY, None, ["v1", "v9", "class"], 6.0, None),
        (2, 1, T0, None, [], None, 0)]


def test_lineage_by_hand(spark, scratch):
    raw = spark.createDataFrame([(1, 0.0, "", 1.0, 0, T0), (1, 0.0, "", 1.0, 0, T0), (1, 0.0, "", 1.0, 1, T0 + DAY)], RAW)
    scores = spark.createDataFrame(
        [("r", "m", 1, T0 + hours * DAY / 24, 0.0, 0.0) for hours in (-1, 0, 23, 23, 24)] + [("r", "m", 9, T0, None, 1.0)],
        "run_id string, model_version string, txn_id long, scored_at timestamp, class double, prediction double")
    got = {(r.txn_id, r.scored_at): tuple(r)[6:] for r in history.prediction_lineage(scores, raw, f"{scratch}/a").collect()}
    assert got == {(1, T0 - DAY / 24): (None, None, 2), (1, T0): (T0, 0, 1), (1, T0 + DAY * 23 / 24): (T0, 0, 1),
                   (1, T0 + DAY): (T0 + DAY, 1, 0), (9, T0): (None, None, 0)}
    assert history.prediction_lineage(scores, raw, f"{scratch}/b").count() == 5


def busy_versions():
    """Transaction 1 holds most versions; None has no id."""
    rng = random.Random(5)
    return [(key, None, "a", float(rng.randrange(3)), rng.randrange(2), T0 + dt.timedelta(hours=2 * i))
            for key, n in ((1, 600), (2, 3), (None, 150), (7, 90)) for i in range(n)]


def test_history_of_a_busy_transaction_by_brute_force(spark, scratch, many_ranges):
    rows = busy_versions()
    got = {(r.txn_id, r.version): tuple(r)[2:] for r in history.transaction_history(
        spark.createDataFrame(rows + rows[:99], RAW).repartition(5), scratch).collect()}
    assert spark.read.parquet(f"{scratch}/rows").where("txn_id = 1").select("part").distinct().count() > 2
    want, before = {}, {}
    for key, _, _, amount, label, at in rows:
        number, last = before.get(key, (0, None))
        if last:
            want[key, number] = (want[key, number][0], at, *want[key, number][2:])
        changed = [name for name, a, b in zip(("amount", "class"), last or (amount, label), (amount, label)) if a != b]
        want[key, number + 1] = (at, None, changed, amount, label)
        before[key] = number + 1, (amount, label)
    assert got == want


def test_lineage_of_a_busy_transaction_by_brute_force(spark, scratch, many_ranges):
    rows, rng = busy_versions(), random.Random(6)
    scores = {(f"r{i % 7}", "m", rng.choice((1, 1, 1, 7, 9)), T0 + dt.timedelta(hours=rng.randrange(-9, 1300)), 0.0, 0.0)
              for i in range(700)}
    raw = spark.createDataFrame(rows, RAW)
    frame = spark.createDataFrame(list(scores), "run_id string, model_version string, txn_id long, scored_at timestamp, "
                                                "class double, prediction double")
    got = {tuple(r)[:6]: tuple(r)[6:] for r in history.prediction_lineage(frame, raw, scratch).collect()}
    assert spark.read.parquet(f"{scratch}/rows").where("txn_id = 1").select("part").distinct().count() > 2
    assert got.keys() == scores
    for score, found in got.items():
        known = [(r[5], r[4]) for r in rows if r[0] == score[2] and r[5] <= score[3]]
        later = sum(r[0] == score[2] and r[5] > score[3] for r in rows)
        assert found == (*(max(known) if known else (None, None)), later)


def test_drift_by_hand(spark):
    rows = [(t, float(t), 1.0, float(x)) for t, x in enumerate((1, 2, 3, 4, 3, 4, 5, 6))]
    valid = spark.createDataFrame(rows, "time_seconds long, moved double, same double, half double")
    features = ["moved", "same", "half"]
    got = [tuple(r) for r in drift.feature_drift(valid, (0, 4), (4, 8), features).orderBy("position").collect()]
    assert [r[:4] for r in got] == [(i + 1, f, 4, 4) for i, f in enumerate(features)]
    assert all(abs(r[4] - want) <= 0.005 for r, want in zip(got, (1.0, 0.0, 0.5)))
    empty = drift.feature_drift(valid, (0, 8), (8, 9), features).collect()
    assert len(empty) == 3 and all((r.n_train, r.n_later, r.drift) == (8, 0, None) for r in empty)
