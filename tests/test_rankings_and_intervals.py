"""Running totals, ranking quality and metric intervals on rows worked out by hand or by simulation."""

import random

import numpy as np

from txnguard.operators import intervals, ranking

SCORES = "model_version string, txn_id long, class double, prediction double, fraud_probability double"


def test_running_totals_across_ranges(spark, scratch, many_ranges):
    rng = random.Random(4)
    rows = [(g, i, rng.randrange(9)) for g in ("a", None, "b") for i in range(400)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, i int, n int").repartition(5)
    got = {(r.g, r.i): r.n_before for r in ranking.running_totals(df, "g", "i", ["n"], f"{scratch}/totals").collect()}
    assert got == {(g, i): sum(n for h, j, n in rows if h == g and j < i) for g, i, _ in rows}
    assert spark.read.parquet(f"{scratch}/totals").select("part").distinct().count() > 3


def test_ranking_by_hand(spark, scratch):
    rows = [("a", 1, 1.0, 1.0, 0.9), ("a", 2, 1.0, 1.0, 0.8), ("a", 3, 0.0, 1.0, 0.8), ("a", 4, 0.0, 0.0, 0.1), ("a", 4, 0.0, 0.0, 0.1),
            ("a", 5, None, 0.0, 0.1), ("a", 6, 1.0, 0.0, float("nan")), ("a", 7, 1.0, 0.0, None), ("a", 8, 0.0, 0.0, 1.5),
            ("b", 1, 0.0, 0.0, 0.2), ("c", 1, 1.0, 0.0, 0.2), ("d", 1, 1.0, 0.0, None)]
    got = {r[0]: tuple(r)[1:] for r in ranking.model_auc(spark.createDataFrame(rows, SCORES), f"{scratch}/auc").collect()}
    assert got.keys() == {"a", "b", "c"} and got["b"] == (1, 0, None, None) and got["c"] == (1, 1, None, 1.0)
    assert got["a"][:2] == (4, 2) and np.allclose(got["a"][2:], (0.875, 5 / 6))


def scored(spark, cells, version="a", start=0):
    kinds = [(1.0, 1.0), (0.0, 1.0), (1.0, 0.0), (0.0, 0.0)]
    rows = [(version, start + i, *kind) for i, kind in enumerate(k for k, n in zip(kinds, cells) for _ in range(n))]
    return spark.createDataFrame([(*r, 0.5) for r in rows], SCORES)


def test_intervals_hold_the_right_share_of_resamples(spark):
    cells = (40, 10, 20, 930)
    rows = scored(spark, cells)
    got = {r.metric: r for r in intervals.metric_intervals(rows).collect()}
    assert got == {r.metric: r for r in intervals.metric_intervals(rows.unionByName(rows).repartition(3)).collect()}
    # Other resamples, of the rows themselves.
    rng, kinds = np.random.default_rng(1), np.repeat(range(4), cells)
    draws = np.array([np.bincount(rng.choice(kinds, len(kinds)), minlength=4) for _ in range(4_000)])
    tp, fp, fn, tn = draws.T
    for name, values in (("Accuracy", (tp + tn) / 10), ("Actual Frauds in Test Set", tp + fn), ("Frauds Correctly Detected", tp),
                         ("Precision_Estimate", 100 * tp / (tp + fp)), ("Recall_Estimate", 100 * tp / (tp + fn))):
        r = got[name]
        assert r.low <= r.value <= r.high
        assert np.mean(values < r.low - 1e-9) < 0.04 and np.mean(values > r.high + 1e-9) < 0.04
        assert np.mean(values <= r.low + 1e-9) > 0.01 and np.mean(values >= r.high - 1e-9) > 0.01
    total = got["Total Transactions Processed"]
    assert total.low == total.high == total.value == 1000


def test_intervals_cover_a_known_rate():
    rng, covered = np.random.default_rng(2), 0
    for _ in range(300):
        cells = tuple(rng.multinomial(2_000, (0.04, 0.01, 0.01, 0.94)).tolist())
        low, high = np.quantile(intervals.resampled_metrics(cells, 2_000, 42)[:, 5], (0.025, 0.975))
        covered += low <= 80.0 <= high
    assert covered > 0.9 * 300


def test_intervals_without_scored_rows(spark):
    rows = spark.createDataFrame([("a", 1, None, 1.0, 0.5)], SCORES)
    got = {r.metric: (r.value, r.low, r.high) for r in intervals.metric_intervals(rows).collect()}
    assert len(got) == 6 and got["Accuracy"] == (None, None, None) and got["Recall_Estimate"] == (0.0, 0.0, 0.0)
