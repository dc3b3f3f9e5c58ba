"""Explanations, anomalies, network risk and card reach against brute-force versions."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from txnguard.operators import network, reach, trees
from txnguard.plans import model

DAY = dt.date(2024, 3, 4)


def test_contributions_add_up_to_the_probability(spark, sf01):
    rows = model.explain_flagged(spark, sf01).collect()
    by_txn = defaultdict(list)
    for r in rows:
        by_txn[r.txn_id].append(r)
    flagged = {r.txn_id: r.fraud_probability for r in model.forest_score(spark, sf01).where("prediction = 1.0").collect()}
    assert by_txn.keys() == flagged.keys() and len({r.base for r in rows}) == 1
    for txn_id, parts in by_txn.items():
        assert sorted(r.position for r in parts) == list(range(1, 33))
        assert abs(parts[0].base + sum(r.contribution for r in parts) - flagged[txn_id]) < 1e-6
        assert next(r.contribution for r in parts if r.feature == "is_weekend_approx") == 0.0


def test_frauds_are_unusual(spark, sf01):
    scores = model.unlabelled_anomaly_scores(spark, sf01)
    labels = model._clean(spark, sf01).select("txn_id", "class")
    rows = scores.join(labels, "txn_id").collect()
    fraud, normal = (np.array([r.anomaly_score for r in rows if r["class"] == kind]) for kind in (1, 0))
    assert len(fraud) >= 50 and (fraud[:, None] > normal).mean() > 0.85
    assert all(0 <= r.anomaly_score <= 1 for r in rows)


def test_anomaly_scores_of_odd_rows(spark, scratch):
    inf, rng = float("inf"), random.Random(5)
    rows = [([rng.gauss(0, 1), 1.0],) for _ in range(500)] + [([inf, 1.0],), ([9.0, 1.0],), ([9.0, 1.0],)]
    for i, table in enumerate((rows, rows[:1], rows[:1] * 50, [])):
        df = spark.createDataFrame(table, "features array<double>")
        path = trees.fit_isolation(df, f"{scratch}/trees-{i}")
        got = [r[0] for r in df.select(trees.anomaly_score(spark, path, F.col("features"))).collect()]
        assert len(got) == len(table) and all(0 <= score <= 1 for score in got)
        if i == 0:
            assert got[-1] == got[-2] > np.quantile(got, 0.9)


def test_network_risk_solves_its_equations(spark, scratch):
    schema = "card_id long, merchant_id long, class long"
    rng = random.Random(6)
    rows = [(rng.randrange(30), rng.choice([0, 0, 0, *range(12)]), int(rng.random() < 0.2)) for _ in range(200)] + [(99, 99, 1)]
    got = {(r.node, r.id): r for r in network.card_merchant_risk(spark.createDataFrame(rows, schema), f"{scratch}/a").collect()}
    nodes = sorted({("card", c) for c, _, _ in rows} | {("merchant", m) for _, m, _ in rows})
    place = {node: i for i, node in enumerate(nodes)}
    matrix, share, n = np.eye(len(nodes)), np.zeros(len(nodes)), np.zeros(len(nodes))
    for c, m, y in rows:
        for node in (place["card", c], place["merchant", m]):
            n[node] += 1
            share[node] += y
    for c, m, _ in rows:
        a, b = place["card", c], place["merchant", m]
        matrix[a, b] -= 0.5 / n[a]
        matrix[b, a] -= 0.5 / n[b]
    want = np.linalg.solve(matrix, 0.5 * share / n)
    assert got.keys() == place.keys()
    assert all(abs(got[node].risk - want[i]) <= 1e-7 and got[node].n == n[i] for node, i in place.items())
    small = network.card_merchant_risk(spark.createDataFrame([(1, 1, 1), (1, 2, 0)], schema), f"{scratch}/b").collect()
    assert np.allclose([r.risk for r in sorted(small)], [0.5, 0.75, 0.25], atol=1e-7)
    assert network.card_merchant_risk(spark.createDataFrame([], schema), f"{scratch}/c").count() == 0


def test_reach_from_daily_summaries(spark, scratch):
    rng = random.Random(7)
    rows = [(rng.choice([1, 1, 2, 3]), rng.randrange(3_000), (rng.choice([None, *range(0, 10 * 86_400, 7)]),)) for _ in range(9_000)]
    df = spark.createDataFrame(rows, "merchant_id long, card_id long, time struct<long: bigint>")
    periods = [(DAY, DAY + dt.timedelta(2)), (DAY + dt.timedelta(1), DAY + dt.timedelta(9)), (DAY + dt.timedelta(30),) * 2]
    for late in (df.where("time.long >= 300000"), df.where("time.long is null or time.long < 300000"), df.limit(50)):
        reach.add_daily_cards(late, f"{scratch}/days")
    got = {(r.merchant_id, r.from_date, r.to_date): r.cards for r in reach.card_reach(spark, f"{scratch}/days", periods).collect()}
    want = defaultdict(set)
    for merchant, card, (t,) in rows:
        for first, last in periods:
            if t is not None and first <= DAY + dt.timedelta(t // 86_400) <= last:
                want[merchant, first, last].add(card)
    assert got == {k: len(v) for k, v in want.items()}


def test_reach_of_a_merchant_with_many_cards(spark, scratch):
    df = spark.range(600_000).selectExpr("1L merchant_id", "id % 400000 card_id", "struct(id % 1000000 as long) time")
    reach.add_daily_cards(df, f"{scratch}/days")
    row, = reach.card_reach(spark, f"{scratch}/days", [(DAY, DAY + dt.timedelta(27))]).collect()
    assert abs(row.cards - 400_000) <= 8_000
