"""Evaluation reports on hand-built predictions, including empty and zero-fraud cases."""

import datetime as dt

import pytest

from txnguard.operators import metrics

SCHEMA = ("run_id string, model_version string, txn_id long, time_seconds double, amount double, "
          "class double, prediction double, fraud_probability double, scored_at timestamp")
T0 = dt.datetime(2024, 4, 2)


def scores_for(cells, version="m"):
    """Rows with the given TP / FP / FN / TN counts for one version."""
    tp, fp, fn, tn = cells
    rows, n = [], 0
    for count, y, p in ((tp, 1.0, 1.0), (fp, 0.0, 1.0), (fn, 1.0, 0.0), (tn, 0.0, 0.0)):
        for _ in range(count):
            n += 1
            rows.append(("r", version, n, float(n), 5.0 * n, y, p, 0.9 if p else 0.1, T0))
    return rows


@pytest.mark.parametrize("cells, accuracy, precision, recall", [
    ((3, 1, 2, 4), 70.0, 75.0, 60.0),
    ((0, 0, 2, 8), 80.0, 0.0, 0.0),
    ((0, 1, 0, 9), 90.0, 0.0, 0.0),
])
def test_six_metrics(spark, cells, accuracy, precision, recall):
    df = spark.createDataFrame(scores_for(cells), SCHEMA)
    got = {r.metric: r.value for r in metrics.evaluation_metrics(df).collect()}
    assert list(got) == metrics.METRIC_NAMES
    tp, fp, fn, tn = cells
    assert got["Accuracy"] == pytest.approx(accuracy)
    assert got["Total Transactions Processed"] == tp + fp + fn + tn
    assert got["Actual Frauds in Test Set"] == tp + fn
    assert got["Frauds Correctly Detected"] == tp
    assert got["Precision_Estimate"] == pytest.approx(precision)
    assert got["Recall_Estimate"] == pytest.approx(recall)


def test_metrics_of_nothing(spark):
    cells = spark.createDataFrame([(0, 0, 0, 0)], "tp long, fp long, fn long, tn long")
    got = {r.metric: r.value for r in metrics.metrics_long(cells).collect()}
    assert got["Accuracy"] is None
    assert got["Precision_Estimate"] == 0.0 and got["Recall_Estimate"] == 0.0


def test_confusion_matrix_has_four_cells_and_skips_bad_rows(spark):
    rows = scores_for((2, 0, 0, 3)) + [
        ("r", "m", 99, 1.0, 1.0, None, 1.0, 0.7, T0),    # no label
        ("r", "m", 98, 1.0, 1.0, 2.0, 0.0, 0.2, T0),     # label outside 0/1
    ]
    rows.append(rows[0])  # an exact repeat counts once
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.actual, r.predicted): r.n for r in metrics.confusion_matrix(df).collect()}
    assert got == {(1.0, 1.0): 2, (0.0, 1.0): 0, (1.0, 0.0): 0, (0.0, 0.0): 3}


def test_kpi_ratios_with_zero_denominators(spark):
    df = spark.createDataFrame(scores_for((0, 0, 0, 4)), SCHEMA)
    row = metrics.kpi_summary(df).first()
    assert row.n == 4 and row.accuracy_pct == 100.0
    assert row.detection_rate_pct is None and row.false_positive_rate_pct == 0.0


def test_amount_bands(spark):
    rows = [("r", "m", i, 1.0, a, 1.0, 1.0, 0.9, T0)
            for i, a in enumerate([-3.0, 9.99, 10.0, 49.9, 50.0, 100.0, 250.0, 10_000.0, None])]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.band: r.n for r in metrics.fraud_by_amount_range(df).collect()}
    assert got == {"under 10": 2, "[10, 50)": 2, "[50, 100)": 1, "[100, 250)": 1, "250 and over": 2, None: 1}


def test_threshold_sweep_laws(spark):
    rows = [("r", "m", i, 1.0, 1.0, float(i % 3 == 0), 0.0, i / 40, T0) for i in range(41)]
    df = spark.createDataFrame(rows, SCHEMA)
    sweep = sorted(metrics.threshold_sweep(df).collect(), key=lambda r: r.threshold)
    assert len(sweep) == 19
    assert all(a.flagged >= b.flagged and (a.recall_pct or 0) >= (b.recall_pct or 0)
               for a, b in zip(sweep, sweep[1:]))
    assert sweep[0].threshold == 0.05 and sweep[-1].threshold == 0.95


def test_ab_comparison_uses_common_transactions(spark):
    a = [("r1", "a", i, 1.0, 1.0, float(i < 3), float(i < 4), 0.5, T0) for i in range(10)]
    b = [("r2", "b", i, 1.0, 1.0, float(i < 3), float(i < 2), 0.5, T0) for i in range(5, 15)]
    df = spark.createDataFrame(a + b, SCHEMA)
    got = {r.model_version: r for r in metrics.ab_model_comparison(df, "a", "b").collect()}
    assert got["a"].n == got["b"].n == 5
    assert got["a"].tp + got["a"].fn == got["b"].tp + got["b"].fn


def test_flagged_outcomes(spark):
    rows = [("r", "m", 1, 1.0, 3.0, 1.0, 1.0, 0.9, T0), ("r", "m", 2, 1.0, 4.0, 0.0, 1.0, 0.8, T0),
            ("r", "m", 3, 1.0, 5.0, None, 1.0, 0.7, T0), ("r", "m", 4, 1.0, 6.0, 1.0, 0.0, 0.1, T0),
            ("r", "m", 1, 1.0, 3.5, 0.0, 1.0, 0.6, T0 + dt.timedelta(hours=1))]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.txn_id: r.outcome for r in metrics.flagged_transactions(df).collect()}
    assert got == {1: "false_alarm", 2: "false_alarm", 3: "unknown"}


def test_quality_check_counts(spark):
    rows = scores_for((1, 0, 0, 1))
    rows += [rows[0], rows[0], ("r", "m", 50, None, None, 3.0, 1.0, 1.5, T0),
             ("r", "m", 51, 1.0, 1.0, 0.0, 0.0, 0.9, T0)]
    df = spark.createDataFrame(rows, SCHEMA)
    r = metrics.scores_quality_check(df).first()
    assert (r.rows, r.repeated_rows, r.null_time, r.null_amount) == (6, 2, 1, 1)
    assert (r.bad_label, r.bad_probability, r.inconsistent) == (1, 1, 1)
