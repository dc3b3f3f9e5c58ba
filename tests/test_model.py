"""Model invariants: split, scaler, forest shape, scores, saving and loading."""

import math
import os

import pytest
from pyspark.sql import functions as F

from txnguard.operators import cleaning, features
from txnguard.operators.columns import FEATURES
from txnguard.plans import model, transactions


@pytest.fixture(scope="module")
def valid(spark, sf01):
    raw = spark.read.parquet(os.path.join(sf01, "card_txns.parquet"))
    return cleaning.clean_feature_table(raw).where("is_valid").persist()


def test_scaler_example(spark):
    df = features.as_vectors(spark.createDataFrame([(i, [float(i), 5.0]) for i in (1, 2, 3)],
                                                   "txn_id long, features array<double>"))
    from pyspark.ml.functions import vector_to_array

    model_ = features.fit_scaler(df)
    got = sorted(tuple(r.s) for r in model_.transform(df).select(vector_to_array("scaled").alias("s")).collect())
    assert got == [(1.0, 0.0), (2.0, 0.0), (3.0, 0.0)]


def test_scaling_stats_constant_feature(spark, valid):
    stats = {r.feature: r for r in features.scaling_stats(valid).collect()}
    assert list(stats) == FEATURES or set(stats) == set(FEATURES)
    assert stats["is_weekend_approx"].std == 0.0
    assert stats["amount"].n == valid.count()


def test_full_forest_catches_fraud(spark, sf01):
    """The job's settings (100 trees, depth 10) on the keyed split: the hold-out
    recall and precision reach 75% whenever it holds 50 frauds or more."""
    got = {r.metric: r.value for r in model.train_and_evaluate(spark, sf01).collect()}
    counts = transactions.stage_row_counts(spark, sf01).first()
    assert got["Total Transactions Processed"] == counts.test_rows
    if got["Actual Frauds in Test Set"] >= 50:
        assert got["Recall_Estimate"] >= 75 and got["Precision_Estimate"] >= 75
    assert got["Frauds Correctly Detected"] > 0


def test_stage_counts_add_up(spark, sf01):
    r = transactions.stage_row_counts(spark, sf01).first()
    assert r.current_rows == r.valid_rows + r.dropped_rows
    assert r.valid_rows == r.train_rows + r.test_rows
    assert r.rows_read == spark.read.parquet(os.path.join(sf01, "card_txns.parquet")).count()


def test_saved_model_scoring_agrees_with_hold_out_scores(spark, sf01):
    held_out = {r.txn_id: r for r in model.forest_score(spark, sf01).collect()}
    everything = {r.txn_id: r for r in model.score_with_saved_model(spark, sf01).collect()}
    assert set(held_out) <= set(everything)
    assert len(everything) == transactions.stage_row_counts(spark, sf01).first().valid_rows
    for key, r in held_out.items():
        assert math.isclose(r.fraud_probability, everything[key].fraud_probability, abs_tol=1e-9)
        assert r.prediction == everything[key].prediction


def test_retrain_scores_exactly_the_later_window(spark, sf01, valid):
    got = model.retrain_on_window(spark, sf01, train_window=(0, 1_814_400), score_window=(1_814_400, 2_419_200))
    window = valid.where((F.col("time_seconds") >= 1_814_400) & (F.col("time_seconds") < 2_419_200))
    assert sorted(r.txn_id for r in got.select("txn_id").collect()) == \
        sorted(r.txn_id for r in window.select("txn_id").collect())
