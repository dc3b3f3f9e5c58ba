"""Exports, manifests, catalog tables and the keyed merge table, each in a fresh folder."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from oracle import canonical
from txnguard.plans import scores, transactions
from txnguard.sinks import exports
from txnguard.sinks.files import list_files
from txnguard.sinks.keyed_table import KeyedTable

T0 = dt.datetime(2024, 4, 2)
SCHEMA = ("run_id string, model_version string, txn_id long, time_seconds double, amount double, "
          "class double, prediction double, fraud_probability double, scored_at timestamp")


@pytest.fixture(scope="module")
def predictions(spark):
    rows = [("r", "m", i, float(i), 0.1 * i + 1e-13, float(i % 5 == 0), float(i % 7 == 0), None, T0)
            for i in range(60)]
    rows += [("r", "m", 99, None, None, None, 0.0, None, T0)] * 2
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_predictions_csv_round_trip(spark, predictions, scratch):
    path = os.path.join(scratch, "predictions_csv")
    exports.export_predictions_csv(predictions, path)
    assert len(list_files(spark, path)) == 1
    back = exports.read_predictions_csv(spark, path)
    want = exports.prediction_projection(predictions)
    assert canonical(back.collect()) == canonical(want.collect())
    exports.export_predictions_csv(predictions, path)          # a rerun overwrites
    assert len(list_files(spark, path)) == 1
    assert exports.read_predictions_csv(spark, path).count() == want.count()
    from urllib.parse import urlparse

    with open(urlparse(list_files(spark, path)[0]).path) as f:
        assert f.readline().strip() == "time_seconds,amount,class,prediction"


def test_metrics_csv_has_no_header_and_keeps_null(spark, scratch):
    cells = spark.createDataFrame([(0, 0, 0, 0)], "tp long, fp long, fn long, tn long")
    from txnguard.operators.metrics import metrics_long

    path = os.path.join(scratch, "metrics")
    exports.export_metrics_csv(metrics_long(cells), path)
    back = {r.metric: r.value for r in exports.read_metrics_csv(spark, path).collect()}
    assert len(back) == 6 and back["Accuracy"] is None
    assert spark.read.csv(path, header=False).count() == 6


def test_register_output_tables(spark, sf01):
    got = {r.table_name: r for r in scores.register_output_tables(spark, sf01).collect()}
    assert got["predictions"].columns == ["time_seconds", "amount", "class", "prediction"]
    assert got["metrics"].n_rows == 6
    assert spark.table("predictions").count() == got["predictions"].n_rows


def test_keyed_table_ignores_an_uncommitted_run(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "kt"), "k", "t")
    first = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "k long, t long, v string")
    table.merge(first, mark=1)
    # A run that stopped after writing its data but before its commit.
    spark.createDataFrame([(1, 9, "lost"), (3, 9, "lost")], "k long, t long, v string") \
        .withColumn("_run", F.lit(2)).write.parquet(os.path.join(scratch, "kt", "data", "run-0000000002-stopped"))
    assert canonical(table.read().collect()) == canonical(first.collect())
    table.merge(spark.createDataFrame([(1, 1, "older-or-equal"), (2, 5, "newer")], "k long, t long, v string"), mark=5)
    got = {r.k: r.v for r in table.read().collect()}
    assert got == {1: "a", 2: "newer"}
    assert table.high_water_mark() == 5


def test_incremental_load_any_split_matches_one_run(spark, sf001, scratch):
    once = transactions.incremental_txn_load(spark, sf001, root=os.path.join(scratch, "once"), until_marks=[])
    raw = transactions.raw(spark, sf001)
    marks = transactions.schedule_marks(raw, period_days=3)
    split = transactions.incremental_txn_load(spark, sf001, root=os.path.join(scratch, "split"), until_marks=marks)
    current = transactions.current_transactions(spark, sf001).drop("versions")
    assert canonical(once.collect()) == canonical(current.collect()) == canonical(split.collect())


def test_feature_store_matches_clean_table(spark, sf001, scratch):
    store = transactions.feature_store_upsert(spark, sf001, root=os.path.join(scratch, "fs"))
    clean = transactions.clean_feature_table(spark, sf001, out=os.path.join(scratch, "clean"))
    assert store.count() == clean.count()
    assert canonical(store.drop("ingested_at").collect()) == canonical(clean.collect())


def test_csv_scan_and_parquet_stage(spark, predictions, scratch):
    from txnguard.sinks.files import write_parquet
    from txnguard.sources.csv_files import csv_scan

    folder = os.path.join(scratch, "upload")
    exports.export_predictions_csv(predictions, folder, single_file=False)
    typed = csv_scan(spark, folder, schema=exports.PREDICTION_SCHEMA)
    assert canonical(typed.collect()) == canonical(exports.prediction_projection(predictions).collect())
    text = csv_scan(spark, folder)
    assert text.columns == ["time_seconds", "amount", "class", "prediction"]
    assert dict(text.dtypes)["amount"] == "string"
    staged = write_parquet(typed, os.path.join(scratch, "stage"), partition_by=["class"])
    assert spark.read.parquet(staged).count() == predictions.count()


def test_filter_outcomes(spark, predictions):
    from txnguard.operators.metrics import filter_outcomes

    counts = {o: filter_outcomes(predictions, o).count()
              for o in ("frauds", "normal", "correct", "flagged", "detected")}
    rows = predictions.collect()
    assert counts["frauds"] == sum(r["class"] == 1.0 for r in rows)
    assert counts["detected"] == sum(r["class"] == 1.0 and r.prediction == 1.0 for r in rows)
    assert counts["correct"] == sum(r["class"] is not None and r["class"] == r.prediction for r in rows)
    with pytest.raises(ValueError):
        filter_outcomes(predictions, "everything")


def test_dashboard_panels_agree_with_reports(spark, sf01):
    panels = scores.dashboard_refresh(spark, sf01)
    headline = {r.model_version: r.value for r in
                panels.where("panel = 'headline' AND measure = 'n'").collect()}
    kpi = {r.model_version: r.n for r in scores.kpi_summary(spark, sf01).collect()}
    assert headline == {k: float(v) for k, v in kpi.items()}
    cells = panels.where("panel = 'confusion_matrix'").groupBy("model_version").sum("value").collect()
    assert {r.model_version: r["sum(value)"] for r in cells} == headline


def test_adhoc_sql_over_registered_outputs(spark, sf01):
    got = scores.adhoc_sql(spark, sf01).collect()
    exported = scores.export_predictions_csv(spark, sf01).count()
    assert sum(r.n for r in got) == exported
    assert len({r.reported_accuracy for r in got}) == 1
    custom = scores.adhoc_sql(spark, sf01, "SELECT count(*) AS n FROM metrics").first()
    assert custom.n == 6
