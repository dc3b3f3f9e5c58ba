"""Published scores come back exactly, and streams neither lose nor repeat rows, however late these arrive."""

import datetime as dt
import os

from pyspark.sql import functions as F

from oracle import canonical
from txnguard.plans import common, model, scores
from txnguard.sources import landing
from txnguard.streaming import jobs as streams

T0 = dt.datetime(2024, 4, 2, 1, 2, 3, 456_789)


def test_scores_come_back_exactly(spark, scratch):
    # Invented run names with everything that CSV files may garble.
    texts = ["", " ", " a ", "a,b", 'say "x"', '"', "a\nb", "a\r\nb", "\r", "\\", '\\"', "#x", "\t", "NaN", "null", "é😀 ", "﻿x"]
    values = [float("nan"), float("inf"), float("-inf"), None, 0.1 + 0.2, -0.0, 1e-300]
    rows = [(t, texts[-i], i, values[i % 7], values[(i + 1) % 7], None, 1.0, values[(i + 2) % 7], T0) for i, t in enumerate(texts)]
    tables = os.path.join(scratch, "tables")
    schema = ("run_id string, model_version string, txn_id long, time_seconds double, amount double, class double, "
              "prediction double, fraud_probability double, scored_at timestamp")
    stored = spark.createDataFrame([*rows, rows[0], (None, *rows[1][1:])], schema)
    stored.write.parquet(os.path.join(tables, "model_scores.parquet"))
    got = scores.publish_and_import_scores(spark, tables)
    want = sorted(map(repr, stored.collect()))
    for form in ("entries", "fileLocations"):
        assert sorted(map(repr, got.where(F.col("form") == form).drop("form").collect())) == want


def test_lines_of_a_file_without_a_first_line_are_set_aside(spark):
    lines = spark.createDataFrame([("a.csv", 2, "1,2"), ("a.csv", 3, "")], "file_path string, line_no long, line string")
    assert {r.line_no: r.reason for r in landing.landing_line_quarantine(lines).collect()} == {2: "no_header", 3: "empty"}
    assert landing.landing_to_rows(lines).count() == 0


def test_late_rows_pass_the_dedupe_stream_once(spark, scratch):
    folder, out, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "checkpoint"))
    row = lambda key, day: (key, float("nan"), None, T0 + dt.timedelta(days=day))
    schema = "txn_id long, v1 double, v9 string, ingested_at timestamp"
    for batch in ([row(1, 0), row(1, 0), row(2, 30)], [row(3, 1), row(1, 0), row(2, 30), row(1, 31)], []):
        arrived = spark.createDataFrame(batch, schema)
        arrived.write.mode("append").parquet(folder)
        streams.drain(streams.start_dedupe(streams.file_stream(spark, folder, arrived.schema), out, checkpoint))
    got = spark.read.parquet(out).select(*arrived.columns)
    assert canonical(got.collect()) == canonical([row(1, 0), row(2, 30), row(3, 1), row(1, 31)])


def test_a_transaction_alerts_once_however_late_it_returns(spark, sf001, scratch):
    folder, out, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "checkpoint"))
    path = model.saved_or_trained(spark, sf001)
    frauds = common.read_table(spark, sf001, "card_txns").where("class = 1")
    counts = []
    for days in (0, 60):
        later = F.col("ingested_at") + F.make_dt_interval(F.lit(days))
        frauds.withColumn("ingested_at", later).write.mode("append").parquet(folder)
        streams.drain(streams.start_alerts(streams.file_stream(spark, folder, frauds.schema), path, out, checkpoint))
        counts.append(spark.read.parquet(out).count())
    assert counts[0] == counts[1] > 0


def test_model_in_service_is_the_last_one(spark, scratch):
    assert common.model_in_service(spark, "m", scratch) is None
    for path in ("/models/a", "/models/b"):
        common.put_in_service(spark, path, "m", scratch)
    assert common.model_in_service(spark, "m", scratch) == "/models/b"
