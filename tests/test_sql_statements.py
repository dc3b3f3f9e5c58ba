"""Each job with a DuckDB statement of its result returns exactly what the statement does."""

import os

import pytest

from oracle import  duck
from txnguard.plans import model, transactions
from txnguard.plans.sql_statements import expected_sql


def test_event_dates_do_not_depend_on_the_session_time_zone(spark, sf01):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = transactions.late_arrival_report(spark, sf01).select("event_date", "n").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    want = duck(sf01).execute(
        "SELECT event_date, n FROM (" + expected_sql("late_arrival_report") + ")").fetchall()
    assert sorted((r.event_date, r.n) for r in rows) == sorted(want)
