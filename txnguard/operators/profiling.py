"""Profiles of the raw and cleaned transactions.

Each report is a single aggregation pass.  Grouped reports with very few
groups (two classes, two weekend values, 28 event days) aggregate partially
on every partition before the shuffle, so a dominant group is never sent to
one task as raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.functions.numeric import trim_ascii, weekend_flag_weekly
from txnguard.operators.cleaning import clean_feature_table, repair_rows
from txnguard.operators.columns import AMOUNT, KEY, LABEL, LOADED_AT, TIME_STRUCT
from txnguard.operators.current import latest_per_key
from txnguard.operators.split import is_test

# Second 0 of the capture window: Monday 2024-03-04 00:00:00 UTC.
CAPTURE_START = dt.datetime(2024, 3, 4, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def class_count_columns(label: str = LABEL) -> list[Column]:
    y = F.col(label)
    return [
        F.count(F.lit(1)).alias("total"),
        F.count_if(y == 1).alias("fraud"),
        F.count_if(y == 0).alias("normal"),
        F.count_if(y.isNull() | ~y.isin(0, 1)).alias("unlabeled"),
    ]


def class_balance(raw: DataFrame, label: str = LABEL) -> DataFrame:
    """All stored rows, frauds, normal rows and unlabeled rows, before any cleaning."""
    return raw.agg(*class_count_columns(label))


def event_time(seconds: Column, start: dt.datetime = CAPTURE_START) -> Column:
    """Capture start plus a count of seconds, as a timestamp; null beyond what a timestamp can hold."""
    since_epoch = F.try_add(seconds, F.lit(int(start.timestamp())))
    return F.timestamp_micros(F.try_multiply(since_epoch, F.lit(1_000_000)))


def event_date(seconds: Column, start: dt.datetime = CAPTURE_START) -> Column:
    """The UTC date of capture start plus a count of seconds, whatever the session time zone; null outside the years 1 to 9999."""
    days = F.floor((seconds.cast("double") + int(start.timestamp())) / 86_400)
    return F.when(days.between(-719_162, 2_932_896), F.date_from_unix_date(days.cast("int")))


def late_arrival_report(raw: DataFrame, start: dt.datetime = CAPTURE_START,
                        late_s: float = 3600.0, very_late_s: float = 86400.0) -> DataFrame:
    """Per event date: rows, rows landing over an hour and over a day late, worst delay."""
    seconds = F.col(f"{TIME_STRUCT}.long")
    start_s = int(start.timestamp())
    landed_us = F.unix_micros(F.col(LOADED_AT)) - F.lit(start_s * 1_000_000)
    exact_us = F.try_subtract(landed_us, F.try_multiply(seconds, F.lit(1_000_000)))  # null if seconds are out of range
    delay = F.coalesce(exact_us / F.lit(1e6), landed_us / F.lit(1e6) - seconds.cast("double"))
    rows = raw.where(seconds.isNotNull()).select(event_date(seconds, start).alias("event_date"), delay.alias("delay"))
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("delay") > late_s).alias("late"),
        F.count_if(F.col("delay") > very_late_s).alias("very_late"),
        F.max("delay").alias("max_delay_s"),
    )


def amount_band_quantiles(raw: DataFrame, quantiles: tuple[float, ...] = DEFAULT_QUANTILES,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate amount percentiles of current frauds and normal transactions.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the
    per-class result needs no sort and no single task sees a class's rows;
    with ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    current = latest_per_key(raw.select(KEY, LOADED_AT, LABEL, AMOUNT))
    a = F.col(AMOUNT)
    rows = current.where(F.col(LABEL).isin(0, 1) & a.isNotNull() & ~F.isnan(a))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    approx = rows.groupBy(F.col(LABEL).cast("int").alias(LABEL)).agg(
        F.percentile_approx(a, qs, accuracy).alias("values"))
    return approx.select(LABEL, F.inline(F.arrays_zip(qs.alias("p"), F.col("values").alias("amount")))) \
                 .select(LABEL, F.col("p").cast("double").alias("p"), F.col("amount").cast("double"))


def weekend_fraud_comparison(clean: DataFrame) -> DataFrame:
    """Fraud rate and mean amount on weekend and weekday rows of the valid table."""
    valid = clean.where(F.col("is_valid"))
    weekend = (weekend_flag_weekly(F.col("time_seconds")) == 1.0).alias("weekend")
    return (valid.groupBy(weekend)
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col(LABEL) == 1).alias("frauds"),
                      F.avg(AMOUNT).alias("avg_amount"))
                 .select("weekend", "n", "frauds",
                         F.try_divide(F.col("frauds") * 100.0, F.col("n")).alias("fraud_rate_pct"),
                         "avg_amount"))


def stage_row_counts(raw: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Rows read, current, usable, dropped, training and test, in one pass.

    The count of stored rows rides along the de-duplication (each current
    row carries how many stored rows it stands for), so the raw table is
    scanned once and no second aggregate has to be joined in.
    """
    current = latest_per_key(raw, extra=(F.count(F.lit(1)).alias("stored_rows"),))
    clean = repair_rows(current, keep=("stored_rows",))
    valid = F.col("is_valid")
    test = is_test(KEY, test_fraction, seed)
    return clean.agg(
        F.coalesce(F.sum("stored_rows"), F.lit(0)).alias("rows_read"),
        F.count(F.lit(1)).alias("current_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(~valid).alias("dropped_rows"),
        F.count_if(valid & ~test).alias("train_rows"),
        F.count_if(valid & test).alias("test_rows"),
    )


def merchant_fraud_profile(raw: DataFrame, merchant: str = "merchant_id") -> DataFrame:
    """Per merchant over current transactions: rows, labeled rows, frauds, the
    fraud rate among labeled rows, refunds and the mean and largest amount.

    One merchant can hold a large share of all rows; the grouping is a hash
    aggregate computed partially on every partition, so that merchant is
    reduced to one row per map task before the shuffle.
    """
    current = latest_per_key(raw.select(KEY, LOADED_AT, merchant, LABEL, AMOUNT))
    y, a = F.col(LABEL), F.col(AMOUNT)
    usable_amount = F.when(a.isNotNull() & ~F.isnan(a), a)
    counts = current.groupBy(merchant).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y.isin(0, 1)).alias("labeled"),
        F.count_if(y == 1).alias("frauds"),
        F.count_if(a < 0).alias("refunds"),
        F.avg(usable_amount).alias("avg_amount"),
        F.max(usable_amount).alias("max_amount"),
    )
    return counts.select(merchant, "n", "labeled", "frauds",
                         F.try_divide(F.col("frauds") * 100.0, F.col("labeled")).alias("fraud_rate_pct"),
                         "refunds", "avg_amount", "max_amount")


def fraud_by_channel(current: DataFrame, messages: DataFrame) -> DataFrame:
    """channel, country, n, frauds, unlabeled, fraud_rate_pct (of the labeled) and fraud_amount.

    ``current`` has one row per transaction; the message with the greatest id says where and how it was made.  Names are
    compared without case and outer white space; empty ones, and those of transactions without a message, are null.
    """
    name = lambda c: F.nullif(F.lower(trim_ascii(F.col("last")[c])), F.lit("")).alias(c)
    last = messages.groupBy(KEY).agg(F.max(F.struct("message_id", "channel", "country")).alias("last"))
    y, a = F.col(LABEL), F.col(AMOUNT)
    unlabeled = F.count_if(y.isNull() | ~y.isin(0, 1))
    return current.join(last, KEY, "left").select(LABEL, AMOUNT, name("channel"), name("country")).groupBy(
        "channel", "country").agg(
        F.count("*").alias("n"), F.count_if(y == 1).alias("frauds"), unlabeled.alias("unlabeled"),
        F.try_divide(100.0 * F.count_if(y == 1), F.count("*") - unlabeled).alias("fraud_rate_pct"),
        F.coalesce(F.sum(F.when((y == 1) & ~F.isnan(a), a)), F.lit(0.0)).alias("fraud_amount"))


__all__ = [
    "CAPTURE_START",
    "amount_band_quantiles",
    "class_balance",
    "clean_feature_table",
    "event_date",
    "event_time",
    "fraud_by_channel",
    "late_arrival_report",
    "merchant_fraud_profile",
    "stage_row_counts",
    "weekend_fraud_comparison",
]
