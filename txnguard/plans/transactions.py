"""Jobs over the raw transactions table (``card_txns``)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.functions.numeric import parse_decimal_text, weekend_flag_approx, weekend_flag_weekly
from txnguard.functions.numeric import amount_log as amount_log_expr
from txnguard.operators import cleaning, history, network, profiling, reach, velocity
from txnguard.operators.columns import AMOUNT, FEATURES, KEY, LABEL, LOADED_AT, select_features as feature_list
from txnguard.operators.current import current_transactions as current_rows
from txnguard.operators.current import latest_per_key
from txnguard.plans.common import lasting_folder, output_folder, read_table, source_id
from txnguard.sinks.keyed_table import KeyedTable
from txnguard.sources.schema import schema_report as schema_report_of

TXNS = "card_txns"


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TXNS)


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names, types, nulls and NaN values of the raw table's columns."""
    return schema_report_of(raw(spark, tables_dir))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All, fraudulent, normal and unlabeled stored rows before cleaning."""
    return profiling.class_balance(raw(spark, tables_dir))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text component v9 as stored and as a double (bad text is null)."""
    df = raw(spark, tables_dir)
    return df.select(KEY, LOADED_AT, F.col("v9").alias("v9_text"), parse_decimal_text(F.col("v9")).alias("v9"))


def resolve_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from the time choice column: the integer branch, and with text recovered."""
    df = raw(spark, tables_dir)
    return df.select(KEY, LOADED_AT, cleaning.time_seconds(df).alias("time_seconds"),
                     cleaning.time_recovered(df).alias("time_recovered"))


def amount_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-amount feature for every stored row."""
    df = raw(spark, tables_dir)
    return df.select(KEY, LOADED_AT, "amount", amount_log_expr("amount").alias("amount_log"))


def weekend_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job's (always zero) weekend flag next to the weekly form."""
    df = raw(spark, tables_dir)
    t = cleaning.time_seconds(df)
    return df.select(KEY, LOADED_AT, t.alias("time_seconds"),
                     weekend_flag_approx(t).alias("is_weekend_approx"),
                     weekend_flag_weekly(t).alias("is_weekend_weekly"))


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's 32 features in order, read from the table's schema only."""
    names = feature_list(raw(spark, tables_dir).schema)
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, feature string")


def current_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per transaction, with the number of versions seen."""
    return current_rows(raw(spark, tables_dir))


def clean_feature_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The repaired feature table, written as Parquet and read back for later jobs."""
    out = out or output_folder(spark, "clean_feature_table")
    cleaning.clean_feature_table(raw(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def invalid_row_quarantine(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Unusable current transactions with their reasons, written to their own table."""
    out = out or output_folder(spark, "invalid_rows")
    cleaning.invalid_row_quarantine(raw(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing delay per event date, to size stream lateness limits."""
    return profiling.late_arrival_report(raw(spark, tables_dir))


def amount_band_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount percentiles of frauds and normal transactions."""
    return profiling.amount_band_quantiles(raw(spark, tables_dir))


def weekend_fraud_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate on weekends against weekdays (weekly flag)."""
    return profiling.weekend_fraud_comparison(cleaning.clean_feature_table(raw(spark, tables_dir)))


def merchant_fraud_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate, refunds and amounts per merchant over current transactions."""
    return profiling.merchant_fraud_profile(raw(spark, tables_dir))


def card_velocity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current transaction, count and amount of its card's transactions in the hour and day before.

    The current rows are needed twice, so the few columns in use are stored once.
    """
    txns = raw(spark, tables_dir)
    needed = txns.select(KEY, LOADED_AT, "card_id", cleaning.time_seconds(txns).alias("time_seconds"), "amount")
    out = output_folder(spark, "current_by_card")
    latest_per_key(needed).drop(LOADED_AT).write.parquet(out)
    return velocity.card_velocity(spark.read.parquet(out))


def card_merchant_risk(spark: SparkSession, tables_dir: str,
                       known_at: dt.datetime = dt.datetime(2024, 3, 25, tzinfo=dt.timezone.utc)) -> DataFrame:
    """A fraud risk for every card and merchant, from what was known at a moment, for use as a feature of later transactions."""
    known = raw(spark, tables_dir).where(F.col(LOADED_AT) < F.lit(known_at)).select(KEY, LOADED_AT, "card_id", "merchant_id", LABEL)
    return network.card_merchant_risk(latest_per_key(known).where(F.col(LABEL).isin(0, 1)), output_folder(spark, "network"))


FOUR_WEEKS = [(dt.date(2024, 3, 4 + 7 * week), dt.date(2024, 3, 10 + 7 * week)) for week in range(4)]


def card_reach_by_merchant(spark: SparkSession, tables_dir: str, store: str | None = None,
                           periods: Sequence[tuple[dt.date, dt.date]] = (*FOUR_WEEKS, (FOUR_WEEKS[0][0], FOUR_WEEKS[-1][1]))
                           ) -> DataFrame:
    """Different cards at each merchant, by week and over all four weeks, from daily summaries kept in ``store``."""
    store = store or output_folder(spark, "daily_cards")
    reach.add_daily_cards(raw(spark, tables_dir), store)
    return reach.card_reach(spark, store, periods)


def fraud_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rates and losses by payment channel and country, as each transaction's last network message gives them."""
    current = latest_per_key(raw(spark, tables_dir).select(KEY, LOADED_AT, LABEL, AMOUNT))
    return profiling.fraud_by_channel(current, read_table(spark, tables_dir, "txn_messages"))


def transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every transaction, when it held and what it changed."""
    return history.transaction_history(raw(spark, tables_dir), output_folder(spark, "transaction_versions"))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, current, usable, dropped, training and test."""
    return profiling.stage_row_counts(raw(spark, tables_dir))


def schedule_marks(df: DataFrame, period_days: int = 7) -> list[int]:
    """Ends of the UTC periods (weekly by default) in which rows were loaded,
    as epoch microseconds: the run schedule of a backfill.  One number per
    period reaches the driver; a wrong load time adds one period."""
    days = F.floor(F.unix_seconds(LOADED_AT) / (period_days * 86_400))
    periods = df.select(days.alias("period")).where("period is not null").distinct().collect()
    return [(r.period + 1) * period_days * 86_400_000_000 for r in sorted(periods)]


def load_increment(target: KeyedTable, source: DataFrame, until: int | None = None) -> int | None:
    """One incremental run: rows loaded after the committed high-water mark
    (and not after ``until``) are merged by key, then the new mark is committed.
    Rows loaded exactly at the mark are taken too, unless an earlier run took one with that key.

    A run stopped before its commit leaves no trace and is simply redone.
    """
    mark = target.high_water_mark()
    loaded = F.col(LOADED_AT)  # compared as it is stored, so the scan skips older files
    batch = source
    if mark is not None:
        at = F.timestamp_micros(F.lit(mark))
        batch = source.where(loaded > at).unionByName(
            source.where(loaded == at).join(target.keys_at(at), KEY, "left_anti").select(*source.columns))
    if until is not None:
        batch = batch.where(loaded <= F.timestamp_micros(F.lit(until)))
    batch = batch.persist()
    try:
        new_mark = batch.agg(F.max(F.unix_micros(loaded))).first()[0]
        if new_mark is None:
            return None
        target.merge(batch, mark=int(new_mark))
        return int(new_mark)
    finally:
        batch.unpersist()


def load_in_runs(target: KeyedTable, source: DataFrame, until_marks: list[int] | None = None) -> None:
    """Loads what no committed run has taken, in one run for each of ``until_marks`` that is still to come, and a last one."""
    mark = target.high_water_mark()
    new = source if mark is None else source.where(F.col(LOADED_AT) > F.timestamp_micros(F.lit(mark)))
    for until in (until_marks if until_marks is not None else schedule_marks(new)):
        if mark is None or until > mark:
            load_increment(target, source, until)
    load_increment(target, source)


def incremental_txn_load(spark: SparkSession, tables_dir: str, root: str | None = None,
                         until_marks: list[int] | None = None) -> DataFrame:
    """Loads card_txns in scheduled runs (a backfill of a weekly schedule) into a
    keyed target, then returns the target: per txn_id the latest row.

    A later call continues after the last commit.  ``root`` names the target of a growing table; without it, the target
    belongs to the table as it is now."""
    source = raw(spark, tables_dir)
    root = root or lasting_folder(spark, "incremental_txns", source_id(spark, tables_dir))
    target = KeyedTable(spark, root, KEY, LOADED_AT)
    load_in_runs(target, source, until_marks)
    return target.read().select(*source.columns)


def feature_store_upsert(spark: SparkSession, tables_dir: str, root: str | None = None,
                         until_marks: list[int] | None = None) -> DataFrame:
    """Keeps a keyed feature table current by merging scheduled batches of repaired rows.

    A later call continues after the last commit; see :func:`incremental_txn_load` for ``root``."""
    features = cleaning.repair_rows(raw(spark, tables_dir), keep=(LOADED_AT,))
    root = root or lasting_folder(spark, "feature_store", source_id(spark, tables_dir))
    store = KeyedTable(spark, root, KEY, LOADED_AT)
    load_in_runs(store, features, until_marks)
    return store.read().select(*cleaning.CLEAN_COLUMNS, LOADED_AT)


__all__ = [
    "FEATURES",
    "amount_band_quantiles",
    "amount_log",
    "card_merchant_risk",
    "card_reach_by_merchant",
    "card_velocity_features",
    "class_balance",
    "clean_feature_table",
    "coerce_numeric",
    "current_transactions",
    "feature_store_upsert",
    "fraud_by_channel",
    "incremental_txn_load",
    "invalid_row_quarantine",
    "late_arrival_report",
    "load_increment",
    "merchant_fraud_profile",
    "resolve_choice",
    "schema_report",
    "select_features",
    "stage_row_counts",
    "transaction_history",
    "weekend_flag",
    "weekend_fraud_comparison",
]
