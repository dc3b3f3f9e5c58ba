"""Alerts for bursts of transactions on one card, as they land.

A burst stays open while a late transaction could still lengthen it or join it to another one.  The transactions of open bursts
are stored after every micro-batch; the next one adds to them, and what can no longer change is alerted and forgotten.  So a
burst is alerted once and whole, however arrivals are cut into batches, and a replayed batch starts from the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnguard.operators.columns import AMOUNT, KEY, LOADED_AT, TIME_STRUCT
from txnguard.session import join_path
from txnguard.sinks.files import exists, list_names

OPEN = "txn_id long, card_id long, seconds long, amount double"
ALERTS = "card_id long, first_seconds long, last_seconds long, n long, amount double"


def runs(transactions: DataFrame, gap: int) -> DataFrame:
    """The longest runs of each card's transactions (card_id, seconds, amount) in which none comes more than ``gap``
    seconds after the one before.  Null and NaN amounts add nothing.

    Transactions of the same second are added up first, so even the busiest card has no more rows than there are seconds.
    """
    amount = F.when(~F.isnan(AMOUNT), F.col(AMOUNT))
    by_second = transactions.groupBy("card_id", "seconds").agg(F.count("*").alias("n"), F.sum(amount).alias(AMOUNT))
    in_order = Window.partitionBy("card_id").orderBy("seconds")
    starts = (F.col("seconds") - F.coalesce(F.lag("seconds").over(in_order), F.col("seconds") - gap - 1) > gap).cast("int")
    numbered = by_second.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_order))
    return numbered.groupBy("card_id", "run").agg(
        F.min("seconds").alias("first_seconds"), F.max("seconds").alias("last_seconds"), F.sum("n").alias("n"),
        F.coalesce(F.sum(AMOUNT), F.lit(0.0)).alias(AMOUNT)).drop("run")


def _last_state(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """The transactions of open bursts after the last complete batch, or the last one ``before`` a given one."""
    folder = join_path(output, "open")
    done = [name for name in list_names(spark, folder) if (before is None or int(name.split("=")[1]) < before)
            and exists(spark, join_path(folder, name, "_SUCCESS"))]
    return spark.read.schema(OPEN).parquet(join_path(folder, done[-1])) if done else spark.createDataFrame([], OPEN)


def start_card_bursts(stream: DataFrame, output: str, checkpoint: str, gap: int = 3_600, least: int = 3,
                      lateness: dt.timedelta = dt.timedelta(days=14)) -> StreamingQuery:
    """Writes an alert for each burst of at least ``least`` transactions that can no longer change.

    A transaction counts once, by its first arrival with a time.  One that lands further behind the latest time seen than
    ``lateness`` is left out; so only the transactions of that period, and of bursts that reach into it, are kept.
    :func:`read_card_bursts` gives the alerts, and the bursts that are still open.
    """
    behind = int(lateness.total_seconds())

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        alerts_dir, open_dir = (join_path(output, name, f"batch={batch_id:012d}") for name in ("alerts", "open"))
        if exists(spark, join_path(open_dir, "_SUCCESS")):
            return
        known = _last_state(spark, output, batch_id)
        latest = known.agg(F.max("seconds")).first()[0]
        arrival = F.min(F.struct(LOADED_AT, "card_id", "seconds", AMOUNT)).alias("first")
        new = (batch.withColumn("seconds", F.col(f"{TIME_STRUCT}.long")).where("seconds is not null")
               .groupBy(KEY).agg(arrival).select(KEY, "first.card_id", "first.seconds", f"first.{AMOUNT}")
               .join(known.select(KEY), KEY, "left_anti"))
        if latest is not None:
            new = new.where(F.col("seconds") >= latest - behind)
        together = known.unionByName(new).persist()
        try:
            latest = together.agg(F.max("seconds")).first()[0]
            found = runs(together, gap)
            closed = F.col("last_seconds") < (latest or 0) - behind - gap
            found.where(closed & (F.col("n") >= least)).write.mode("overwrite").parquet(alerts_dir)
            ended = found.where(closed).groupBy("card_id").agg(F.max("last_seconds").alias("last_seconds"))
            still_open = (together.join(ended, "card_id", "left")
                          .where(F.col("last_seconds").isNull() | (F.col("seconds") > F.col("last_seconds"))))
            still_open.select(known.columns).write.mode("overwrite").parquet(open_dir)
        finally:
            together.unpersist()

    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add).trigger(availableNow=True).start())


def read_card_bursts(spark: SparkSession, output: str, gap: int = 3_600, least: int = 3) -> DataFrame:
    """All bursts so far: card_id, first_seconds, last_seconds, n, amount.  Those still open are as they stand."""
    alerts = spark.read.schema(ALERTS).parquet(join_path(output, "alerts", "*"))
    still_open = runs(_last_state(spark, output), gap).where(F.col("n") >= least)
    return alerts.unionByName(still_open.select(alerts.columns))
