"""How many different cards a merchant sees, from daily summaries.

A summary is a sketch of the set of cards.  Sketches can be united, so a card that comes on several days counts once, and any
period is answered from the summaries of its days, without the transactions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.operators.profiling import CAPTURE_START, event_date

#: A sketch keeps up to two to this power of hashed cards.  Below that it is exact; above, its standard error is 0.4%.
SIZE = 16


def add_daily_cards(transactions: DataFrame, store: str, start: dt.datetime = CAPTURE_START) -> None:
    """Adds a summary for each merchant and event day of ``transactions`` (merchant_id, card_id, time) to ``store``.

    Earlier summaries are not read.  Days may be added in any order, in parts, and more than once.  Rows without a time are
    left out.  A large merchant is summed up partially before the shuffle.
    """
    dated = transactions.withColumn("event_date", event_date(F.col("time.long"), start)).where("event_date is not null")
    daily = dated.groupBy("merchant_id", "event_date").agg(F.theta_sketch_agg("card_id", SIZE).alias("cards"))
    daily.write.mode("append").partitionBy("event_date").parquet(store)


def card_reach(spark: SparkSession, store: str, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """merchant_id, from_date, to_date, cards: different cards of each merchant in each period, both ends included.

    Only the summaries of days within the periods are read.
    """
    spans = [F.struct(F.lit(first).alias("from_date"), F.lit(last).alias("to_date")) for first, last in periods]
    days = spark.read.schema("merchant_id long, cards binary, event_date date").parquet(store)
    inside = F.filter(F.array(*spans), lambda p: F.col("event_date").between(p["from_date"], p["to_date"]))
    first, last = min(first for first, _ in periods), max(last for _, last in periods)
    return (days.where(F.col("event_date").between(first, last)).select("merchant_id", "cards", F.inline(inside))
            .groupBy("merchant_id", "from_date", "to_date")
            .agg(F.theta_sketch_estimate(F.theta_union_agg("cards", SIZE)).alias("cards")))
