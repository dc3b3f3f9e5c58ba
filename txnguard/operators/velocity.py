"""How busy each card was before each transaction.

A card may hold a large share of all rows.  Its transactions are therefore summed by
second first, and the windows run over one card and day at a time, with the day before it
alongside: at most two days of seconds, however busy the card is.  Within such a part, running
totals are read at both ends of a period and subtracted, so no period is added up row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnguard.operators.columns import AMOUNT, KEY, TIME_SECONDS

HOUR, DAY = 3_600, 86_400


def card_velocity(current: DataFrame, card: str = "card_id") -> DataFrame:
    """Count and amount of the card's transactions in the hour and in the day before each one.

    ``current`` has one row per transaction: txn_id, the card, time_seconds and amount.  Transactions of
    the same second do not count for each other.  Amounts are added as decimals, with ten places below 1e18 and with none
    above; those of 1e30 or more count as infinite.  Null and NaN add nothing.  Without a time the four features are null.
    """
    amount = F.when(~F.isnan(AMOUNT), F.col(AMOUNT))
    size = F.abs(amount)
    seconds = current.where(F.col(TIME_SECONDS).isNotNull()).groupBy(card, TIME_SECONDS).agg(
        F.count("*").alias("n"),
        F.sum(F.when(size < 1e18, amount).try_cast("decimal(28,10)")).alias("total"),
        F.sum(F.when((size >= 1e18) & (size < 1e30), amount).try_cast("decimal(38,0)")).alias("large"),
        F.count_if(amount >= 1e30).alias("above"), F.count_if(amount <= -1e30).alias("below"))
    day = F.col(TIME_SECONDS) - F.pmod(TIME_SECONDS, F.lit(DAY))
    parts = seconds.withColumn("day", F.explode(F.array(day, F.try_add(day, F.lit(DAY)))))
    in_order = Window.partitionBy(card, "day").orderBy(TIME_SECONDS)

    def until(column: str, ago: int) -> Column:
        total = F.sum(column).over(in_order.rangeBetween(Window.unboundedPreceding, -ago))
        return F.coalesce(total, F.lit(0))

    def before(column: str, period: int) -> Column:
        return until(column, 1) - until(column, period + 1)

    def amounts_before(period: int) -> Column:
        infinite = (F.when(before("above", period) > 0, F.lit(float("inf"))).otherwise(0.0)
                    + F.when(before("below", period) > 0, F.lit(float("-inf"))).otherwise(0.0))
        return before("total", period).cast("double") + before("large", period).cast("double") + infinite

    features = parts.select(
        F.col(card).alias("busy_card"), F.col(TIME_SECONDS).alias("second"), "day",
        before("n", HOUR).alias("n_1h"), amounts_before(HOUR).alias("amount_1h"),
        before("n", DAY).alias("n_24h"), amounts_before(DAY).alias("amount_24h"),
    ).where(F.col("second") >= F.col("day"))
    return (current.join(features, (F.col(card) == F.col("busy_card")) & (F.col(TIME_SECONDS) == F.col("second")), "left")
            .select(KEY, card, TIME_SECONDS, "n_1h", "amount_1h", "n_24h", "amount_24h"))
