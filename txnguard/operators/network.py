"""Fraud risk spread over the network of cards and merchants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.operators.columns import LABEL
from txnguard.session import join_path


def card_merchant_risk(labelled: DataFrame, folder: str, precision: float = 1e-7) -> DataFrame:
    """node ('card' or 'merchant'), id, n, fraud_share and risk, from ``labelled`` transactions (card_id, merchant_id, class 0/1).

    A node's risk is half its own fraud share and half the mean risk at the other end of its transactions.  Risks are passed to and
    fro until they are within ``precision``: a round shrinks any error to a quarter, so the last change bounds what is left.
    They start from the overall fraud share, where most are already close.  Transactions are added up by card
    and merchant first, and sums run partially before each shuffle, so a large merchant is spread.  Every round is
    written under ``folder``, so that a lost executor costs one round at most.
    """
    spark = labelled.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = join_path(folder, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    pairs = stored(labelled.groupBy("card_id", "merchant_id").agg(
        F.count("*").alias("n"), F.count_if(F.col(LABEL) == 1).alias("frauds")), "pairs")
    overall = pairs.agg(F.sum("frauds") / F.sum("n")).first()[0]

    def passed_on(risks: DataFrame, sender: str, receiver: str, *more: Column) -> DataFrame:
        """The risk of every ``receiver`` from those of the senders at the other end."""
        mean = F.sum(F.col("n") * F.col("risk")) / F.sum("n")
        share = F.sum("frauds") / F.sum("n")
        return pairs.join(risks.select(sender, "risk"), sender).groupBy(receiver).agg(
            F.sum("n").alias("n"), share.alias("fraud_share"), (0.5 * share + 0.5 * mean).alias("risk"), *more)

    cards = pairs.select("card_id").distinct().withColumn("risk", F.lit(overall))
    change, number = 1.0, 0
    while overall is not None and change / 3 > precision:
        number += 1
        merchants = stored(passed_on(cards, "card_id", "merchant_id"), f"merchants-{number}")
        before, cards = cards, stored(passed_on(merchants, "merchant_id", "card_id"), f"cards-{number}")
        change = cards.join(before.select("card_id", F.col("risk").alias("before")), "card_id").agg(
            F.max(F.abs(F.col("risk") - F.col("before")))).first()[0]
    if overall is None:
        return spark.createDataFrame([], "node string, id long, n long, fraud_share double, risk double")
    merchants = passed_on(cards, "card_id", "merchant_id")
    return cards.select(F.lit("card").alias("node"), F.col("card_id").alias("id"), "n", "fraud_share", "risk").unionByName(
        merchants.select(F.lit("merchant").alias("node"), F.col("merchant_id").alias("id"), "n", "fraud_share", "risk"))
