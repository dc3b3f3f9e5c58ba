"""Global order without a single task: running totals over a whole table, and what they say about a model's ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnguard.operators.metrics import ACTUAL, PROBABILITY, VERSION, is_binary


def running_totals(rows: DataFrame, group: str, order: str, values: list[str], path: str) -> DataFrame:
    """``rows`` with ``<value>_before`` for each of ``values``: its sum over the rows of the same ``group`` that come earlier.

    The rows are dealt into ranges of (group, order) and stored under ``path``, so every range is in one place and the ranges
    are in order.  Totals of the ranges before, one number for each, are added to totals within a range.  No task reads more than
    a range.  Rows of a group with equal ``order`` come in any order, so callers add those up first.
    """
    rows.repartitionByRange(group, order).withColumn("part", F.spark_partition_id()).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    parts = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = stored.groupBy(group, "part").agg(*(F.sum(v).alias(v) for v in values))
    earlier = totals.select(F.col(group).alias("of_group"), F.col("part").alias("of_part"),
                            *(F.coalesce(F.sum(v).over(parts), F.lit(0)).alias(f"{v}_earlier") for v in values))
    within = Window.partitionBy("part", group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    summed = stored.select("*", *(F.coalesce(F.sum(v).over(within), F.lit(0)).alias(f"{v}_within") for v in values))
    same = F.col(group).eqNullSafe(F.col("of_group")) & (F.col("part") == F.col("of_part"))
    return summed.join(earlier, same).select(
        *rows.columns, *((F.col(f"{v}_within") + F.col(f"{v}_earlier")).alias(f"{v}_before") for v in values))


def model_auc(scores: DataFrame, path: str) -> DataFrame:
    """How well each version ranks frauds above normal rows: model_version, n, frauds, roc_auc, average_precision.

    Distinct rows with a 0/1 class and a probability in [0, 1] count.  Rows with equal probabilities are added up first, so ties
    count half in roc_auc, the share of pairs of a fraud and a normal row in which the fraud ranks higher; it is null
    without such a pair.  average_precision is null without a fraud.  Running totals are stored under ``path``.
    """
    p, fraud = F.col(PROBABILITY), F.col(ACTUAL) == 1.0
    rows = scores.where(is_binary(F.col(ACTUAL)) & (p >= 0.0) & (p <= 1.0)).dropDuplicates()
    steps = rows.groupBy(VERSION, (-p).alias("rank")).agg(F.count_if(fraud).alias("frauds"), F.count_if(~fraud).alias("normal"))
    ranked = running_totals(steps, VERSION, "rank", ["frauds", "normal"], path)
    frauds, normal = F.col("frauds").cast("double"), F.col("normal").cast("double")
    flagged_frauds = F.col("frauds_before") + frauds
    precision = flagged_frauds / (flagged_frauds + F.col("normal_before") + normal)
    return ranked.groupBy(VERSION).agg(
        F.sum("frauds").alias("frauds"), F.sum("normal").alias("normal"),
        F.sum(frauds * (F.col("normal_before") + normal / 2)).alias("lost"), F.sum(precision * frauds).alias("precision"),
    ).select(VERSION, (F.col("frauds") + F.col("normal")).alias("n"), "frauds",
             (1.0 - F.try_divide(F.col("lost"), F.col("frauds").cast("double") * F.col("normal"))).alias("roc_auc"),
             F.try_divide("precision", F.col("frauds").cast("double")).alias("average_precision"))
