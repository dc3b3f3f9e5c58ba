"""Versions of transactions over time, for audits.

One transaction may have any number of versions: they are read in ranges, see :mod:`txnguard.operators.ranges`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnguard.operators.columns import AMOUNT, KEY, LABEL, LOADED_AT
from txnguard.operators.ranges import PART, cut_keys, in_ranges, with_cut_keys


def transaction_history(raw: DataFrame, path: str) -> DataFrame:
    """Every version of every transaction, with the period in which it held and the columns it changed.

    Rows of one transaction with the same load time are one version; if they differ, the one that
    :func:`~txnguard.operators.current.latest_per_key` would keep is taken.  Repeated loads are reduced on
    every partition before the shuffle.  The versions are stored under ``path``.
    """
    others = [c for c in raw.columns if c not in (KEY, LOADED_AT)]
    versions = in_ranges(raw.groupBy(KEY, LOADED_AT).agg(F.max(F.struct(*others)).alias("row")), KEY, [LOADED_AT], path)
    ranges = Window.partitionBy(KEY).orderBy(PART)
    summaries = cut_keys(versions, KEY, F.count("*").alias("n"), F.min(LOADED_AT).alias("first_at"),
                         F.max(F.struct(LOADED_AT, "row")).alias("last")).select(
        KEY, PART, F.sum("n").over(ranges.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.lead("first_at").over(ranges).alias("next_at"), F.lag("last.row").over(ranges).alias("row_before"))
    in_order = Window.partitionBy(KEY, PART).orderBy(LOADED_AT)
    numbered = with_cut_keys(versions, KEY, summaries, path).select(
        KEY, (F.row_number().over(in_order) + F.coalesce("earlier", F.lit(0))).cast("int").alias("version"),
        F.col(LOADED_AT).alias("valid_from"), F.coalesce(F.lead(LOADED_AT).over(in_order), "next_at").alias("valid_to"),
        "row", F.coalesce(F.lag("row").over(in_order), "row_before").alias("before"))
    differs = F.array_compact(F.array(*[
        F.when(~F.col("row")[c].eqNullSafe(F.col("before")[c]), F.lit(c)) for c in others]))
    changed = F.when(F.col("version") > 1, differs).otherwise(F.array().cast("array<string>"))
    return numbered.select(KEY, "version", "valid_from", "valid_to", changed.alias("changed"),
                           F.col("row")[AMOUNT].alias(AMOUNT), F.col("row")[LABEL].alias(LABEL))


def prediction_lineage(scores: DataFrame, raw: DataFrame, path: str) -> DataFrame:
    """Every distinct exported prediction with the transaction version that was known when it was scored.

    Versions and predictions of a transaction are put in one time line and read once in order, so many
    predictions of a transaction with many versions are never paired with each other.  The time line is stored under ``path``.
    """
    versions = raw.groupBy(KEY, LOADED_AT).agg(F.max(LABEL).alias(LABEL)).select(
        KEY, F.col(LOADED_AT).alias("at"), F.struct(LOADED_AT, LABEL).alias("source"))
    predictions = scores.distinct().select(
        KEY, F.col("scored_at").alias("at"),
        F.struct("run_id", "model_version", "scored_at", LABEL, "prediction").alias("scored"))
    scored = F.col("scored").isNotNull()
    line = in_ranges(versions.unionByName(predictions, allowMissingColumns=True), KEY, ["at", scored, "scored"], path)
    ranges = Window.partitionBy(KEY).orderBy(PART)
    summaries = cut_keys(line, KEY, F.count("source").alias("n"), F.max("source").alias("last")).select(
        KEY, PART, F.max("last").over(ranges.rowsBetween(Window.unboundedPreceding, -1)).alias("source_before"),
        F.sum("n").over(ranges.rowsBetween(1, Window.unboundedFollowing)).alias("versions_after"))
    every = Window.partitionBy(KEY, PART)
    so_far = every.orderBy("at", scored).rowsBetween(Window.unboundedPreceding, 0)
    known = with_cut_keys(line, KEY, summaries, path).select(
        KEY, "scored", F.coalesce(F.last("source", ignorenulls=True).over(so_far), "source_before").alias("source"),
        (F.count("source").over(every) - F.count("source").over(so_far) + F.coalesce("versions_after", F.lit(0)))
        .alias("later_versions"))
    return known.where(scored).select(
        "scored.run_id", "scored.model_version", KEY, "scored.scored_at", f"scored.{LABEL}", "scored.prediction",
        F.col("source")[LOADED_AT].alias("source_ingested_at"), F.col("source")[LABEL].alias("source_class"),
        "later_versions")
