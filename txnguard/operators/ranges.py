"""Reading each key's rows in order when one key may hold a large share of all rows.

A window over a key puts all its rows into one task.  Here rows are dealt into ranges of the key and its order instead, so
a large key is cut into several ranges.  Windows run within a range, and the few keys that were cut get a summary of
each of their ranges, from which they learn what came before and what comes later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.session import join_path

#: The number of a row's range; ranges are in the order of their rows.
PART = "part"


def in_ranges(rows: DataFrame, key: str, order: list[str | Column], path: str) -> DataFrame:
    """Stores ``rows`` in ranges of ``key`` and ``order`` under ``path``, and returns them with their :data:`PART`."""
    stored = join_path(path, "rows")
    rows.repartitionByRange(key, *order).withColumn(PART, F.spark_partition_id()).write.parquet(stored)
    return rows.sparkSession.read.parquet(stored)


def cut_keys(ranged: DataFrame, key: str, *summary: Column) -> DataFrame:
    """``key``, :data:`PART` and the ``summary`` aggregates for each range of every key that lies in several ranges.

    Only a range's first and last key can go on in another range, so there are at most two rows for each range.
    """
    ends = ranged.groupBy(PART).agg(F.min(F.struct(key)).alias("first"), F.max(F.struct(key)).alias("last"))
    cut = (ends.select(F.explode(F.array_distinct(F.array("first", "last"))).alias("end"))
           .groupBy("end").count().where("count > 1").select("end"))
    return ranged.join(cut, F.struct(key) == F.col("end"), "left_semi").groupBy(key, PART).agg(*summary)


def with_cut_keys(ranged: DataFrame, key: str, summaries: DataFrame, path: str) -> DataFrame:
    """Adds the columns of ``summaries`` (``key``, :data:`PART` and more) to the rows of these ranges; null for other keys.

    The summaries are stored under ``path`` first, so that Spark knows how few they are when it plans the join.
    """
    stored = join_path(path, "cut-keys")
    summaries.withColumnsRenamed({key: "cut_key", PART: "cut_part"}).write.parquet(stored)
    found = ranged.sparkSession.read.parquet(stored)
    same = (F.col(PART) == F.col("cut_part")) & F.col(key).eqNullSafe(F.col("cut_key"))
    return ranged.join(found, same, "left").drop("cut_key", "cut_part")
