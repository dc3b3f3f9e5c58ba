"""How far the model's features have moved since the training window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnguard.operators.columns import FEATURES, TIME_SECONDS


def feature_drift(valid: DataFrame, train_window: tuple[int, int], later_window: tuple[int, int],
                  features: list[str] = FEATURES, steps: int = 1_000) -> DataFrame:
    """The largest gap between each feature's distributions in two windows of time_seconds (Kolmogorov-Smirnov).

    One pass over ``valid`` keeps a mergeable sketch for each feature and window.  The sketches give
    ``steps`` quantiles, and the gap between these is within 3 / ``steps`` of the true one.  Null when a window is empty.
    """
    t = F.col(TIME_SECONDS)
    windows = [(t >= start) & (t < end) for start, end in (train_window, later_window)]
    levels = F.array(*(F.lit(i / steps) for i in range(1, steps + 1)))
    names = F.array(*map(F.lit, features))
    sketches = valid.agg(
        *(F.count_if(inside).alias(f"n{w}") for w, inside in enumerate(windows)),
        *(F.percentile_approx(F.when(inside, F.col(c).cast("double")), levels, 10 * steps).alias(f"q{w}_{i}")
          for w, inside in enumerate(windows) for i, c in enumerate(features)))
    rows = sketches.select("n0", "n1", F.posexplode(F.array(*(
        F.struct(F.col(f"q0_{i}").alias("train"), F.col(f"q1_{i}").alias("later")) for i in range(len(features))))))
    values = rows.select("pos", "n0", "n1", F.explode_outer(F.concat(
        F.transform(F.coalesce("col.train", F.array()), lambda x: F.struct(x.alias("x"), F.lit(1).alias("side"))),
        F.transform(F.coalesce("col.later", F.array()), lambda x: F.struct(x.alias("x"), F.lit(-1).alias("side"))),
    )).alias("value"))
    up_to = Window.partitionBy("pos").orderBy("value.x").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    gaps = values.select("pos", "n0", "n1", F.abs(F.sum("value.side").over(up_to)).alias("gap"))
    drift = F.when((F.col("n0") > 0) & (F.col("n1") > 0), F.max("gap") / F.lit(float(steps)))
    return gaps.groupBy("pos", "n0", "n1").agg(drift.alias("drift")).select(
        (F.col("pos") + 1).alias("position"), F.get(names, F.col("pos")).alias("feature"),
        F.col("n0").alias("n_train"), F.col("n1").alias("n_later"), "drift")
