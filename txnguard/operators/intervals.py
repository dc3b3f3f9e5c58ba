"""Intervals for the six named metrics, by resampling.

A resample draws as many rows as a version has, with replacement.  The metrics depend only on how many rows fall into
each of the four confusion cells, and these numbers follow a multinomial distribution.  So resamples are drawn from the four
counts, exactly as if rows had been drawn one by one, and no row is read twice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.operators.metrics import METRIC_NAMES, VERSION, confusion_cells, metric_values

CELLS = ("tp", "fp", "fn", "tn")


def resampled_metrics(cells: tuple[int, int, int, int], draws: int, seed: int) -> np.ndarray:
    """The six metrics of each resample, one row for each; ``cells`` are tp, fp, fn and tn, not all zero."""
    n = sum(cells)
    tp, fp, fn, tn = np.random.default_rng(seed).multinomial(n, np.array(cells) / n, draws).T.astype(float)
    rates = [100.0 * tp / np.maximum(tp + other, 1.0) for other in (fp, fn)]
    return np.column_stack([100.0 * (tp + tn) / n, tp + fp + fn + tn, tp + fn, tp, *rates])


def metric_intervals(scores: DataFrame, level: float = 0.95, draws: int = 20_000, seed: int = 42) -> DataFrame:
    """model_version, metric, value, low, high: the metrics of :func:`~txnguard.operators.metrics.evaluation_metrics`, and
    between which values they lie in the middle ``level`` of all resamples.

    Every version's draws start from the same seed, so the same rows give the same intervals.  Without scored rows, low and high
    equal the value.
    """
    tails = [(1 - level) / 2, (1 + level) / 2]

    @F.pandas_udf("array<array<double>>")
    def interval(tp: pd.Series, fp: pd.Series, fn: pd.Series, tn: pd.Series) -> pd.Series:
        return pd.Series([np.quantile(resampled_metrics(cells, draws, seed), tails, axis=0, method="inverted_cdf").T.tolist()
                          if sum(cells) else None for cells in zip(tp, fp, fn, tn)])

    cells = confusion_cells(scores).withColumn("interval", interval(*CELLS))
    rows = []
    for i, (name, value) in enumerate(metric_values(*map(F.col, CELLS))):
        low, high = (F.coalesce(F.get(F.get("interval", F.lit(i)), F.lit(end)), value) for end in (0, 1))
        rows.append(F.struct(F.lit(name).alias("metric"), value.alias("value"), low.alias("low"), high.alias("high")))
    assert len(rows) == len(METRIC_NAMES)
    return cells.select(VERSION, F.inline(F.array(*rows)))
