"""Evaluation of exported predictions (``model_scores``) for reports and dashboards.

Every report here is one or two aggregations:

* exact repeats are removed with a hash aggregate on all columns, which
  combines repeats on the map side before the shuffle;
* the per-version statistics are then a single aggregate of conditional
  counts.  Only a handful of model versions exist, but the aggregate is
  computed partially on every partition first, so a version that holds most
  rows never becomes one hot task;
* long-form outputs (four confusion cells, six metrics, nineteen thresholds)
  are produced by an in-row unpivot of that one aggregate row, not by joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION = "model_version"
ACTUAL = "class"
PREDICTED = "prediction"
PROBABILITY = "fraud_probability"

DEFAULT_BAND_EDGES = (10.0, 50.0, 100.0, 250.0)
DEFAULT_THRESHOLDS = tuple(k / 20 for k in range(1, 20))
# The job's six metric names, in the order it writes them.
METRIC_NAMES = [
    "Accuracy",
    "Total Transactions Processed",
    "Actual Frauds in Test Set",
    "Frauds Correctly Detected",
    "Precision_Estimate",
    "Recall_Estimate",
]


def _c(name: str) -> Column:
    return F.col(name)


def is_binary(c: Column) -> Column:
    return c.isNotNull() & c.isin(0.0, 1.0)


OUTCOMES = ("frauds", "normal", "correct", "flagged", "detected")


def filter_outcomes(df: DataFrame, outcome: str, actual: str = ACTUAL, predicted: str = PREDICTED) -> DataFrame:
    """Rows of one outcome: frauds (label 1), normal (label 0), correct (label
    equals prediction), flagged (prediction 1) or detected (both 1).  A null
    label or prediction never matches."""
    a, p = _c(actual), _c(predicted)
    conditions = {
        "frauds": a == 1.0,
        "normal": a == 0.0,
        "correct": a == p,
        "flagged": p == 1.0,
        "detected": (a == 1.0) & (p == 1.0),
    }
    if outcome not in conditions:
        raise ValueError(f"outcome must be one of {OUTCOMES}")
    return df.where(conditions[outcome])


def scored_rows(scores: DataFrame, actual: str = ACTUAL, predicted: str = PREDICTED) -> DataFrame:
    """Distinct rows whose label and prediction are each 0.0 or 1.0."""
    return scores.where(is_binary(_c(actual)) & is_binary(_c(predicted))).dropDuplicates()


def confusion_counts(actual: str = ACTUAL, predicted: str = PREDICTED) -> list[Column]:
    a, p = _c(actual), _c(predicted)
    return [
        F.count_if((a == 1.0) & (p == 1.0)).alias("tp"),
        F.count_if((a == 0.0) & (p == 1.0)).alias("fp"),
        F.count_if((a == 1.0) & (p == 0.0)).alias("fn"),
        F.count_if((a == 0.0) & (p == 0.0)).alias("tn"),
    ]


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double") * 100.0, denominator.cast("double"))


def confusion_cells(scores: DataFrame, group: tuple[str, ...] = (VERSION,),
                    actual: str = ACTUAL, predicted: str = PREDICTED) -> DataFrame:
    """(group..., tp, fp, fn, tn) over distinct rows; a group without a scored row has four zeros."""
    return scores.dropDuplicates().groupBy(*group).agg(*confusion_counts(actual, predicted))


def confusion_matrix(scores: DataFrame, group: tuple[str, ...] = (VERSION,),
                     actual: str = ACTUAL, predicted: str = PREDICTED) -> DataFrame:
    """Four rows per group, one per (actual, predicted) cell, zeros included."""
    return matrix_rows(confusion_cells(scores, group, actual, predicted), group)


def matrix_rows(cells: DataFrame, group: tuple[str, ...] = (VERSION,)) -> DataFrame:
    """The confusion matrix in long form, from its four counts."""
    grid = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), _c(name).alias("n"))
        for a, p, name in [(1.0, 1.0, "tp"), (0.0, 1.0, "fp"), (1.0, 0.0, "fn"), (0.0, 0.0, "tn")]
    ])
    return cells.select(*group, F.inline(grid))


def metric_values(tp: Column, fp: Column, fn: Column, tn: Column) -> list[tuple[str, Column]]:
    """The job's six metrics from the four cells.

    Accuracy is null when nothing was scored; precision and recall are 0.0
    when no fraud was caught, as the job reports them.
    """
    total = tp + fp + fn + tn
    caught = tp > 0
    return [
        ("Accuracy", pct(tp + tn, total)),
        ("Total Transactions Processed", total.cast("double")),
        ("Actual Frauds in Test Set", (tp + fn).cast("double")),
        ("Frauds Correctly Detected", tp.cast("double")),
        ("Precision_Estimate", F.when(caught, pct(tp, tp + fp)).otherwise(F.lit(0.0))),
        ("Recall_Estimate", F.when(caught, pct(tp, tp + fn)).otherwise(F.lit(0.0))),
    ]


def metrics_long(cells: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """(group..., metric, value): six rows per row of ``cells``."""
    values = metric_values(_c("tp"), _c("fp"), _c("fn"), _c("tn"))
    rows = F.array(*[F.struct(F.lit(name).alias("metric"), v.alias("value")) for name, v in values])
    return cells.select(*group, F.inline(rows))


def evaluation_metrics(scores: DataFrame, group: tuple[str, ...] = (VERSION,),
                       actual: str = ACTUAL, predicted: str = PREDICTED) -> DataFrame:
    return metrics_long(confusion_cells(scores, group, actual, predicted), group)


def kpi_columns() -> list[Column]:
    tp, fp, fn, tn = _c("tp"), _c("fp"), _c("fn"), _c("tn")
    n = tp + fp + fn + tn
    return [
        n.alias("n"), (tp + fn).alias("frauds"), (tp + fp).alias("flagged"),
        tp, fp, fn, tn,
        pct(tp + tn, n).alias("accuracy_pct"),
        pct(tp, tp + fn).alias("detection_rate_pct"),
        pct(fp, fp + tn).alias("false_positive_rate_pct"),
    ]


def kpi_summary(scores: DataFrame, group: tuple[str, ...] = (VERSION,)) -> DataFrame:
    """Dashboard headline per group: totals, accuracy, detection and false-positive rates."""
    cells = confusion_cells(scores, group)
    return cells.select(*group, *kpi_columns())


def band_label(amount: Column, edges: tuple[float, ...] = DEFAULT_BAND_EDGES) -> Column:
    """'under e0', '[e0, e1)', ..., 'eN and over'; null amount gives null."""
    if list(edges) != sorted(edges) or not edges:
        raise ValueError("edges must be a non-empty ascending sequence")

    def fmt(x: float) -> str:
        return f"{x:g}"

    expr = F.when(amount.isNull(), F.lit(None).cast("string"))
    expr = expr.when(amount < edges[0], F.lit(f"under {fmt(edges[0])}"))
    for lo, hi in zip(edges, edges[1:]):
        expr = expr.when(amount < hi, F.lit(f"[{fmt(lo)}, {fmt(hi)})"))
    return expr.otherwise(F.lit(f"{fmt(edges[-1])} and over"))


def fraud_by_amount_range(scores: DataFrame, edges: tuple[float, ...] = DEFAULT_BAND_EDGES,
                          group: tuple[str, ...] = (VERSION,), amount: str = "amount") -> DataFrame:
    """Per group and amount band: rows, frauds, detections and false alarms."""
    return count_by_amount_range(scored_rows(scores), edges, group, amount)


def count_by_amount_range(scored: DataFrame, edges: tuple[float, ...] = DEFAULT_BAND_EDGES,
                          group: tuple[str, ...] = (VERSION,), amount: str = "amount") -> DataFrame:
    """The same for rows that are distinct and scored already."""
    rows = scored.withColumn("band", band_label(_c(amount), edges))
    a, p = _c(ACTUAL), _c(PREDICTED)
    return rows.groupBy(*group, "band").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(a == 1.0).alias("frauds"),
        F.count_if((a == 1.0) & (p == 1.0)).alias("detected"),
        F.count_if((a == 0.0) & (p == 1.0)).alias("false_alarms"),
    )


def latest_score_per_txn(scores: DataFrame, cols: list[str], group: tuple[str, ...] = (VERSION,),
                         key: str = "txn_id", order: str = "scored_at") -> DataFrame:
    """Per (group, key) the named columns of the row with the latest ``order``.

    Exact repeats need no separate pass: they tie on every column, so the
    maximum picks the same values whichever copy wins.
    """
    latest = F.max(F.struct(_c(order), *[_c(c) for c in cols])).alias("_latest")
    return (scores.groupBy(*group, key).agg(latest)
                  .select(*group, key, *[F.col(f"_latest.{c}").alias(c) for c in cols]))


def flagged_transactions(scores: DataFrame) -> DataFrame:
    """Per version the transactions flagged as fraud, with the outcome."""
    flagged = scores.where(_c(PREDICTED) == 1.0)
    latest = latest_score_per_txn(flagged, [ACTUAL, "amount", PROBABILITY])
    outcome = (F.when(_c(ACTUAL) == 1.0, "detected")
                .when(_c(ACTUAL) == 0.0, "false_alarm")
                .when(_c(ACTUAL).isNull(), "unknown")
                .otherwise("unknown"))
    return latest.select(VERSION, "txn_id", "amount", PROBABILITY, outcome.alias("outcome"))


def threshold_sweep(scores: DataFrame, thresholds: tuple[float, ...] = DEFAULT_THRESHOLDS,
                    group: tuple[str, ...] = (VERSION,)) -> DataFrame:
    """Per group and threshold: alerts raised, caught and false, precision and recall.

    All thresholds are counted in one pass (two conditional counts each),
    then unpivoted; rows are never replicated per threshold.
    """
    rows = (scores.where(is_binary(_c(ACTUAL)) & _c(PROBABILITY).isNotNull())
                  .dropDuplicates())
    a, p = _c(ACTUAL), _c(PROBABILITY)
    aggs = [F.count_if(a == 1.0).alias("positives")]
    for i, t in enumerate(thresholds):
        aggs += [F.count_if(p >= t).alias(f"f{i}"), F.count_if((p >= t) & (a == 1.0)).alias(f"t{i}")]
    counts = rows.groupBy(*group).agg(*aggs)
    sweep = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), _c(f"f{i}").alias("flagged"),
                 _c(f"t{i}").alias("tp"))
        for i, t in enumerate(thresholds)
    ])
    return (counts.select(*group, "positives", F.inline(sweep))
                  .select(*group, "threshold", "flagged", "tp",
                          (_c("flagged") - _c("tp")).alias("fp"),
                          pct(_c("tp"), _c("flagged")).alias("precision_pct"),
                          pct(_c("tp"), _c("positives")).alias("recall_pct")))


def probability_calibration(scores: DataFrame, buckets: int = 10,
                            group: tuple[str, ...] = (VERSION,)) -> DataFrame:
    """Per group and probability bucket: rows, frauds, mean probability, fraud rate."""
    p = _c(PROBABILITY)
    rows = (scores.where(is_binary(_c(ACTUAL)) & p.isNotNull() & ~F.isnan(p)
                         & (p >= 0.0) & (p <= 1.0))
                  .dropDuplicates())
    bucket = F.least(F.floor(p * buckets), F.lit(buckets - 1)).cast("int")
    return (rows.groupBy(*group, bucket.alias("bucket"))
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(_c(ACTUAL) == 1.0).alias("frauds"),
                     F.avg(p).alias("mean_probability"))
                .withColumn("fraud_rate", _c("frauds") / _c("n")))


def ab_model_comparison(scores: DataFrame, first: str, second: str) -> DataFrame:
    """Both versions evaluated on the transactions that both scored.

    One shuffle by transaction: per txn_id the latest scored row of each
    version is taken with a conditional maximum, transactions missing either
    version drop out, and one global aggregate counts both versions' cells
    against the first version's label.
    """
    rows = scored_rows(scores.where(_c(VERSION).isin(first, second)))

    def latest(version: str) -> Column:
        return F.max(F.when(_c(VERSION) == version,
                            F.struct(_c("scored_at"), _c(ACTUAL), _c(PREDICTED))))

    paired = (rows.groupBy("txn_id")
                  .agg(latest(first).alias("a"), latest(second).alias("b"))
                  .where(_c("a").isNotNull() & _c("b").isNotNull()))
    y = _c(f"a.{ACTUAL}")
    aggs = []
    for tag, pred in (("a", _c(f"a.{PREDICTED}")), ("b", _c(f"b.{PREDICTED}"))):
        aggs += [
            F.count_if((y == 1.0) & (pred == 1.0)).alias(f"{tag}_tp"),
            F.count_if((y == 0.0) & (pred == 1.0)).alias(f"{tag}_fp"),
            F.count_if((y == 1.0) & (pred == 0.0)).alias(f"{tag}_fn"),
            F.count_if((y == 0.0) & (pred == 0.0)).alias(f"{tag}_tn"),
        ]
    counts = paired.agg(*aggs)
    both = F.array(*[
        F.struct(F.lit(v).alias(VERSION), _c(f"{t}_tp").alias("tp"), _c(f"{t}_fp").alias("fp"),
                 _c(f"{t}_fn").alias("fn"), _c(f"{t}_tn").alias("tn"))
        for v, t in ((first, "a"), (second, "b"))
    ])
    tp, fp, fn, tn = _c("tp"), _c("fp"), _c("fn"), _c("tn")
    return (counts.select(F.inline(both))
                  .select(VERSION, (tp + fp + fn + tn).alias("n"), tp, fp, fn, tn,
                          pct(tp, tp + fn).alias("detection_rate_pct"),
                          pct(fp, fp + tn).alias("false_positive_rate_pct")))


def rescore_with_corrected_labels(scores: DataFrame, current_labels: DataFrame,
                                  key: str = "txn_id") -> DataFrame:
    """Exported predictions judged against the latest corrected label.

    ``current_labels`` holds one row per key with column ``current_class``
    (already partitioned by the key, which the join reuses).  The scores are
    de-duplicated with a map-side partial aggregate first and then shuffled
    by key into a sort-merge join, where adaptive execution can split a key
    that holds a large share of the scores.
    """
    rows = scores.where(is_binary(_c(PREDICTED))).dropDuplicates()
    joined = rows.join(current_labels.where(_c("current_class").isNotNull()), key, "inner")
    y, p = _c("current_class").cast("double"), _c(PREDICTED)
    stored = _c(ACTUAL)
    return (joined.groupBy(VERSION)
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(stored.isNull() | (stored != y)).alias("changed"),
                       F.count_if((y == 1.0) & (p == 1.0)).alias("tp"),
                       F.count_if((y == 0.0) & (p == 1.0)).alias("fp"),
                       F.count_if((y == 1.0) & (p == 0.0)).alias("fn"),
                       F.count_if((y == 0.0) & (p == 0.0)).alias("tn"))
                  .select(VERSION, "n", "changed", "tp", "fp", "fn", "tn",
                          pct(_c("tp"), _c("tp") + _c("fp")).alias("precision_pct"),
                          pct(_c("tp"), _c("tp") + _c("fn")).alias("recall_pct")))


def scores_quality_check(scores: DataFrame, group: tuple[str, ...] = ("run_id", VERSION)) -> DataFrame:
    """Per run and version: stored rows, repeats, nulls, bad labels and probabilities.

    Rows are first grouped on all columns (repeats collapse map-side with a
    copy count); every statistic is then a sum weighted by that count.
    """
    copies = scores.groupBy(*scores.columns).agg(F.count(F.lit(1)).alias("_copies"))
    w = _c("_copies")

    def count_when(cond: Column) -> Column:
        return F.sum(F.when(cond, w).otherwise(F.lit(0)))

    a, p, prob = _c(ACTUAL), _c(PREDICTED), _c(PROBABILITY)
    bad_label = (a.isNotNull() & ~a.isin(0.0, 1.0)) | (p.isNotNull() & ~p.isin(0.0, 1.0))
    bad_prob = prob.isNotNull() & (F.isnan(prob) | (prob < 0.0) | (prob > 1.0))
    inconsistent = prob.isNotNull() & ((p == 1.0) != (prob > 0.5))
    return copies.groupBy(*group).agg(
        F.sum(w).alias("rows"),
        F.sum(w - 1).alias("repeated_rows"),
        count_when(a.isNull()).alias("null_class"),
        count_when(_c("amount").isNull()).alias("null_amount"),
        count_when(_c("time_seconds").isNull()).alias("null_time"),
        count_when(prob.isNull()).alias("null_probability"),
        count_when(bad_label).alias("bad_label"),
        count_when(bad_prob).alias("bad_probability"),
        count_when(inconsistent).alias("inconsistent"),
    )


def score_drift_by_day(scores: DataFrame) -> DataFrame:
    """Per version and UTC scoring day over distinct rows: rows, mean fraud
    probability (rows with one), and the share flagged as fraud.  A version
    whose daily means or flagged share move is drifting between runs."""
    rows = scores.dropDuplicates()
    p = _c(PROBABILITY)
    day_us = F.lit(86_400_000_000)
    day = F.date_from_unix_date(F.floor(F.unix_micros(_c("scored_at")) / day_us).cast("int"))
    usable = F.when(p.isNotNull() & ~F.isnan(p), p)
    return (rows.groupBy(VERSION, day.alias("scored_date"))
                .agg(F.count(F.lit(1)).alias("n"),
                     F.avg(usable).alias("mean_probability"),
                     F.count_if(_c(PREDICTED) == 1.0).alias("flagged"))
                .withColumn("flagged_pct", pct(_c("flagged"), _c("n"))))


def merchant_detection_report(scores: DataFrame, merchants: DataFrame, key: str = "txn_id",
                              merchant: str = "merchant_id") -> DataFrame:
    """Per model version and merchant: scored rows, frauds, detections, false
    alarms, detection rate and false-positive rate.

    ``merchants`` holds one row per key with its merchant (the current
    transaction's).  Scored rows whose key has no merchant are left out.
    The join is on the transaction key, which no merchant skews; the
    per-merchant counts are aggregated partially before their shuffle, so
    a merchant holding a large share of rows is reduced on every partition.
    """
    rows = scored_rows(scores).join(merchants.select(key, merchant), key, "inner")
    cells = rows.groupBy(VERSION, merchant).agg(*confusion_counts())
    tp, fp, fn, tn = _c("tp"), _c("fp"), _c("fn"), _c("tn")
    return cells.select(VERSION, merchant, (tp + fp + fn + tn).alias("n"), (tp + fn).alias("frauds"),
                        tp.alias("detected"), fp.alias("false_alarms"),
                        pct(tp, tp + fn).alias("detection_rate_pct"),
                        pct(fp, fp + tn).alias("false_positive_rate_pct"))
