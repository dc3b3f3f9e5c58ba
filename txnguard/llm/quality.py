"""Quality classifier learned from trusted good documents and unlabelled ones.

Each text is described by a few measures of its shape in any language: how its words repeat,
how long they are, how much of it is symbols, digits or fragments.  A small neural network
learns from documents that are known to be good and from documents of unknown quality, by
the non-negative unbiased risk of positive-unlabelled learning: with the share of good documents
among all, the risk on bad ones follows without a single bad example.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.staging import fold, read_table, stage

SYMBOLS = re.compile(r"[^\w\s.,;:!?'\"()-]")
SENTENCE_ENDS = re.compile(r"[.!?](?=\s|$)")
MEASURES = 14


def describe(text: str | None) -> list[float]:
    """The measures of one text, all of it; an empty text gives zeros."""
    words = (text or "").split()
    if not words:
        return [0.0] * MEASURES
    n, counts, lengths = len(words), Counter(words), np.fromiter(map(len, words), np.int32, len(words))
    lines = [line for line in text.split("\n") if line.strip()]
    symbols = SYMBOLS.findall(text)
    return [
        float(np.log1p(n)),
        len(counts) / n,
        sum(map(eq, words, words[1:])) / n,
        max(counts.values()) / n,
        float(lengths.mean()) / 10,
        float(lengths.std()) / 10,
        float((lengths <= 3).mean()),
        float((lengths == 1).mean()),
        min(len(symbols) / n, 4.0),
        len(set(symbols)) / 10,
        min(len(SENTENCE_ENDS.findall(text)) / n, 1.0),
        sum(map(str.istitle, words)) / n,
        sum(map(str.isdigit, words)) / n,
        len(set(lines)) / len(lines),
    ]


@dataclass(frozen=True)
class QualityModel:
    """A fitted network; ``center`` and ``scale`` standardise the measures."""

    center: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]

    def probability(self, measures: np.ndarray) -> np.ndarray:
        """The probability that each row of measures belongs to a good document."""
        w1, b1, w2, b2 = self.layers
        x = np.clip((measures - self.center) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-(np.maximum(x @ w1 + b1, 0) @ w2 + b2).clip(-30, 30)))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, center: np.ndarray,
                            scale: np.ndarray, hidden: int = 32, steps: int = 800, rate: float = 0.01,
                            decay: float = 1e-4, seed: int = 7) -> QualityModel:
    """Minimises the non-negative risk with logistic loss, in full batches, on measures less ``center`` by ``scale``.

    The risk of calling bad documents good is that of all unlabelled documents less the good ones'
    part, ``prior`` times their own; it cannot be below zero.  When the estimate is, the step only undoes that.
    """
    rng = np.random.default_rng(seed)
    layers = [rng.normal(0, np.sqrt(2 / MEASURES), (MEASURES, hidden)), np.zeros(hidden),
              rng.normal(0, np.sqrt(2 / hidden), hidden), np.zeros(1)]
    x = np.clip((np.vstack([good, unlabelled]) - center) / scale, -8, 8)
    is_good = np.arange(len(x)) < len(good)
    first, second = [np.zeros_like(a) for a in layers], [np.zeros_like(a) for a in layers]
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = layers
        inner = np.maximum(x @ w1 + b1, 0)
        out = (inner @ w2 + b2).clip(-30, 30)
        p = 1 / (1 + np.exp(-out))
        as_bad = np.where(is_good, -prior / len(good), 1 / len(unlabelled))  # weights of the loss log(1 + e^out)
        slope = as_bad * p
        if (as_bad * np.logaddexp(0, out)).sum() >= 0:
            slope = slope + np.where(is_good, prior / len(good), 0.0) * (p - 1)
        else:
            slope = -slope
        back = np.outer(slope, w2) * (inner > 0)
        gradients = [x.T @ back, back.sum(0), inner.T @ slope, np.array([slope.sum()])]
        for i, g in enumerate(gradients):
            g = g + decay * layers[i]
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            layers[i] = layers[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(center, scale, tuple(layers))


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, sample: int = 8_000) -> QualityModel | None:
    """Learns from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 for good documents).

    The network learns from at most ``sample`` trusted documents and as many others of ``labels``, whose labels it is not
    told; both are those first in hash order.  The mean and spread of each measure are those of all ``docs``.  No row of
    fold 0 is used.  The share of good documents is estimated from all other labels.  Returns None when no trusted
    document is found.
    """
    known = labels.where((fold("doc_id", folds) != 0) & F.col("quality").isNotNull())
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    first = lambda ids: ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    trusted = first(known.where("quality = 1").select("doc_id").distinct()).withColumn("trusted", F.lit(True))
    others = first(labels.where(fold("doc_id", folds) != 0).select("doc_id").distinct()).withColumn("trusted", F.lit(False))
    chosen = stage(trusted.unionByName(others).withColumnRenamed("doc_id", "chosen_id"), "quality-sample")
    measures = F.pandas_udf(lambda texts: pd.Series([describe(t) for t in texts]), "array<double>")
    rows = (docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("chosen_id"))
            .select("trusted", "doc_id", measures("text").alias("measures")).collect())  # at most 2 * sample rows
    rows.sort(key=lambda r: (r.trusted, r.doc_id, r.measures))
    good, unlabelled = (np.array([r.measures for r in rows if r.trusted == t]) for t in (True, False))
    if not len(good) or not len(unlabelled):
        return None
    each = [F.col("measures")[i] for i in range(MEASURES)]
    spread = docs.select(measures("text").alias("measures")).agg(*map(F.avg, each), *map(F.stddev_pop, each)).first()
    center, scale = np.array(spread).round(9).reshape(2, MEASURES)  # rounded, as sums depend on the order of rows
    return fit_positive_unlabelled(good, unlabelled, prior, center, scale + 1e-6)


def quality_score(model: QualityModel | None, text: str) -> Column:
    """The probability that a text is good; 1 for every text when there is no model."""
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.array([describe(t) for t in texts]).reshape(-1, MEASURES)))

    return score(text)


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) that score ``least`` or more.  Empty texts are scored like any other."""
    return docs.where(quality_score(fit_quality(docs, labels), "text") >= least)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table, learned from ``labels``: doc_id, held_out, score, predicted."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
