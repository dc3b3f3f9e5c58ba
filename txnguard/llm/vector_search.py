"""Exact top-k search by inner product, with score bounds (MaxScore).

Vectors are turned into integers, and each dimension counts as a query term.  In a shard, a term cannot add more
to a score than its bound.  Once k scores are known, terms whose bounds together stay below the lowest of them
are non-essential: all vectors are scored on the essential terms, and only those that can still compete on the others.
"""

from __future__ import annotations

from heapq import nsmallest

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnguard.llm.staging import read_table, stage


def quantized(vectors: DataFrame, levels: int = 256) -> DataFrame:
    """(vec_id, terms): each component x of ``embedding`` as floor(levels * x).

    Vectors that are null, or hold a null or non-finite component, are left out, and so are rows without an id.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    terms = F.transform("embedding", lambda x: F.floor(levels * x.cast("double")).cast("long"))
    return vectors.where(F.col("vec_id").isNotNull() & usable).select("vec_id", terms.alias("terms"))


def _matrix(terms: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; missing dimensions are zero."""
    out = np.zeros((len(terms), width), np.int64)
    for i, values in enumerate(terms):
        out[i, :len(values)] = values
    return out


def top_k(query: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, skip: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the k best rows of ``vectors``, which are in the order that breaks ties.

    ``low`` and ``high`` are the least and greatest value of each column, and rows in ``skip`` take no part.
    """
    bounds = np.maximum(query * low, query * high)
    order = np.argsort(-np.abs(query) * (high - low), kind="stable")
    rows = np.flatnonzero(~skip)
    lead = order[:len(order) // 4 + 1]
    partial = vectors[:, lead] @ query[lead]
    if len(rows) > 4 * k:  # the best on the leading terms give a first threshold
        likely = rows[np.argpartition(-partial[rows], 4 * k - 1)[:4 * k]]
        threshold = np.partition(vectors[likely] @ query, -k)[-k]
        left = np.cumsum(bounds[order][::-1])[::-1]  # the most that each term and all later ones can add
        essential = max(int((left >= threshold).sum()), len(lead))
        rest = order[len(lead):essential]
        scores = partial + vectors[:, rest] @ query[rest] if len(rest) else partial
        scores = scores[rows]
        for start in range(essential, len(order), 8):
            able = scores + left[start] >= threshold
            rows, terms = rows[able], order[start:start + 8]
            scores = scores[able] + vectors[np.ix_(rows, terms)] @ query[terms]
    else:
        scores = vectors[rows] @ query
    best = np.lexsort((rows, -scores))[:k]
    return rows[best], scores[best]


def search(queries: DataFrame, vectors: DataFrame, k: int = 5, shard_rows: int = 50_000,
           block_rows: int = 10_000) -> DataFrame:
    """The ``k`` best of ``vectors`` (vec_id, terms) for each of ``queries``, equal scores by smaller id.

    A vector with the query's own id is not returned.  Rows with the same id are one query, or one match, with the
    best score that any of them reaches, so no match takes two ranks.  Shards of vectors meet blocks of queries, both of
    bounded size, and the best of each shard are merged.  There are more and smaller shards where that keeps all cores busy.
    Returns query_id, rank, vec_id, score.
    """
    rows, blocks = vectors.count(), max(1, -(-queries.count() // block_rows))
    tasks = 3 * vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(1, -(-rows // shard_rows), min(-(-tasks // blocks), rows // 1_000))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sharded = vectors.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
                             every(blocks).alias("part"))
    asked = queries.distinct().select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("part"),
                           every(shards).alias("shard"))

    def find(query: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        best: dict[int, dict[int, int]] = {}
        if len(query) and len(shard):
            shard = shard.sort_values("vec_id", kind="stable")
            width = max(map(len, [*query["terms"], *shard["terms"]]))
            ids, rows = shard["vec_id"].to_numpy(), _matrix(shard["terms"], width)
            low, high = rows.min(0), rows.max(0)
            copies = int(np.unique(ids, return_counts=True)[1].max())  # so many places can go to one id
            for query_id, terms in zip(query["vec_id"], _matrix(query["terms"], width)):
                found, scores = top_k(terms, rows, low, high, ids == query_id, k * copies)
                scored = best.setdefault(query_id, {})
                for vec_id, score in zip(ids[found].tolist(), scores.tolist()):
                    scored[vec_id] = max(score, scored.get(vec_id, score))
        out = [(query_id, *match) for query_id, scored in best.items()
               for match in nsmallest(k, scored.items(), key=lambda match: (-match[1], match[0]))]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    found = asked.groupBy("shard", "part").cogroup(sharded.groupBy("shard", "part")).applyInPandas(
        find, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches in the whole ``embeddings`` table for each vector whose id is divisible by 50."""
    vectors = stage(quantized(read_table(spark, tables_dir, "embeddings")), "vectors")
    return search(vectors.where("vec_id % 50 = 0"), vectors)
