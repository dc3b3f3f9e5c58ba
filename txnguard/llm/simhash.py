"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint has a bit set when more than half of its
shingles' hashes have it set.  Documents whose fingerprints differ in a few bits
are linked, and linked documents form groups.

Links are found by the generalised pigeonhole principle.  The 64 bits are cut
into parts, and each part gets a threshold of its own, so that two fingerprints
within the allowed distance must be within the threshold in at least one part.
Bits that vary together share a part, and the thresholds are those with the
fewest expected candidates.  Every fingerprint looks up the values near its own in
each part and checks what it finds.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.components import connected_components
from txnguard.llm.staging import keep_rows, read_table, stage, text_digest

BITS = 64


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit integer.

    A-Z are lower-cased, words are split at ASCII white space, and a shingle is a
    run of words joined by single spaces.  A text with fewer words is one shingle,
    and a text without words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = (xxhash.xxh64_intdigest(s, 42) for s in shingles)
    count, ones = 0, np.zeros(BITS, np.int64)
    while len(block := np.fromiter(itertools.islice(hashes, 65_536), "<u8")):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
        count += len(block)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, digest, fingerprint) of every row of ``docs`` (doc_id, text); digest is the text's SHA-256."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", text_digest("text").alias("digest"), fingerprint("text").alias("fingerprint"))


def _mask(bits: tuple[int, ...]) -> int:
    """A signed 64-bit integer with these bits set."""
    return int(np.bitwise_or.reduce([np.uint64(1) << np.uint64(b) for b in bits] or [np.uint64(0)]).astype(np.int64))


def _flips(bits: tuple[int, ...], most: int) -> list[int]:
    """Masks that change up to ``most`` of ``bits``."""
    return [_mask(chosen) for k in range(most + 1) for chosen in itertools.combinations(bits, k)]


def bit_statistics(points: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j both set, for all i and j, as a 64 x 64 matrix."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        together = np.zeros((BITS, BITS))
        for batch in batches:
            raw = np.ascontiguousarray(batch["fingerprint"].to_numpy("<i8")).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            together += bits.T @ bits
        yield pd.DataFrame({"cell": range(BITS * BITS), "n": together.ravel()})

    cells = points.select("fingerprint").mapInPandas(count, "cell int, n double").groupBy("cell").agg(F.sum("n"))
    counts = np.zeros(BITS * BITS)
    for cell, n in cells.collect():  # 4096 sums, however many fingerprints there are
        counts[cell] = n
    return counts.reshape(BITS, BITS)


def correlated_parts(together: np.ndarray, total: int, parts: int) -> list[tuple[int, ...]]:
    """Cuts the bits into ``parts`` of nearly equal width, bits that vary together sharing a part."""
    mean = np.diag(together) / max(total, 1)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    related = np.abs(together / max(total, 1) - np.outer(mean, mean)) / np.outer(spread, spread)
    left, out = set(range(BITS)), []
    for i in range(parts):
        width = (BITS - sum(map(len, out))) // (parts - i)
        part = [min(left)]
        left.discard(part[0])
        while len(part) < width:
            part.append(max(sorted(left), key=lambda b: related[b, part].sum()))
            left.discard(part[-1])
        out.append(tuple(sorted(part)))
    return out


def allocate_thresholds(costs: list[list[float]], max_bits: int) -> tuple[float, list[int]]:
    """The cheapest thresholds, one for each part, that no pair within ``max_bits`` can escape.

    ``costs[i][t + 1]`` is the cost of part i at threshold t; -1 leaves a part out.  The
    thresholds must sum to ``max_bits - parts + 1``.  Dynamic programming over the parts.
    """
    best = {0: (0.0, [])}
    for part in costs:
        grown: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, own in enumerate(part, -1):
                if spent + t not in grown or cost + own < grown[spent + t][0]:
                    grown[spent + t] = (cost + own, [*chosen, t])
        best = grown
    return best[max_bits - len(costs) + 1]


def probing_plan(points: DataFrame, max_bits: int) -> list[tuple[tuple[int, ...], int]]:
    """The parts to look up, each with its threshold, by estimated numbers of lookups and candidates.

    The estimates rest on all fingerprints: how often two of them agree in a part
    is counted, and how much more often they nearly agree follows from each bit's mean.
    Few fingerprints get many narrow parts, and many get few wide ones.
    """
    total = points.count()
    together = bit_statistics(points)
    mean = np.diag(together) / max(total, 1)
    options = [correlated_parts(together, total, n) for n in range(2, max_bits + 2)] or [[tuple(range(BITS))]]
    every = [part for option in options for part in option]
    values = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(_mask(part))) for part in every))
    sizes = points.select(F.posexplode(values).alias("part", "value")).groupBy("part", "value").count()
    equal = dict(sizes.groupBy("part").agg(F.sum(F.col("count").cast("double") ** 2)).collect())

    def cost(i: int, threshold: int) -> float:
        part = every[i]
        more = sum(1 / (mean[b] ** 2 + (1 - mean[b]) ** 2) - 1 for b in part)
        lookups = sum(math.comb(len(part), k) for k in range(threshold + 1))
        return total * lookups + equal.get(i, 0.0) * sum(more**k / math.factorial(k) for k in range(threshold + 1))

    plans, first = [], 0
    for option in options:
        ids = range(first, first + len(option))
        first += len(option)
        price, chosen = allocate_thresholds([[0.0, *(cost(i, t) for t in range(max_bits + 1))] for i in ids], max_bits)
        plans.append((price, [(part, t) for part, t in zip(option, chosen) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _lookups(points: DataFrame, plan: list[tuple[tuple[int, ...], int]], near: bool) -> DataFrame:
    """(part, value, fingerprint) of each fingerprint's own value in every part, or of all it looks up."""
    keys = F.array(*(
        F.struct(F.lit(i).alias("part"),
                 F.col("fingerprint").bitwiseAND(F.lit(_mask(part))).bitwiseXOR(F.lit(flip)).alias("value"))
        for i, (part, threshold) in enumerate(plan) for flip in _flips(part, threshold if near else 0)))
    return points.select(F.explode(keys).alias("key"), "fingerprint").select("key.*", "fingerprint")


def _crowded_links(points: DataFrame, max_bits: int) -> DataFrame:
    """All links among ``points``, found without comparing pairs.

    Two fingerprints are within 2r bits exactly if some value is within r bits of both.
    So each is listed under every value that near; one value has few such neighbours, however
    many fingerprints there are.  For an odd distance, one more bit is left out of the comparison.
    """
    flips = F.array(*map(F.lit, _flips(tuple(range(BITS)), max_bits // 2)))
    left_out = F.array(*(F.lit(_mask((b,))) for b in range(BITS))) if max_bits % 2 else F.array(F.lit(0).cast("long"))
    near = (points.select("fingerprint", F.explode(left_out).alias("out"))
            .select("fingerprint", "out", F.explode(flips).alias("flip"))
            .select("fingerprint", "out", F.col("fingerprint").bitwiseXOR(F.col("flip"))
                    .bitwiseAND(F.bitwise_not("out")).alias("value")))
    met = near.groupBy("out", "value").agg(F.collect_set("fingerprint").alias("met")).where(F.size("met") > 1)
    return met.select(F.explode("met").alias("a"), F.array_min("met").alias("b")).where("a != b").distinct()


def near_links(points: DataFrame, max_bits: int = 2, crowd: int = 64) -> DataFrame:
    """Links (a, b) that connect all ``points`` (fingerprint, distinct) within ``max_bits`` of each other.

    A value that more than ``crowd`` fingerprints share in a part is not compared pair by
    pair; the fingerprints that look it up are linked by :func:`_crowded_links` instead,
    which is as exact.
    """
    if max_bits == 0:
        return points.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    plan = probing_plan(points, max_bits)
    posted, looked_up = _lookups(points, plan, near=False), _lookups(points, plan, near=True)
    crowded = stage(posted.groupBy("part", "value").count().where(F.col("count") > crowd).drop("count"), "crowded")
    found = (looked_up.withColumnRenamed("fingerprint", "a")
             .join(posted.join(crowded, ["part", "value"], "left_anti").withColumnRenamed("fingerprint", "b"),
                   ["part", "value"])
             .where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
             .select("a", "b").distinct())
    dense = looked_up.join(crowded, ["part", "value"], "left_semi").select("fingerprint").distinct()
    return found.unionByName(_crowded_links(dense, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of near-duplicate documents.

    ``docs`` has (doc_id, text).  Null and empty texts have the fingerprint 0 and are linked
    like any other.  Returns (doc_id, digest, fingerprint, component_id) for every row, repeated rows
    included; component_id is the smallest doc_id that links can reach (null only if all are null).
    """
    prints = stage(fingerprints(docs, shingle_words), "fingerprints")
    points = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "points")
    roots = connected_components(near_links(points.select("fingerprint"), max_bits))
    rooted = points.join(roots, points["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stage(rooted.join(named, "root").select("fingerprint", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select("doc_id", "digest", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the document with the smallest id stays.

    In a group of null ids only, the one with the smallest text digest stays.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    group = F.coalesce(F.col("component_id").cast("string"), F.hex("fingerprint"))
    return keep_rows(docs, found.groupBy(group).agg(F.min(order).alias("first")).select("first.*"))


def hexadecimal(fingerprint: str) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: doc_id, fingerprint (hex), component_id."""
    found = near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", hexadecimal("fingerprint").alias("fingerprint"), "component_id")
