"""Mixing sources to target weights.

The words of each source are counted, every source gets a share of all words by
its weight, and its documents are repeated or thinned to meet that share: each
document is taken ``floor(rate)`` times, and once more with a probability equal
to the rate's fraction.  The draw is a hash of the document's id, so reruns agree.
In a small source one long document can decide, so every source gets the seed, out of many, whose
draws come nearest to its share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnguard.llm.staging import WORD, free_name, read_table, stage


def word_count(text: str) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """How many words the mix takes from each source.

    ``sizes`` has (source, size), one row per document.  Sources in code point
    order, null last, get the ``weights`` in turn and share the sum of all sizes
    by them.  No target exceeds ``max_repeats`` times its source's size; what is
    cut off goes to the other sources by weight, until none is above its limit.

    Returns (source, source_size, target), one row per source.  Sources without
    words have the target 0; an empty table gives no rows.  The windows run over
    this summed table, never over documents.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = (F.row_number().over(in_turn) - 1) % len(weights) + 1
    limits = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
        .withColumn("limit", max_repeats * F.col("source_size").cast("double"))
        .withColumn("fill", F.col("limit") / F.col("weight"))
    )
    # Sources that fill up first come first.  At each one, `level` is the words per unit of weight left for it and
    # all later ones; the source is full when that is more than it can take.
    full_before = F.coalesce(F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    levels = (
        limits.withColumn("level", (F.sum("source_size").over(everything) - full_before) / weight_left)
        .withColumn("open_level", F.when(F.col("level") <= F.col("fill"), F.col("level")))
    )
    shared = F.col("weight") * F.max("open_level").over(everything)
    return levels.select("source", "source_size",
                         F.when(F.col("open_level").isNull(), F.col("limit")).otherwise(F.least("limit", shared))
                         .alias("target"))


def draw_key() -> Column:
    """What a row's draw depends on: a hash of its doc_id, or of its text where that is null."""
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("text")))


def sized_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, draw_key) of every row of ``docs``."""
    return docs.select("doc_id", "source", word_count("text").alias("size"), draw_key().alias("draw_key"))


def _copies(mix: Column, seed: Column, key: Column) -> Column:
    """How often a row is taken, by its source's target and size, and its own draw."""
    rate = F.when(mix["source_size"] > 0, mix["target"] / mix["source_size"]).otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(seed, key), 11) / F.lit(float(2**53))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def with_mix(sized: DataFrame, targets: DataFrame, name: str, key: str = "draw_key") -> DataFrame:
    """``sized`` (source, ``key``, ...) with a struct ``name`` of what the mix takes of each row: source_size,
    target, seed, and copies, the number of times the row is taken.

    ``targets`` should be a stored table: Spark then knows its size, and sends it to
    every task only if that is under the session's broadcast limit.
    """
    source, mix = free_name(sized, "mixed_source"), F.col(name)
    found = targets.select(F.col("source").alias(source), F.struct("source_size", "target", "seed").alias(name))
    return (sized.join(found, sized["source"].eqNullSafe(found[source]), "left").drop(source)
            .withColumn(name, mix.withField("copies", _copies(mix, mix["seed"], F.col(key)))))


def mix_targets(sized: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3, seeds: int = 64) -> DataFrame:
    """The :func:`source_targets` of ``sized``, a stored result of :func:`sized_documents`, each with a seed.

    All ``seeds`` are tried at once, in one pass that adds up what every one of them would take from each source.
    """
    targets = stage(source_targets(sized, weights, max_repeats).withColumn("seed", F.lit(0)), "source-targets")
    mixed, mix = with_mix(sized, targets, "mix"), F.col("mix")
    taken = mixed.groupBy("source", mix["source_size"].alias("source_size"), mix["target"].alias("target")).agg(F.array(*(
        F.sum(F.col("size") * _copies(mix, F.lit(seed), F.col("draw_key"))) for seed in range(seeds))).alias("taken"))
    misses = F.transform("taken", lambda total, seed: F.struct(F.abs(total - F.col("target")), seed.alias("seed")))
    return stage(taken.select("source", "source_size", "target", F.array_min(misses)["seed"].alias("seed")), "source-seeds")


def mix_documents(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it.

    Needs the columns doc_id, text and source, and returns all columns of ``docs``.
    Null and empty texts have no words; they are taken at their source's rate.
    Repeated rows share one draw.
    """
    targets = mix_targets(stage(sized_documents(docs), "document-sizes"), weights, max_repeats)
    mix, copy, key = (free_name(docs, name) for name in ("mix", "copy", "draw_key"))
    repeated = F.explode(F.array_repeat(F.lit(0), F.col(mix)["copies"]))
    return with_mix(docs.withColumn(key, draw_key()), targets, mix, key).withColumn(copy, repeated).select(*docs.columns)


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document of the ``documents`` table.

    Returns doc_id, size (words), source_size, target (words the mix should take
    from the document's source) and taken (words it takes, repeats counted).
    """
    sized = stage(sized_documents(read_table(spark, tables_dir, "documents")), "document-sizes")
    return with_mix(sized, mix_targets(sized), "mix").select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.copies")).alias("taken"))
