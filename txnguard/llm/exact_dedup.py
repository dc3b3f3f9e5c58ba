"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size.  The distinct blocks are sorted, and each
gets an integer name; then neighbouring names are paired, the distinct pairs are named in the same
way, and so on until every document has one name.  Equal names mean equal texts: blocks and
pairs are compared as they are, never by a hash alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.staging import keep_rows, read_table, stage

#: Values are sorted and numbered in this many shards, each by itself.
SHARDS = 1 << 20

BLOCKS = ("row long, doc_id long, digest string, blocks int, position int, "
          "first_seen long, content binary")


def cut_blocks(docs: DataFrame, block_bytes: int = 16_384, remembered: int = 32 << 20) -> DataFrame:
    """One row for each block of each text in ``docs`` (doc_id, text).

    ``row`` numbers the documents.  ``first_seen`` refers to an equal block that the same task met earlier, and only
    the first of them carries the ``content``, so a block that a great many documents share is moved once per task.
    A task forgets the blocks it has met when they exceed ``remembered`` bytes.  Contents are compressed,
    the same bytes always in the same way.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=1).compress
        row = number = TaskContext.get().partitionId() << 33
        seen: dict[bytes, int] = {}
        held = 0
        for batch in batches:
            out, size = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                raw = (text or "").encode("utf-8")
                starts = range(0, max(len(raw), 1), block_bytes)
                digest = hashlib.sha256(raw).hexdigest()
                for position, start in enumerate(starts):
                    content, packed = raw[start:start + block_bytes], None
                    if content not in seen:
                        if held > remembered:
                            seen, held = {}, 0
                        seen[content], packed = number, pack(content)
                        number, held, size = number + 1, held + len(content) + 100, size + len(packed)
                    out.append((row, doc_id, digest, len(starts), position, seen[content], packed))
                row += 1
                if size > 8 << 20:
                    yield _frame(out)
                    out, size = [], 0
            yield _frame(out)

    return docs.select("doc_id", "text").mapInPandas(cut, BLOCKS)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in BLOCKS.split(", ")])
    return frame.astype({"doc_id": "Int64"})


def name_values(values: DataFrame, *columns: str) -> DataFrame:
    """``values`` with an integer ``name`` each: equal values in ``columns`` get the same, others another.

    Equal values meet in one shard, where all are sorted and numbered in turn.
    """
    shard = F.pmod(F.xxhash64(*columns), F.lit(SHARDS))
    numbered = values.withColumn("shard", shard).withColumn(
        "turn", F.expr(f"dense_rank() over (partition by shard order by {', '.join(columns)})"))
    return numbered.withColumn("name", F.col("shard") * F.lit(1 << 40) + F.col("turn")).drop("shard", "turn")


def text_names(blocks: DataFrame) -> DataFrame:
    """One row per document of ``blocks``, a stored result of :func:`cut_blocks`: (row, doc_id, digest,
    blocks, name).  Documents with the same (blocks, name) have equal texts, and no others do.
    """
    contents = blocks.where("content is not null").select(F.col("first_seen").alias("seen"), "content")
    names = stage(name_values(contents, "content").select("seen", "name"), "block-names")
    named = stage(blocks.join(names, blocks["first_seen"] == names["seen"])
                  .select("row", "doc_id", "digest", "blocks", "position", "name"), "named-blocks")
    done, rest = named.where("blocks = 1"), named.where("blocks > 1")
    longest = rest.agg(F.max("blocks")).first()[0] or 1
    while longest > 1:
        # The left one of two neighbours keeps its row; an odd last name stands alone.
        paired = rest.groupBy("row", "doc_id", "digest", "blocks", (F.col("position") / 2).cast("int").alias("position")).agg(
            F.max(F.when(F.col("position") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("position") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        paired = stage(paired, "pairs")
        names = name_values(paired.select("left", "right").distinct(), "left", "right")
        rest = stage(paired.join(names, ["left", "right"])
                     .select("row", "doc_id", "digest", "blocks", "position", "name"), "named-pairs")
        longest = (longest + 1) // 2
    return done.unionByName(rest).drop("position")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents with the same text, byte for byte.

    ``docs`` has (doc_id, text); a null text counts as empty.  Of each group the row with the largest doc_id stays
    (null ids come last, and of repeated rows one stays).  Returns one row for each row of ``docs``: doc_id, digest
    (SHA-256 of the text), keep_id, group_size, kept.
    """
    named = stage(text_names(stage(cut_blocks(docs), "blocks")), "text-names")
    best = F.max(F.struct(F.col("doc_id").isNotNull(), F.col("doc_id").alias("id"), F.col("row").alias("row")))
    # Stored, so that Spark may split a large group when it joins the result to the documents.
    groups = stage(named.groupBy("blocks", "name").agg(best.alias("best"), F.count("*").alias("group_size")), "groups")
    return named.join(groups, ["blocks", "name"]).select(
        "doc_id", "digest", F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) without exact duplicates: of equal texts, the largest doc_id stays."""
    return keep_rows(docs, exact_duplicates(docs).where("kept"))


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the ``documents`` table with the one that stands for its text: doc_id, keep_id, group_size,
    kept and text_sha256."""
    found = exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
