"""Written intermediate tables and other small helpers that the operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.session import join_path, work_dir

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a table folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` under the shared checkpoint folder and reads it back.

    This cuts the lineage: later steps survive the loss of any executor, see the
    same rows however often they run, and are planned with the table's real size.
    """
    spark = df.sparkSession
    path = join_path(work_dir(spark), "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds`` (null id: fold 0)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def text_digest(text: str) -> Column:
    """SHA-256 of the text in UTF-8 as lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` (doc_id, digest) names, one row for each pair.

    Rows with the same id and the same text count as one document loaded twice.
    """
    digest = free_name(docs, "digest")
    chosen = kept.select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest")).distinct()
    marked = docs.withColumn(digest, text_digest("text"))
    joined = marked.join(chosen, (marked[digest] == chosen.kept_digest) & marked["doc_id"].eqNullSafe(chosen.kept_id),
                         "left_semi")
    return joined.dropDuplicates(["doc_id", digest]).select(*docs.columns)
