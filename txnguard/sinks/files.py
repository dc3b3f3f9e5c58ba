"""File-level helpers over the Hadoop FileSystem API (any Hadoop-compatible store)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme included), as Spark reports file paths."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str, prefix: str = "part-") -> list[str]:
    """Qualified paths of the data files directly inside ``folder``."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p)
                  if s.isFile() and s.getPath().getName().startswith(prefix))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_text_file(spark: SparkSession, path: str, text: str) -> str:
    """Writes a small text file atomically: a hidden temporary name, then a
    rename.  An existing file is never replaced."""
    fs, target = _fs(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        fs.delete(tmp, False)
        raise FileExistsError(path)
    return fs.makeQualified(target).toString()


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False,
              mode: str = "overwrite") -> str:
    """Writes CSV; nulls become empty fields.

    ``single_file`` gathers the rows into one file through a shuffle into one
    partition, so the work before it still runs in parallel (a plain
    ``coalesce(1)`` would pull the whole upstream computation into one task).
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).option("header", "true" if header else "false").csv(path)
    return path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> str:
    """Stores a processed table as Parquet, optionally partitioned by columns
    (so later reads prune whole folders); by default never over an existing one."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    return spark.read.schema(schema).option("header", "true" if header else "false").csv(path)
