"""Structured Streaming jobs over landing transactions and uploaded CSV files.

Every job reads a watched folder with the file source, so the checkpoint
records which files were consumed and a restart never reads a file twice.
Sinks are exactly-once: the file sink commits through the checkpoint, and
``foreachBatch`` sinks write each micro-batch to a folder named by its batch
id and skip a batch whose folder is already complete, so a replayed batch
cannot write twice.  What a stream must remember for good is read from its own
output table; window state is bounded by an event-time watermark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from txnguard.operators import forest
from txnguard.operators.cleaning import CLEAN_COLUMNS, repair_rows
from txnguard.operators.columns import KEY, LABEL, LOADED_AT, TIME_STRUCT
from txnguard.operators.profiling import CAPTURE_START, event_time
from txnguard.session import join_path
from txnguard.sinks.files import exists
from txnguard.sources import landing


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A child session for a streaming query.

    Stateful operators keep one state store per shuffle partition, fixed by
    the checkpoint at the first start, and every micro-batch runs a task per
    store.  The child session sets that count to the cluster's cores (or
    ``state_partitions``) without touching the caller's settings.
    """
    child = spark.newSession()
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    child.conf.set("spark.sql.shuffle.partitions", str(partitions))
    child.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    return child


def file_stream(spark: SparkSession, folder: str, schema: StructType, format_: str = "parquet",
                max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """New files under ``folder`` (sub-folders included) as a stream, oldest first.

    Without ``max_files_per_trigger`` a micro-batch takes every file that has
    arrived since the last one.
    """
    reader = (stream_session(spark, state_partitions).readStream.format(format_).schema(schema)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Waits for an available-now query to finish and surfaces its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def _once_per_batch(out: str, write, *partition_by: str):
    """A foreachBatch function that writes batch ``n`` to ``out/batch=n`` once.

    A batch replayed after a restart finds its folder complete and is
    skipped; an attempt that died half-way is rewritten from scratch.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        folder = join_path(out, f"batch={batch_id:012d}")
        if exists(batch.sparkSession, join_path(folder, "_SUCCESS")):
            return
        write(batch, batch_id).write.mode("overwrite").partitionBy(*partition_by).parquet(folder)
    return run


# -- scoring ---------------------------------------------------------------

def scored_stream(stream: DataFrame, model: PipelineModel, keep: tuple[str, ...] = (LOADED_AT,)) -> DataFrame:
    """Repairs and checks every arriving row on its own (no de-duplication) and
    scores the valid ones with the saved pipeline."""
    extra = tuple(k for k in keep if k not in CLEAN_COLUMNS)
    repaired = repair_rows(stream, keep=extra)
    return forest.score(model, repaired.where(F.col("is_valid")), keep=keep)


def start_scoring(stream: DataFrame, model_path: str, output: str, checkpoint: str) -> StreamingQuery:
    """Appends (txn_id, ingested_at, fraud_probability, prediction) to a Parquet table."""
    model = PipelineModel.load(model_path)
    rows = scored_stream(stream, model).select(KEY, LOADED_AT, "fraud_probability", "prediction")
    return (rows.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start(output))


# -- alerts ----------------------------------------------------------------

ALERT_COLUMNS = ("txn_id", "first_flagged_at", "fraud_probability", "amount", "card_id", "merchant_id")


def _earlier(spark: SparkSession, output: str, batch_id: int, schema: StructType) -> DataFrame:
    """What the batches before ``batch_id`` have written to ``output``; its own earlier attempt is left out."""
    if not exists(spark, output):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(StructType([*schema.fields, StructField("batch", LongType())])).parquet(output)
    return stored.where(F.col("batch") < batch_id).drop("batch")


def start_alerts(stream: DataFrame, model_path: str, output: str, checkpoint: str) -> StreamingQuery:
    """One alert per transaction, raised at its first flagged arrival.

    Each micro-batch takes the earliest flagged arrival of every transaction and leaves out those that the alerts
    table has already, however long ago.  So no state expires, and only the table's ids are read.
    """
    model = PipelineModel.load(model_path)
    flagged = (scored_stream(stream, model, keep=(LOADED_AT, "amount", "card_id", "merchant_id"))
               .where(F.col("prediction") == 1.0)
               .withColumnRenamed(LOADED_AT, "first_flagged_at").select(*ALERT_COLUMNS))

    def new_alerts(batch: DataFrame, batch_id: int) -> DataFrame:
        first = batch.groupBy(KEY).agg(F.min(F.struct(*ALERT_COLUMNS[1:])).alias("first")).select(KEY, "first.*")
        return first.join(_earlier(batch.sparkSession, output, batch_id, batch.schema).select(KEY), KEY, "left_anti")

    return (flagged.writeStream.option("checkpointLocation", checkpoint)
                   .foreachBatch(_once_per_batch(output, new_alerts))
                   .trigger(availableNow=True).start())


# -- hourly counts ---------------------------------------------------------

def start_hourly_counts(stream: DataFrame, output: str, checkpoint: str,
                        lateness: dt.timedelta = dt.timedelta(days=14),
                        start: dt.datetime = CAPTURE_START) -> StreamingQuery:
    """Arrivals and frauds per event-time hour, late rows accepted up to ``lateness``.

    Update mode: each micro-batch emits the windows it changed with their
    full counts, written once per batch id; the latest version of each
    window is its current value (see ``read_hourly_counts``).
    """
    seconds = F.col(f"{TIME_STRUCT}.long")
    rows = (stream.where(seconds.isNotNull())
                  .select(event_time(seconds, start).alias("event_time"),
                          F.col(LABEL)))
    counts = (rows.withWatermark("event_time", f"{int(lateness.total_seconds())} seconds")
                  .groupBy(F.window("event_time", "1 hour"))
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col(LABEL) == 1).alias("frauds"),
                       F.count_if(F.col(LABEL).isNull()).alias("unlabeled")))

    def versioned(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.select(F.col("window.start").alias("window_start"),
                            F.col("window.end").alias("window_end"), "n", "frauds", "unlabeled",
                            F.lit(batch_id).cast("long").alias("batch_id"))

    return (counts.writeStream.outputMode("update")
                  .option("checkpointLocation", checkpoint)
                  .foreachBatch(_once_per_batch(output, versioned))
                  .trigger(availableNow=True).start())


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current counts per window: the version written by the latest batch."""
    changes = spark.read.parquet(output)
    latest = F.max(F.struct("batch_id", "window_end", "n", "frauds", "unlabeled")).alias("l")
    return (changes.groupBy("window_start").agg(latest)
                   .select("window_start", "l.window_end", "l.n", "l.frauds", "l.unlabeled"))


# -- de-duplication --------------------------------------------------------

def start_dedupe(stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Passes each distinct row once; repeated loads are dropped, corrections pass.

    Rows are compared on all columns (NaN equals NaN, null equals null) with those of the same load days that
    have passed already.  The output is stored by load day, so only these days are read, and a row
    that arrives late is neither lost nor passed twice.
    """
    def new_rows(batch: DataFrame, batch_id: int) -> DataFrame:
        dated = batch.withColumn("load_day", F.date_format(LOADED_AT, "yyyyMMdd").cast("int"))
        days = [r.load_day for r in dated.select("load_day").distinct().collect()]
        passed = _earlier(batch.sparkSession, output, batch_id, dated.schema).where(F.col("load_day").isin(days))
        both = passed.withColumn("is_new", F.lit(False)).unionByName(dated.withColumn("is_new", F.lit(True)))
        return both.groupBy(*dated.columns).agg(F.min("is_new").alias("is_new")).where("is_new").drop("is_new")

    return (stream.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(_once_per_batch(output, new_rows, "load_day"))
                  .trigger(availableNow=True).start())


# -- landing files ---------------------------------------------------------

def landing_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of each new uploaded file, a large one in several splits.  A file never spans two micro-batches."""
    reader = stream_session(spark).readStream.options(**landing.TEXT_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return landing.lines_by_split(spark, reader.text(folder), folder)


def start_landing_ingest(spark: SparkSession, folder: str, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parses arriving files into typed rows and quarantined lines, written per batch beside the lines as they came."""
    def parse(batch: DataFrame, batch_id: int) -> None:
        raw_dir, typed_dir, bad_dir = (join_path(output, name, f"batch={batch_id:012d}")
                                       for name in ("lines", "transactions", "quarantine"))
        if exists(spark, join_path(typed_dir, "_SUCCESS")) and exists(spark, join_path(bad_dir, "_SUCCESS")):
            return
        parsed = landing.parse_lines(landing.number_lines(batch, raw_dir)).persist()
        try:
            landing.typed_rows(parsed).write.mode("overwrite").parquet(typed_dir)
            landing.quarantine(parsed).write.mode("overwrite").parquet(bad_dir)
        finally:
            parsed.unpersist()

    return (landing_line_stream(spark, folder, max_files_per_trigger).writeStream
            .option("checkpointLocation", checkpoint).foreachBatch(parse).trigger(availableNow=True).start())


def read_landed(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    typed = spark.read.parquet(join_path(output, "transactions")).drop("batch")
    bad = spark.read.parquet(join_path(output, "quarantine")).drop("batch")
    return typed, bad
