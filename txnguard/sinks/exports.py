"""Exports for SQL and BI tools: prediction and metric CSVs, manifests, catalog tables."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from txnguard.session import join_path
from txnguard.sinks.files import list_files, read_csv, write_csv, write_text_file
from txnguard.sources.catalog import catalog_scan, register_table

PREDICTION_SCHEMA = StructType([StructField(c, DoubleType(), True)
                                for c in ("time_seconds", "amount", "class", "prediction")])
METRIC_SCHEMA = StructType([StructField("metric", StringType(), True),
                            StructField("value", DoubleType(), True)])


def prediction_projection(scores: DataFrame) -> DataFrame:
    """time_seconds, amount, class, prediction as doubles; probabilities stay out."""
    return scores.select(*[F.col(c).cast("double").alias(c) for c in PREDICTION_SCHEMA.fieldNames()])


def export_predictions_csv(predictions: DataFrame, path: str, single_file: bool = True) -> str:
    """One CSV file with a header (or one per partition), overwriting the folder."""
    return write_csv(prediction_projection(predictions), path, header=True, single_file=single_file)


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, PREDICTION_SCHEMA, header=True)


def export_metrics_csv(metrics: DataFrame, path: str) -> str:
    """Two unnamed fields (metric, value), no header, overwriting the folder."""
    return write_csv(metrics.select("metric", F.col("value").cast("double")), path, header=False)


def read_metrics_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, METRIC_SCHEMA, header=False)


def entries_manifest(urls: list[str], mandatory: bool = True) -> str:
    return json.dumps({"entries": [{"url": u, "mandatory": mandatory} for u in urls]}, indent=2)


def file_locations_manifest(prefixes: list[str], format_: str = "CSV", delimiter: str = ",",
                            quote: str = '"', header: bool = True) -> str:
    return json.dumps({
        "fileLocations": [{"URIPrefixes": prefixes}],
        "globalUploadSettings": {"format": format_, "delimiter": delimiter, "textqualifier": quote,
                                 "containsHeader": "true" if header else "false"},
    }, indent=2)


def publish_with_manifest(predictions: DataFrame, folder: str, manifest_path: str) -> str:
    """Writes the predictions as CSV files with headers in parallel, then a
    manifest in the ``entries`` form listing every data file as mandatory.

    The data is written first, so a manifest never names a missing file.
    """
    export_predictions_csv(predictions, folder, single_file=False)
    spark = predictions.sparkSession
    files = list_files(spark, folder)
    return write_text_file(spark, manifest_path, entries_manifest(files))


#: CSV that gives back every value as it was: text with line breaks, quotes or outer white space, empty text
#: apart from null, and microseconds.
EXACT_CSV = {"header": "true", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def exact_csv_options() -> dict[str, str]:
    """How to read such files.  Spark reads an empty field, quoted or not, as null if that is the null text;
    with another one, which no value can be, only the unquoted field is null."""
    return {**EXACT_CSV, "nullValue": uuid.uuid4().hex}


def write_exact_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> str:
    """Writes CSV files that :func:`read_exact_csv` reads back exactly.  A file with line breaks inside
    values is read by one task, so files are limited in size."""
    df.write.options(**EXACT_CSV).option("maxRecordsPerFile", str(rows_per_file)).csv(path)
    return path


def read_exact_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**exact_csv_options()).csv(path)


def publish_both_forms(df: DataFrame, folder: str) -> tuple[str, str]:
    """Publishes ``df`` as CSV files and as Parquet files, each with a manifest that lists every data file.

    The first manifest has the ``entries`` form, the second one the ``fileLocations`` form.  The data is written
    before its manifest.  Returns the manifests' paths.
    """
    spark = df.sparkSession
    csv, parquet = join_path(folder, "csv"), join_path(folder, "parquet")
    write_exact_csv(df, csv)
    entries = write_text_file(spark, join_path(folder, "entries.json"), entries_manifest(list_files(spark, csv)))
    df.write.parquet(parquet)
    locations = file_locations_manifest(list_files(spark, parquet), "PARQUET", quote="'")
    return entries, write_text_file(spark, join_path(folder, "file_locations.json"), locations)


def manifest_file_rows(spark: SparkSession, manifest_path: str) -> DataFrame:
    """(url, mandatory, rows) per entry of a published manifest, rows counted by
    reading the files the manifest lists."""
    manifest = spark.read.option("multiLine", "true").json(manifest_path)
    entries = manifest.select(F.inline("entries")).select("url", F.col("mandatory").cast("boolean"))
    urls = [r["url"] for r in entries.collect()]
    if not urls:
        return entries.withColumn("rows", F.lit(0).cast("bigint"))
    data = read_predictions_csv(spark, urls[0]) if len(urls) == 1 else \
        spark.read.schema(PREDICTION_SCHEMA).option("header", "true").csv(urls)
    per_file = data.groupBy(F.col("_metadata.file_path").alias("_file")).agg(F.count(F.lit(1)).alias("rows"))
    joined = entries.join(per_file, entries["url"] == per_file["_file"], "left")
    return joined.select("url", "mandatory", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def register_output_tables(spark: SparkSession, predictions_path: str, metrics_path: str,
                           database: str | None = None, predictions_table: str = "predictions",
                           metrics_table: str = "metrics") -> DataFrame:
    """Declares the two export folders as named CSV tables and describes them,
    reading each back by name."""
    register_table(spark, predictions_table, predictions_path, "csv", PREDICTION_SCHEMA,
                   {"header": "true"}, database)
    register_table(spark, metrics_table, metrics_path, "csv", METRIC_SCHEMA,
                   {"header": "false"}, database)

    def describe(table: str) -> DataFrame:
        df = catalog_scan(spark, table, database)
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(table).alias("table_name"), F.lit("csv").alias("format"),
            F.array(*[F.lit(c) for c in df.columns]).alias("columns"), "n_rows")

    return describe(predictions_table).unionByName(describe(metrics_table))
