"""Jobs over exported predictions (``model_scores``): reports, exports and SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.operators import history, intervals, metrics, ranking
from txnguard.operators.columns import KEY, LOADED_AT
from txnguard.operators.current import latest_per_key
from txnguard.plans.common import output_folder, read_table
from txnguard.session import join_path
from txnguard.sinks import exports
from txnguard.sources import manifests

SCORES = "model_scores"
TXNS = "card_txns"
DEFAULT_VERSION = "rf-150x12-c"
DEFAULT_PAIR = ("rf-100x10-b", "rf-150x12-c")


def scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORES)


def publish_and_import_scores(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Publishes all exported scores under a manifest of each form, then loads what the manifests list.

    Returns every stored row twice, with the form it came by.
    """
    exported = scores(spark, tables_dir)
    published = exports.publish_both_forms(exported, out or output_folder(spark, "published_scores"))
    loaded = []
    for form, path in zip(("entries", "fileLocations"), published):
        manifest = spark.read.text(path, wholetext=True).select(F.lit(form).alias("manifest_id"), F.col("value").alias("body"))
        rows = manifests.load_manifest(spark, manifest, form, "csv", exports.exact_csv_options(), exported.schema)
        loaded.append((exported.limit(0) if rows is None else rows).select(F.lit(form).alias("form"), *exported.columns))
    return loaded[0].unionByName(loaded[1])


def prediction_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported prediction with the transaction version known when it was scored."""
    return history.prediction_lineage(scores(spark, tables_dir), read_table(spark, tables_dir, TXNS),
                                      output_folder(spark, "prediction_lineage"))


def evaluation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job's six named metrics per model version, in long form."""
    return metrics.evaluation_metrics(scores(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four confusion cells per model version, zeros included."""
    return metrics.confusion_matrix(scores(spark, tables_dir))


def fraud_by_amount_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, frauds, detections and false alarms per amount band and version."""
    return metrics.fraud_by_amount_range(scores(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard headline per model version."""
    return metrics.kpi_summary(scores(spark, tables_dir))


def flagged_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions each version flagged, with whether each was a real fraud."""
    return metrics.flagged_transactions(scores(spark, tables_dir))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert volume, precision and recall per probability threshold and version."""
    return metrics.threshold_sweep(scores(spark, tables_dir))


def probability_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed fraud rate against predicted probability, by decile and version."""
    return metrics.probability_calibration(scores(spark, tables_dir))


def ab_model_comparison(spark: SparkSession, tables_dir: str,
                        versions: tuple[str, str] = DEFAULT_PAIR) -> DataFrame:
    """Two versions compared on the transactions both scored."""
    return metrics.ab_model_comparison(scores(spark, tables_dir), *versions)


def score_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean probability and flagged share per model version."""
    return metrics.score_drift_by_day(scores(spark, tables_dir))


def scores_quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeats, missing values and out-of-domain labels per scoring run."""
    return metrics.scores_quality_check(scores(spark, tables_dir))


def model_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each model version ranks frauds above normal transactions, whatever the threshold."""
    return ranking.model_auc(scores(spark, tables_dir), output_folder(spark, "ranked_scores"))


def metric_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six named metrics per model version, each with the interval that holds it in 95% of resamples."""
    return intervals.metric_intervals(scores(spark, tables_dir))


def rescore_with_corrected_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported predictions judged against the latest corrected labels."""
    txns = read_table(spark, tables_dir, TXNS).select(KEY, LOADED_AT, "class")
    current = latest_per_key(txns).select(KEY, F.col("class").alias("current_class"))
    return metrics.rescore_with_corrected_labels(scores(spark, tables_dir), current)


def merchant_detection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections and false alarms of each model version per merchant."""
    txns = read_table(spark, tables_dir, TXNS).select(KEY, LOADED_AT, "merchant_id")
    merchants = latest_per_key(txns).select(KEY, "merchant_id")
    return metrics.merchant_detection_report(scores(spark, tables_dir), merchants)


def version_metrics(df: DataFrame, version: str) -> DataFrame:
    return (metrics.evaluation_metrics(df.where(F.col(metrics.VERSION) == version))
                   .select("metric", "value"))


def export_predictions_csv(spark: SparkSession, tables_dir: str, version: str = DEFAULT_VERSION,
                           out: str | None = None) -> DataFrame:
    """One version's stored predictions as a single CSV file with a header, read back."""
    out = out or join_path(output_folder(spark, "exports"), "predictions_csv")
    rows = scores(spark, tables_dir).where(F.col(metrics.VERSION) == version)
    exports.export_predictions_csv(rows, out, single_file=True)
    return exports.read_predictions_csv(spark, out)


def export_metrics_csv(spark: SparkSession, tables_dir: str, version: str = DEFAULT_VERSION,
                       out: str | None = None) -> DataFrame:
    """One version's six metrics as header-less CSV, read back with its schema."""
    out = out or join_path(output_folder(spark, "exports"), "metrics")
    exports.export_metrics_csv(version_metrics(scores(spark, tables_dir), version), out)
    return exports.read_metrics_csv(spark, out)


def publish_predictions_with_manifest(spark: SparkSession, tables_dir: str, version: str = DEFAULT_VERSION,
                                      out: str | None = None) -> DataFrame:
    """Publishes the exported predictions with an entries manifest; one row per entry."""
    out = out or output_folder(spark, "publish")
    rows = scores(spark, tables_dir).where(F.col(metrics.VERSION) == version)
    manifest = exports.publish_with_manifest(rows, join_path(out, "predictions_csv"),
                                             join_path(out, "predictions_manifest.json"))
    return exports.manifest_file_rows(spark, manifest)


def _export_both(spark: SparkSession, tables_dir: str, version: str) -> tuple[str, str]:
    out = output_folder(spark, "exports")
    predictions, metric_rows = join_path(out, "predictions_csv"), join_path(out, "metrics")
    df = scores(spark, tables_dir)
    exports.export_predictions_csv(df.where(F.col(metrics.VERSION) == version), predictions)
    exports.export_metrics_csv(version_metrics(df, version), metric_rows)
    return predictions, metric_rows


def register_output_tables(spark: SparkSession, tables_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Exports predictions and metrics, declares both folders as named tables and describes them."""
    predictions, metric_rows = _export_both(spark, tables_dir, version)
    return exports.register_output_tables(spark, predictions, metric_rows)


DEFAULT_ADHOC_SQL = """
SELECT class, prediction, count(*) AS n, round(avg(amount), 2) AS avg_amount,
       (SELECT max(value) FROM metrics WHERE metric = 'Accuracy') AS reported_accuracy
FROM predictions
GROUP BY class, prediction
"""


def adhoc_sql(spark: SparkSession, tables_dir: str, sql: str | None = None,
              version: str = DEFAULT_VERSION) -> DataFrame:
    """Runs user SQL over the registered predictions and metrics tables."""
    predictions, metric_rows = _export_both(spark, tables_dir, version)
    exports.register_output_tables(spark, predictions, metric_rows)
    return spark.sql(sql or DEFAULT_ADHOC_SQL)


def dashboard_refresh(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Rebuilds the dashboard's three datasets (headline, confusion matrix,
    detection by amount range) as Parquet, and returns them in one long table
    (panel, model_version, item, measure, value)."""
    out = out or output_folder(spark, "dashboard")
    scored = metrics.scored_rows(scores(spark, tables_dir))
    scored_path = join_path(out, "scored_rows")
    scored.write.parquet(scored_path)
    base = spark.read.parquet(scored_path)
    cells = base.groupBy(metrics.VERSION).agg(*metrics.confusion_counts())
    kpi = cells.select(metrics.VERSION, *metrics.kpi_columns())
    matrix = metrics.matrix_rows(cells)
    bands = metrics.count_by_amount_range(base)
    kpi.write.parquet(join_path(out, "kpi"))
    matrix.write.parquet(join_path(out, "confusion_matrix"))
    bands.write.parquet(join_path(out, "amount_bands"))

    kpi_r = spark.read.parquet(join_path(out, "kpi"))
    kpi_cols = [c for c in kpi_r.columns if c != metrics.VERSION]
    long_kpi = kpi_r.select(metrics.VERSION, F.inline(F.array(*[
        F.struct(F.lit("total").alias("item"), F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
        for c in kpi_cols])))
    m = spark.read.parquet(join_path(out, "confusion_matrix"))
    long_matrix = m.select(metrics.VERSION,
                           F.concat(F.lit("actual="), F.col("actual").cast("int").cast("string"),
                                    F.lit(",predicted="), F.col("predicted").cast("int").cast("string"))
                           .alias("item"), F.lit("n").alias("measure"), F.col("n").cast("double").alias("value"))
    b = spark.read.parquet(join_path(out, "amount_bands"))
    long_bands = b.select(metrics.VERSION, F.coalesce(F.col("band"), F.lit("(no amount)")).alias("item"),
                          F.inline(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                                             for c in ("n", "frauds", "detected", "false_alarms")])))
    return (long_kpi.select(F.lit("headline").alias("panel"), "*")
                    .unionByName(long_matrix.select(F.lit("confusion_matrix").alias("panel"), "*"))
                    .unionByName(long_bands.select(F.lit("amount_range").alias("panel"), "*")))
