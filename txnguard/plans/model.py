"""Model jobs: vectors, scaling, split, forest training and scoring, and the whole job."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.operators import cleaning, drift, features, forest, metrics, profiling, split, trees
from txnguard.operators.columns import AMOUNT, FEATURES, KEY, LABEL, TIME_SECONDS
from txnguard.plans.common import (latest_model, output_folder, put_in_service, read_table, save_model,
                                   save_version, source_id)
from txnguard.session import join_path
from txnguard.sinks import exports
from txnguard.sources import landing
from txnguard.sources.catalog import catalog_scan, register_table
from txnguard.sources.schema import schema_count_columns, schema_report_from_counts

TXNS = "card_txns"
FOREST = "fraud-forest"
ISOLATION = "isolation-trees"


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_feature_table(read_table(spark, tables_dir, TXNS).drop("card_id", "merchant_id"))


def _stored_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean feature table, written once for jobs that read it several times."""
    out = output_folder(spark, "clean")
    _clean(spark, tables_dir).write.parquet(out)
    return spark.read.parquet(out)


def _within(valid: DataFrame, window: tuple[int, int]) -> DataFrame:
    return valid.where((F.col(TIME_SECONDS) >= window[0]) & (F.col(TIME_SECONDS) < window[1]))


def assemble_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(txn_id, features): the 32 features of every usable current transaction."""
    return features.feature_array(_clean(spark, tables_dir))


def feature_scaling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature: rows, mean and sample standard deviation over usable rows."""
    return features.scaling_stats(_clean(spark, tables_dir))


def scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable row's features divided by their standard deviations."""
    return features.scaled_features(_stored_clean(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable transaction with its side of the keyed 80/20 split."""
    valid = _clean(spark, tables_dir).where(F.col("is_valid")).select(KEY)
    return split.train_test_split(valid)


def _valid_with_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split.train_test_split(_clean(spark, tables_dir).where(F.col("is_valid")))


def fit_and_save(spark: SparkSession, tables_dir: str, settings: forest.ForestSettings = forest.ForestSettings()):
    """Fits scaler and forest on the training side and saves them together."""
    valid = _stored_clean(spark, tables_dir).where(F.col("is_valid"))
    train = split.train_test_split(valid).where(~F.col("is_test"))
    model = forest.fit_forest(train, settings)
    path = save_model(spark, model, FOREST, source_id(spark, tables_dir))
    return model, path


def saved_or_trained(spark: SparkSession, tables_dir: str) -> str:
    """Path of the saved model for this input, training one when none exists."""
    path = latest_model(spark, FOREST, source_id(spark, tables_dir))
    if path is None:
        _, path = fit_and_save(spark, tables_dir)
    return path


def forest_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits the fraud forest on the training rows, saves it, and describes its trees."""
    model, _ = fit_and_save(spark, tables_dir)
    return forest.tree_summary(spark, model)


def forest_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores the held-out rows with the forest trained on the other side."""
    model = forest.load(saved_or_trained(spark, tables_dir))
    test = _valid_with_side(spark, tables_dir).where(F.col("is_test"))
    return forest.score(model, test)


def score_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every usable transaction with the saved pipeline, loaded from
    storage in a new session (its own SQL settings and temporary views)."""
    path = saved_or_trained(spark, tables_dir)
    fresh = spark.newSession()
    model = forest.load(path)
    valid = _clean(fresh, tables_dir).where(F.col("is_valid"))
    return forest.score(model, valid)


def retrain_on_window(spark: SparkSession, tables_dir: str,
                      train_window: tuple[int, int] = (0, 1_814_400),
                      score_window: tuple[int, int] = (1_814_400, 2_419_200),
                      settings: forest.ForestSettings = forest.ForestSettings()) -> DataFrame:
    """Fits on an earlier time window, saves the model as a new version and
    scores the valid rows of a later window."""
    valid = _stored_clean(spark, tables_dir).where(F.col("is_valid"))
    model = forest.fit_forest(_within(valid, train_window), settings)
    save_model(spark, model, f"{FOREST}-window-{train_window[0]}-{train_window[1]}", source_id(spark, tables_dir))
    return forest.score(model, _within(valid, score_window))


def retrain_and_promote(spark: SparkSession, tables_dir: str,
                        current_window: tuple[int, int] = (0, 1_209_600),
                        retrained_window: tuple[int, int] = (0, 1_814_400),
                        score_window: tuple[int, int] = (1_814_400, 2_419_200),
                        most_false_positives_pct: float = 2.0,
                        settings: forest.ForestSettings = forest.ForestSettings()) -> DataFrame:
    """Retrains the forest, compares it with the current one on a later window and puts the better one in service.

    The retrained model is taken if it detects more frauds and flags fewer than ``most_false_positives_pct`` of
    the normal rows.  Both are saved; ``plans.common.model_in_service(spark, FOREST)`` finds the chosen one
    from any later application.  Returns one row per model with its counts and rates.
    """
    valid = _stored_clean(spark, tables_dir).where(F.col("is_valid"))
    source, paths, reports = source_id(spark, tables_dir), {}, []
    for name, window in (("current", current_window), ("retrained", retrained_window)):
        model = forest.fit_forest(_within(valid, window), settings)
        paths[name] = save_model(spark, model, f"{FOREST}-window-{window[0]}-{window[1]}", source)
        fraud, flagged = F.col(LABEL) == 1, F.col("prediction") == 1.0
        reports.append(forest.score(model, _within(valid, score_window)).agg(
            F.lit(name).alias("model"), F.count("*").alias("n"), F.count_if(fraud).alias("frauds"),
            F.count_if(fraud & flagged).alias("tp"), F.count_if(~fraud & flagged).alias("fp")))
    counts = reports[0].unionByName(reports[1]).select(
        "*", F.try_divide(100.0 * F.col("tp"), F.col("frauds")).alias("detection_rate_pct"),
        F.try_divide(100.0 * F.col("fp"), F.col("n") - F.col("frauds")).alias("false_positive_rate_pct"))
    rows = {r.model: r for r in counts.collect()}  # two rows
    old, new = rows["current"], rows["retrained"]
    better = (None not in (old.detection_rate_pct, new.detection_rate_pct, new.false_positive_rate_pct)
              and new.false_positive_rate_pct < most_false_positives_pct
              and new.detection_rate_pct > old.detection_rate_pct)
    chosen = "retrained" if better else "current"
    put_in_service(spark, paths[chosen], FOREST)
    return spark.createDataFrame([(*r, r.model == chosen) for r in (old, new)],
                                 "model string, n long, frauds long, tp long, fp long, detection_rate_pct double, "
                                 "false_positive_rate_pct double, in_service boolean")


def feature_drift_report(spark: SparkSession, tables_dir: str, train_window: tuple[int, int] = (0, 1_814_400),
                         later_window: tuple[int, int] = (1_814_400, 2_419_200)) -> DataFrame:
    """How far each feature has moved between the training window and a later one."""
    return drift.feature_drift(_clean(spark, tables_dir).where(F.col("is_valid")), train_window, later_window)


def score_uploads(spark: SparkSession, folder: str, model_path: str, out: str | None = None) -> DataFrame:
    """Scores the transactions of every CSV file under ``folder`` with a saved model.

    Writes the predictions as CSV with a header, and every line that is not scored, with the reason, as
    Parquet.  A line is scored if none of its features is missing; its class plays no part.  Returns the predictions.
    """
    out = out or output_folder(spark, "score_uploads")
    parsed_path = join_path(out, "_parsed")
    landing.parse_lines(landing.read_lines(spark, folder, join_path(out, "_lines"))).write.parquet(parsed_path)
    parsed = cleaning.with_features(spark.read.parquet(parsed_path))
    complete = F.col("is_data") & F.forall(F.array(*(F.col(c).cast("double") for c in FEATURES)),
                                           lambda x: x.isNotNull() & ~F.isnan(x))
    (parsed.where(~complete & (F.col("line_no") > 1))
     .select("file_path", "line_no", F.coalesce("reason", F.lit("missing_value")).alias("reason"), "line")
     .write.parquet(join_path(out, "not_scored")))
    scored = forest.score(forest.load(model_path), parsed.where(complete), key="file_path", keep=(TIME_SECONDS, AMOUNT))
    scored = scored.select("file_path", TIME_SECONDS, AMOUNT, LABEL, "fraud_probability", "prediction")
    path = join_path(out, "predictions")
    exports.write_exact_csv(scored, path)
    return exports.read_exact_csv(spark, path, scored.schema)


def explain_flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why held-out transactions were flagged: how much every feature raised or lowered the fraud probability.

    One row per flagged transaction and feature.  ``base``, the forest's average fraud share, plus a transaction's
    contributions is its fraud_probability.
    """
    path = saved_or_trained(spark, tables_dir)
    found = trees.forest_trees(spark, path)
    scored = forest.load(path).transform(_valid_with_side(spark, tables_dir).where(F.col("is_test")))
    p = vector_to_array("probability")[1]
    flagged = scored.where(p > 0.5).select(
        KEY, p.alias("fraud_probability"), F.lit(float(found.value[found.roots].mean())).alias("base"),
        F.array(*(F.col(c).cast("double") for c in FEATURES)).alias("value"),
        trees.contributions(found, vector_to_array("scaled_features")).alias("contribution"))
    names = F.array(*map(F.lit, FEATURES)).alias("feature")
    return (flagged.select(KEY, "fraud_probability", "base", F.posexplode(F.arrays_zip(names, "value", "contribution")))
            .select(KEY, "fraud_probability", "base", (F.col("pos") + 1).alias("position"), "col.*"))


def unlabelled_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each current transaction is among all, from 0 to 1, without any use of fraud labels.

    The trees are saved, and a later call over the same transactions loads them; ``trees.anomaly_score`` scores new ones.
    """
    features = F.array(*(F.col(c).cast("double") for c in FEATURES)).alias("features")
    complete = F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x))
    rows = _clean(spark, tables_dir).select(KEY, features).where(complete)
    source = source_id(spark, tables_dir)
    path = latest_model(spark, ISOLATION, source) or save_version(spark, lambda p: trees.fit_isolation(rows, p), ISOLATION, source)
    return rows.select(KEY, trees.anomaly_score(spark, path, F.col("features")).alias("anomaly_score"))


def train_and_evaluate(spark: SparkSession, tables_dir: str, out: str | None = None,
                       table: str = TXNS, settings: forest.ForestSettings = forest.ForestSettings()) -> DataFrame:
    """The whole job, from the catalog table to the six hold-out metrics.

    Steps: register and read the transactions by catalog name; report the
    schema and class counts before cleaning; build the repaired feature table
    once (written, which also cuts its lineage); split by key; fit scaler and
    forest on the training side only; score the hold-out and write it as one
    CSV file with a header; compute the metrics from that export and write
    them as CSV without a header.  Reports land beside the outputs.
    """
    out = out or output_folder(spark, "train_and_evaluate")
    register_table(spark, table, join_path(tables_dir, f"{TXNS}.parquet"), "parquet")
    txns = catalog_scan(spark, table)

    # Schema and class counts before cleaning, in one pass over the raw table.
    counts_path = join_path(out, "reports", "_counts")
    txns.agg(*schema_count_columns(txns.schema), *profiling.class_count_columns()).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    schema_report_from_counts(counts, txns.schema).write.parquet(join_path(out, "reports", "schema"))
    counts.select("total", "fraud", "normal", "unlabeled").write.parquet(join_path(out, "reports", "class_balance"))

    clean_path = join_path(out, "clean_feature_table")
    cleaning.clean_feature_table(txns).write.parquet(clean_path)
    clean = split.train_test_split(spark.read.parquet(clean_path))
    clean.where(F.col("is_valid")).agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_if(~F.col("is_test")).alias("train_rows"),
        F.count_if(F.col("is_test")).alias("test_rows"),
    ).write.parquet(join_path(out, "reports", "stage_rows"))

    valid = clean.where(F.col("is_valid"))
    model = forest.fit_forest(valid.where(~F.col("is_test")), settings)
    # The same pipeline on the same training rows as forest_train: saved under
    # the shared model registry, so later scoring jobs load it instead of refitting.
    save_model(spark, model, FOREST, source_id(spark, tables_dir))

    scored = forest.score(model, valid.where(F.col("is_test")), keep=(TIME_SECONDS, AMOUNT))
    predictions_path = join_path(out, "predictions_csv")
    exports.export_predictions_csv(scored, predictions_path, single_file=True)
    exported = exports.read_predictions_csv(spark, predictions_path)

    cells = exported.agg(*metrics.confusion_counts())
    metrics_path = join_path(out, "metrics")
    exports.export_metrics_csv(metrics.metrics_long(cells), metrics_path)
    return exports.read_metrics_csv(spark, metrics_path)


__all__ = [
    "assemble_feature_vectors",
    "explain_flagged",
    "feature_drift_report",
    "feature_scaling_stats",
    "fit_and_save",
    "forest_score",
    "forest_train",
    "retrain_and_promote",
    "retrain_on_window",
    "scaled_features",
    "score_uploads",
    "score_with_saved_model",
    "train_and_evaluate",
    "train_test_split",
    "unlabelled_anomaly_scores",
]
