"""Feature vectors and their scaling statistics."""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.operators.columns import FEATURES, KEY, assert_no_label_leak


def feature_array(df: DataFrame, features: list[str] = FEATURES, key: str = KEY) -> DataFrame:
    """(key, features array<double>) for the usable rows of a clean feature table.

    Invalid rows are left out, never filled.  Infinite values are kept.
    """
    assert_no_label_leak(features)
    return (df.where(F.col("is_valid"))
              .select(F.col(key), F.array(*[F.col(c).cast("double") for c in features])
                      .alias("features")))


def assembler(features: list[str] = FEATURES, output: str = "features") -> VectorAssembler:
    """The MLlib stage that packs the feature columns; rows reaching it are valid."""
    assert_no_label_leak(features)
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error")


def scaling_stats(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per feature: n, mean and sample standard deviation over the usable rows.

    One aggregation pass with partial aggregation on every partition, then
    an in-row unpivot; the feature list, not the data, sets the row count.
    """
    valid = df.where(F.col("is_valid"))
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(features):
        aggs += [F.avg(F.col(c)).alias(f"m{i}"), F.stddev_samp(F.col(c)).alias(f"s{i}")]
    stats = valid.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("feature"),
                 F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"))
        for i, c in enumerate(features)
    ])
    return (stats.select("n", F.inline(rows))
                 .select("position", "feature", "n", "mean",
                         F.when(F.col("n") > 1, F.coalesce(F.col("std"), F.lit(0.0))).alias("std")))


def fit_scaler(vectors: DataFrame, input_col: str = "features", output_col: str = "scaled",
               with_mean: bool = False) -> StandardScalerModel:
    """MLlib scaler: divides by the sample standard deviation; centring only on request.

    A feature whose deviation is 0.0 scales to 0.0.
    """
    return StandardScaler(inputCol=input_col, outputCol=output_col, withStd=True,
                          withMean=with_mean).fit(vectors)


def as_vectors(arrays: DataFrame, col: str = "features") -> DataFrame:
    return arrays.withColumn(col, array_to_vector(F.col(col)))


def scaled_features(clean: DataFrame, features: list[str] = FEATURES, key: str = KEY) -> DataFrame:
    """(key, scaled array<double>): each feature divided by its standard deviation
    over all usable rows, without centring."""
    vectors = as_vectors(feature_array(clean, features, key))
    model = fit_scaler(vectors)
    return model.transform(vectors).select(key, vector_to_array("scaled").alias("scaled"))
