"""Schema report: names, types, nulls and NaN values of a table's columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType


def schema_count_columns(schema: StructType) -> list[Column]:
    """The aggregates behind a schema report: rows, and nulls and NaN values per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        if isinstance(f.dataType, (DoubleType, FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"_nan{i}"))
    return aggs


def schema_report(df: DataFrame) -> DataFrame:
    """One row per top-level column: position, name, type, rows, nulls and NaN values.

    The schema comes from metadata; all counts come from one aggregation
    pass with partial aggregation, then an in-row unpivot.
    """
    return schema_report_from_counts(df.agg(*schema_count_columns(df.schema)), df.schema)


def schema_report_from_counts(stats: DataFrame, schema: StructType) -> DataFrame:
    """The report from a one-row table of ``schema_count_columns`` (which may
    carry other aggregates computed in the same pass)."""
    fields = schema.fields
    nan_cols = {i for i, f in enumerate(fields) if isinstance(f.dataType, (DoubleType, FloatType))}
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                 F.col(f"_null{i}").alias("n_null"),
                 (F.col(f"_nan{i}") if i in nan_cols else F.lit(0).cast("bigint")).alias("n_nan"))
        for i, f in enumerate(fields)
    ])
    return (stats.select("_rows", F.inline(rows))
                 .select("position", "column", "data_type", F.col("_rows").alias("n_rows"),
                         "n_null", "n_nan"))
