"""Raw CSV files under a prefix, read with Spark's CSV reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnguard.operators.columns import normalize_column_names


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None, header: bool = True,
             sep: str = ",", quote: str = '"') -> DataFrame:
    """Reads every CSV file under ``path`` (sub-folders included) in parallel.

    With a schema, values that do not fit become null (permissive mode) and
    nothing is inferred; without one, every column is read as text so that
    type repair, not the reader, decides what a value means.  Header names
    are lower-cased, so ``Class`` and ``class`` are the same column.
    """
    reader = (spark.read.option("header", "true" if header else "false").option("sep", sep)
              .option("quote", quote).option("mode", "PERMISSIVE")
              .option("recursiveFileLookup", "true"))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return normalize_column_names(df) if header and schema is None else df
