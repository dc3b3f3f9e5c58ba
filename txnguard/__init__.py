"""Card-transaction fraud scoring on Spark.

The library reads raw card transactions (a schema-inferred catalog table or
uploaded CSV lines), repairs their types, derives the model features, trains
and applies a random-forest classifier, evaluates exported predictions and
publishes results as CSV or Parquet for SQL and BI tools.

Everything runs as Spark DataFrame, SQL, MLlib or Structured Streaming work;
functions take DataFrames (or folder paths) and return DataFrames.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
