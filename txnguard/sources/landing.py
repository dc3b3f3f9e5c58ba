"""Uploaded CSV files, one row per physical line, parsed into typed transactions.

Input rows are ``(file_path, line_no, line)``; the first line of each file is
its header.  Headers come in several spellings (plain, quoted, lower case,
with a byte-order mark), so every file's header is normalised and each data
line reads its fields by header name, not by position.

Plan shape: the per-file header table (one row per file) is joined to the
lines by ``file_path``.  It is not broadcast by hint: adaptive execution
measures it after the scan and broadcasts it only when it is actually
small, and otherwise splits any file that holds a disproportionate share
of lines with its skew-join handling.  Everything else is a row-local
projection of built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnguard.functions.numeric import DECIMAL_TEXT, INTEGER_TEXT, trim_ascii
from txnguard.sinks.files import qualify

# Column names the header must provide, in lower case and file order.
CANONICAL = ["time"] + [f"v{i}" for i in range(1, 29)] + ["amount", "class"]
FIELD_COUNT = len(CANONICAL)
# One field after its leading comma: a double-quoted field ("" is a quote inside it) or
# anything up to the next comma.  Applied to "," + line, it reads the fields left to right.
# The inner runs never give back what they matched, so a field may be of any length.
CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
TYPED_COLUMNS = ["time_seconds"] + [f"v{i}" for i in range(1, 29)] + ["amount", "class"]
REASONS = ["empty", "no_header", "header", "field_count", "bad_value"]


def without_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def without_bom(line: Column) -> Column:
    """The line without a leading byte-order mark."""
    return F.regexp_replace(line, "^\ufeff", "")


def split_fields(line: Column) -> Column:
    """Split on commas outside double quotes in one left-to-right scan; empty
    fields, leading and trailing ones included, are kept."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)


def unquote(field: Column) -> Column:
    """Trim ASCII white space, then remove enclosing double quotes ("" is a quote)."""
    t = trim_ascii(field)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.replace(t.substr(F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))
    return trim_ascii(F.when(quoted, inner).otherwise(t))


def header_names(line: Column) -> Column:
    """Normalised header names: no BOM or CR, unquoted, trimmed, lower case."""
    return F.transform(split_fields(without_bom(without_cr(line))), lambda f: F.lower(unquote(f)))


def _positions(names: Column) -> Column:
    """For each canonical column, its 0-based field index in this header, or -1."""
    return F.array(*[(F.array_position(names, c) - 1).cast("int") for c in CANONICAL])


def headers(lines: DataFrame) -> DataFrame:
    """(file_path, names, positions): one row per file, from its first line."""
    first = lines.where(F.col("line_no") == 1)
    names = header_names(F.col("line"))
    return first.select("file_path", names.alias("names")).withColumn("positions", _positions(F.col("names")))


def _typed(text: Column, column: str) -> Column:
    if column == "time":
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    if column == "class":
        return F.when(text.isin("0", "1"), text.cast("int"))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def header_key(text: Column) -> Column:
    """A header line compared ignoring case, quotes and white space."""
    return F.lower(F.regexp_replace(without_bom(text), r'["\s]', ""))


CANONICAL_KEY = ",".join(CANONICAL)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``reason`` (null for clean data lines and first lines), ``is_data`` and
    the typed columns to rows carrying ``names`` and ``positions`` of their file.

    The line is split and unquoted once into an array column, produced by
    a one-row generator: filters on the derived columns (``is_data``,
    ``reason``) cannot be pushed below a generator's output, so the optimizer
    never substitutes the split back into a predicate and re-parses the line
    per use.  Each canonical column's text is then read from that
    array by position, and typing and the checks read those texts.
    """
    text = without_cr(F.col("line"))
    parsed_once = F.inline(F.array(F.struct(
        F.transform(split_fields(text), unquote).alias("_fields"),
        header_key(text).alias("_key"),
        (text == "").alias("_empty"),
    )))
    split = lines.select("file_path", "line_no", "line", "names", "positions", parsed_once)
    values = split.select(
        "file_path", "line_no", "line", "names", "_key", "_empty",
        F.size("_fields").alias("_count"),
        *[F.get(F.col("_fields"), F.element_at(F.col("positions"), i + 1)).alias(f"_raw_{c}")
          for i, c in enumerate(CANONICAL)],
    )
    vals = [F.col(f"_raw_{c}") for c in CANONICAL]
    typed = [_typed(v, c) for v, c in zip(vals, CANONICAL)]
    bad = F.lit(False)
    for v, t in zip(vals, typed):
        bad = bad | (v.isNotNull() & (v != "") & t.isNull())
    first = F.col("line_no") == 1
    orphan = F.col("names").isNull()  # the file's first line is missing, so its columns are unknown
    is_header = (F.col("_key") == F.array_join(F.col("names"), ",")) | (F.col("_key") == F.lit(CANONICAL_KEY))
    wrong_count = F.col("_count") != FIELD_COUNT
    reason = (F.when(first, F.lit(None).cast("string"))
               .when(F.col("_empty"), "empty")
               .when(orphan, "no_header")
               .when(is_header, "header")
               .when(wrong_count, "field_count")
               .when(bad, "bad_value"))
    is_data = ~first & ~F.col("_empty") & ~orphan & ~is_header & ~wrong_count
    return values.select(
        "file_path", "line_no", "line", reason.alias("reason"), is_data.alias("is_data"),
        *[t.alias(name) for t, name in zip(typed, TYPED_COLUMNS)],
        *vals,
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its file's header attached and classified.

    Lines of a file without a first line are kept, for the quarantine.
    """
    return classify_lines(lines.join(headers(lines), "file_path", "left"))


def typed_rows(parsed: DataFrame) -> DataFrame:
    """One typed row per data line; unreadable values are null, repeated lines stay."""
    return parsed.where(F.col("is_data")).select("file_path", "line_no", *TYPED_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Every line except first lines and clean data lines, with the first reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason", "line")


def landing_to_rows(lines: DataFrame) -> DataFrame:
    return typed_rows(parse_lines(lines))


def landing_line_quarantine(lines: DataFrame) -> DataFrame:
    return quarantine(parse_lines(lines))


def normalize_columns(lines: DataFrame) -> DataFrame:
    """One row per header field of each file: raw and lower-case name, collisions."""
    first = lines.where(F.col("line_no") == 1)
    raw = F.transform(split_fields(without_bom(without_cr(F.col("line")))), unquote)
    exploded = first.select("file_path", raw.alias("raw")).select(
        "file_path", F.transform("raw", lambda x: F.lower(x)).alias("lowered"),
        F.posexplode("raw").alias("pos", "raw_name"))
    name = F.lower(F.col("raw_name"))
    return exploded.select(
        "file_path", (F.col("pos") + 1).alias("position"), "raw_name", name.alias("name"),
        (F.size(F.filter("lowered", lambda x: x == name)) > 1).alias("collision"))


def schema_discovery(parsed: DataFrame) -> DataFrame:
    """Per header column over all data lines: counts of integer, other numeric,
    non-numeric and empty values, and the type they imply.

    One aggregate of conditional counts (partial on every partition), then
    an in-row unpivot; the row count is the number of columns.
    """
    data = parsed.where(F.col("is_data"))

    def kind(v):
        # 0 empty, 1 integer text, 2 other decimal or exponent text, 3 anything else
        return (F.when(v.isNull() | (v == ""), 0).when(v.rlike(INTEGER_TEXT), 1)
                 .when(v.rlike(DECIMAL_TEXT), 2).otherwise(3))

    kinds = data.select(*[kind(F.col(f"_raw_{c}")).alias(f"k{i}") for i, c in enumerate(CANONICAL)])
    aggs: list = []
    for i, _ in enumerate(CANONICAL):
        k = F.col(f"k{i}")
        aggs += [F.count_if(k == 1).alias(f"l{i}"), F.count_if(k == 2).alias(f"d{i}"),
                 F.count_if(k == 3).alias(f"s{i}"), F.count_if(k == 0).alias(f"n{i}")]
    counts = kinds.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"l{i}").alias("n_long"),
                 F.col(f"d{i}").alias("n_double"), F.col(f"s{i}").alias("n_string"),
                 F.col(f"n{i}").alias("n_null"))
        for i, c in enumerate(CANONICAL)
    ])
    long_, dbl, s = F.col("n_long"), F.col("n_double"), F.col("n_string")
    inferred = (F.when(long_ + dbl + s == 0, "string")
                 .when((dbl == 0) & (s == 0), "bigint")
                 .when(s == 0, "double")
                 .when(long_ + dbl == 0, "string")
                 .otherwise("mixed"))
    return (counts.select(F.inline(rows))
                  .select("column", inferred.alias("inferred_type"), "n_long", "n_double",
                          "n_string", "n_null"))


#: How to read files as text whose lines end in a line feed; a carriage return before it stays.
TEXT_LINES = {"recursiveFileLookup": "true", "lineSep": "\n"}


def relative_path(spark: SparkSession, folder: str) -> Column:
    """The path of the file a row was read from, relative to ``folder``."""
    root = qualify(spark, folder).rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    return F.when(F.startswith(path, F.lit(root)), F.substring(path, len(root) + 1, 1 << 30)).otherwise(path)


def lines_by_split(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """(file_path, split_start, line) of text ``files``, read from ``folder`` with the options of :data:`TEXT_LINES`."""
    return files.select(relative_path(spark, folder).alias("file_path"), F.col("_metadata.file_block_start").alias("split_start"),
                        F.col("value").alias("line"))


def number_lines(lines: DataFrame, path: str) -> DataFrame:
    """(file_path, line_no, line) from the rows of :func:`lines_by_split`, which are stored under ``path``.

    Spark reads a large file in several splits, and each task knows only the order of the lines in its own.  So lines are
    counted by split, and the counts of a file's earlier splits are added.  A final line feed ends the last line.
    """
    lines.withColumn("place", F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
    stored = lines.sparkSession.read.parquet(path)
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = stored.groupBy("file_path", "split_start").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "file_path", "split_start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("offset"))
    return stored.join(splits, ["file_path", "split_start"]).select(
        "file_path", (F.col("place") + F.col("offset")).alias("line_no"), "line")


def read_lines(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """(file_path, line_no, line) of every file under ``folder``, sub-folders included; the lines are stored under ``path``."""
    return number_lines(lines_by_split(spark, spark.read.options(**TEXT_LINES).text(folder), folder), path)
