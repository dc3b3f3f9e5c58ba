"""Type repair and feature derivation for raw transactions.

The raw table arrives the way a schema-inferring crawler delivers it: the
time is a ``struct<long, string>`` choice column, ``v9`` is text, and the
label may be missing.  Every step here is a row-local projection, so it
fuses into the scan's code-generated stage and streams apply it unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.functions.numeric import (
    amount_log,
    parse_decimal_text,
    parse_whole_number_text,
    weekend_flag_approx,
)
from txnguard.operators.columns import (
    AMOUNT,
    FEATURES,
    KEY,
    LABEL,
    PC_COLUMNS,
    TEXT_COMPONENT,
    TIME_SECONDS,
    TIME_STRUCT,
    normalize_column_names,
)
from txnguard.operators.current import latest_per_key

CLEAN_COLUMNS = [KEY] + PC_COLUMNS + [AMOUNT, TIME_SECONDS, "amount_log", "is_weekend_approx",
                                      LABEL, "is_valid"]


def _usable(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def coerce_numeric(df: DataFrame, exclude: tuple[str, ...] = (LABEL,)) -> DataFrame:
    """Every top-level string column except those in ``exclude`` becomes a double.

    Bad text becomes null instead of failing the job; ``NaN`` text is NaN.
    Other column types are left as they are.  One projection, not a chain.
    """
    skip = {c.lower() for c in exclude}
    changes = {f.name: parse_decimal_text(F.col(f.name))
               for f in df.schema.fields
               if f.dataType.simpleString() == "string" and f.name.lower() not in skip}
    return df.withColumns(changes) if changes else df


def time_seconds(df: DataFrame, time_col: str = TIME_STRUCT) -> Column:
    """The integer branch of the time choice column, or the column itself when
    it is already a scalar (a plain CSV read gives a number, not a struct)."""
    dtype = df.schema[time_col].dataType.simpleString()
    if dtype.startswith("struct"):
        return F.col(f"{time_col}.long")
    return F.col(time_col).try_cast("bigint")


def time_recovered(df: DataFrame, time_col: str = TIME_STRUCT) -> Column:
    """The integer branch, else seconds kept as text when they are a whole number."""
    dtype = df.schema[time_col].dataType.simpleString()
    if not dtype.startswith("struct"):
        return F.col(time_col).try_cast("bigint")
    return F.coalesce(F.col(f"{time_col}.long"), parse_whole_number_text(F.col(f"{time_col}.string")))


def resolve_choice(df: DataFrame, recover_text: bool = False) -> DataFrame:
    """Flatten the time choice column to ``time_seconds`` and drop the struct."""
    seconds = time_recovered(df) if recover_text else time_seconds(df)
    return df.withColumn(TIME_SECONDS, seconds).drop(TIME_STRUCT)


def with_features(df: DataFrame) -> DataFrame:
    """Append amount_log and is_weekend_approx to a table with amount and time_seconds."""
    return df.withColumns({
        "amount_log": amount_log(AMOUNT),
        "is_weekend_approx": weekend_flag_approx(TIME_SECONDS),
    })


def validity(label: Column, features: list[Column]) -> Column:
    """Usable by the model: a 0/1 label and no null or NaN feature."""
    cond = label.isin(0, 1) & label.isNotNull()
    for c in features:
        cond = cond & _usable(c)
    return cond


def repair_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Row by row: repaired v9, time_seconds, derived features, int label and
    ``is_valid``.  Columns in ``keep`` (for example ingested_at) are carried."""
    df = normalize_column_names(raw)
    v9 = parse_decimal_text(F.col(TEXT_COMPONENT)) \
        if df.schema[TEXT_COMPONENT].dataType.simpleString() == "string" \
        else F.col(TEXT_COMPONENT).cast("double")
    typed = df.select(
        F.col(KEY),
        *[(v9 if c == TEXT_COMPONENT else F.col(c).cast("double")).alias(c) for c in PC_COLUMNS],
        F.col(AMOUNT).cast("double").alias(AMOUNT),
        time_seconds(df).alias(TIME_SECONDS),
        F.col(LABEL).try_cast("int").alias(LABEL),
        *[F.col(k) for k in keep],
    )
    featured = with_features(typed)
    valid = validity(F.col(LABEL), [F.col(c) for c in FEATURES])
    return featured.select(*CLEAN_COLUMNS[:-1], valid.alias("is_valid"), *keep)


def clean_feature_table(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One current row per transaction with typed features, label and validity."""
    current = latest_per_key(normalize_column_names(raw))
    return repair_rows(current, keep)


INVALID_REASONS = ["label", "time", "amount", "v9", "v"]


def invalid_row_quarantine(raw: DataFrame) -> DataFrame:
    """Current transactions the model cannot use, with every reason that applies.

    Reasons, in order: label (null or not 0/1), time (no integer seconds),
    amount (null or NaN), v9 (unreadable or NaN), v (another component null
    or NaN).  The raw time text and v9 text are kept for inspection.
    """
    current = latest_per_key(normalize_column_names(raw))
    df = current.select(
        F.col(KEY),
        F.col(f"{TIME_STRUCT}.string").alias("time_text") if
        current.schema[TIME_STRUCT].dataType.simpleString().startswith("struct")
        else F.lit(None).cast("string").alias("time_text"),
        F.col(TEXT_COMPONENT).cast("string").alias("v9_text"),
        F.col(LABEL).try_cast("int").alias("_label"),
        time_seconds(current).alias("_time"),
        F.col(AMOUNT).cast("double").alias("_amount"),
        parse_decimal_text(F.col(TEXT_COMPONENT)).alias("_v9"),
        *[F.col(c).cast("double").alias(c) for c in PC_COLUMNS if c != TEXT_COMPONENT],
    )
    others_bad = F.lit(False)
    for c in PC_COLUMNS:
        if c != TEXT_COMPONENT:
            others_bad = others_bad | ~_usable(F.col(c))
    checks = [
        ("label", ~(F.col("_label").isNotNull() & F.col("_label").isin(0, 1))),
        ("time", F.col("_time").isNull()),
        ("amount", ~_usable(F.col("_amount"))),
        ("v9", ~_usable(F.col("_v9"))),
        ("v", others_bad),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda x: x.isNotNull())
    return (df.select(KEY, reasons.alias("reasons"), "time_text", "v9_text")
              .where(F.size("reasons") > 0))
