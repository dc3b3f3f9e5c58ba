"""Column roles and the model's feature list."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

KEY = "txn_id"
LABEL = "class"
LOADED_AT = "ingested_at"
AMOUNT = "amount"
TIME_STRUCT = "time"
TIME_SECONDS = "time_seconds"
TEXT_COMPONENT = "v9"

PC_COLUMNS = [f"v{i}" for i in range(1, 29)]
DERIVED_FEATURES = ["amount_log", "is_weekend_approx"]
# The 32 documented features, in the order the model sees them.
FEATURES = PC_COLUMNS + [AMOUNT, TIME_SECONDS] + DERIVED_FEATURES
# Columns that identify or describe a row and must never become features.
NEVER_FEATURES = {LABEL, KEY, "card_id", "merchant_id", LOADED_AT, TIME_STRUCT}

_PC_NAME = re.compile(r"^v([0-9]+)$")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case every top-level column name; two names that differ only in
    case are rejected rather than silently merged."""
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {original!r} collide when lower-cased")
        seen[low] = original
    if lowered == df.columns:
        return df
    return df.toDF(*lowered)


def select_features(schema: StructType | list[str]) -> list[str]:
    """The feature list for a working table: v1..v28 in numeric order, then
    amount, time_seconds, amount_log and is_weekend_approx.

    Names are compared case-insensitively and column order does not matter.
    The derived columns may be absent from a raw schema (they are computed
    from time and amount); the principal components and amount must exist.
    """
    names = schema.fieldNames() if isinstance(schema, StructType) else list(schema)
    lowered = {n.lower() for n in names}
    pcs = sorted((n for n in lowered if _PC_NAME.match(n)), key=lambda n: int(n[1:]))
    if pcs != PC_COLUMNS:
        raise ValueError(f"expected principal components v1..v28, found {pcs}")
    if AMOUNT not in lowered:
        raise ValueError("the input has no amount column")
    features = pcs + [AMOUNT, TIME_SECONDS] + DERIVED_FEATURES
    leaked = NEVER_FEATURES.intersection(features)
    if leaked:
        raise ValueError(f"columns {sorted(leaked)} can never be features")
    return features


def assert_no_label_leak(features: list[str]) -> None:
    leaked = NEVER_FEATURES.intersection(f.lower() for f in features)
    if leaked:
        raise ValueError(f"columns {sorted(leaked)} can never be features")
