"""One current row per transaction: the latest correction, repeated loads once.

Plan shape: "latest row per key" is a maximum over a struct that leads with
the load time, which Spark aggregates partially on every partition before
the shuffle.  Each map task therefore sends at most one row per key, so a
key that holds a large share of all rows (a file loaded many times, a junk
id) is reduced where it sits instead of landing whole in one reduce task.

Counting versions needs the distinct rows first: exact copies are collapsed
by a partial aggregate on all columns (shuffled by a hash of the whole row,
which spreads even a hot key's versions), then the per-key step runs with
its own partial aggregate as above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.operators.columns import KEY, LOADED_AT


def latest_per_key(df: DataFrame, key: str = KEY, order: str = LOADED_AT,
                   with_counts: bool = False, extra: tuple[Column, ...] = ()) -> DataFrame:
    """Per ``key`` the row with the greatest ``order`` value.

    Rows tied on ``order`` are resolved by the remaining columns, so the
    choice is deterministic.  With ``with_counts`` two columns are added:
    ``versions`` (distinct rows seen for the key; NaN equals NaN and null
    equals null) and ``stored_rows`` (all rows, repeats included).  Without it,
    ``extra`` aggregates over each key's rows become the last columns.
    """
    cols = df.columns
    others = [c for c in cols if c not in (key, order)]
    latest = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_latest")
    if with_counts:
        # Exact repeats collapse here; grouping keys treat NaN as equal to NaN.
        df = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        extra = (F.count(F.lit(1)).alias("versions"), F.sum("_copies").alias("stored_rows"))
    reduced = df.groupBy(key).agg(latest, *extra)
    out = [F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in cols]
    return reduced.select(*out, *reduced.columns[2:])


def current_transactions(raw: DataFrame, key: str = KEY, order: str = LOADED_AT) -> DataFrame:
    """All columns of the kept row plus ``versions``."""
    return latest_per_key(raw, key, order, with_counts=True).drop("stored_rows")
