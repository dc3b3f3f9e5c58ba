"""Typed reading of numeric text and the two derived time/amount features.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.  Text is matched against
an explicit grammar before it is cast, which keeps ANSI mode from failing the
job on junk such as ``n/a`` or ``1,5`` and keeps Spark-only spellings such as
``1d`` or ``Infinity`` from being read as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits with an optional fraction or a bare fraction,
# then an optional exponent: 1, -1.5, .5, 86400., 1.2345e+05.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Optional sign and digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

SECONDS_PER_DAY = 86400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
# The job's weekend test: a remainder modulo one day compared with five days.
WEEKEND_APPROX_THRESHOLD = 5 * SECONDS_PER_DAY
# Second 0 is Monday 00:00, so Saturday starts five days into the week.
WEEKEND_WEEKLY_START = 5 * SECONDS_PER_DAY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ASCII white space: space, tab, line feed, carriage return, vertical tab, form feed.
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"


def trim_ascii(c) -> Column:
    """Strip leading and trailing ASCII white space (a plain character trim, no regex)."""
    return F.trim(_col(c), F.lit(ASCII_WHITESPACE))


def parse_decimal_text(c, nan_text: str | None = "NaN") -> Column:
    """Text to double: decimal or exponent text is its number, ``nan_text`` is NaN,
    anything else (``n/a``, empty, ``1,5``, a Unicode minus) is null."""
    t = trim_ascii(c)
    parsed = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    if nan_text is not None:
        parsed = parsed.when(t == F.lit(nan_text), F.lit(float("nan")))
    return parsed


def parse_whole_number_text(c) -> Column:
    """Decimal or exponent text to bigint when its value is a whole number in
    bigint range (``1.2345e+05`` is 123450, ``86400.0`` is 86400)."""
    t = trim_ascii(c)
    # Whole if the exponent moves every digit but trailing zeros before the point.
    exponent = F.when(t.rlike("[eE]"), F.regexp_extract(t, "[eE]([+-]?[0-9]+)$", 1).try_cast("int")).otherwise(0)
    digits = F.regexp_replace(F.regexp_extract(t, r"^[+-]?([0-9.]*)", 1), r"\.", "")
    kept = F.length(F.regexp_replace(digits, "0+$", ""))
    whole = (kept == 0) | (exponent - F.length(F.regexp_extract(t, r"\.([0-9]*)", 1)) + F.length(digits) - kept >= 0)
    return F.when(t.rlike(DECIMAL_TEXT) & whole, t.try_cast("decimal(38,18)").try_cast("bigint"))


def amount_log(amount) -> Column:
    """ln(amount) for positive amounts, else 0.0; NaN stays NaN. Not ln(1 + amount)."""
    a = _col(amount)
    return (F.when(F.isnan(a), a)
            .when(a > 0, F.log(a))
            .otherwise(F.lit(0.0)))


def weekend_flag_approx(seconds) -> Column:
    """The job's flag: 1.0 when seconds % 86400 > 432000, else 0.0 (null too).

    A remainder modulo one day never exceeds five days, so this is 0.0 on
    every row; it is kept because trained models expect the column.
    """
    t = _col(seconds)
    return F.when((t % SECONDS_PER_DAY) > WEEKEND_APPROX_THRESHOLD, 1.0).otherwise(0.0)


def weekend_flag_weekly(seconds) -> Column:
    """1.0 on Saturday and Sunday of the week that starts at second 0, else 0.0."""
    t = _col(seconds)
    return F.when(F.pmod(t, F.lit(SECONDS_PER_WEEK)) >= WEEKEND_WEEKLY_START, 1.0).otherwise(0.0)
