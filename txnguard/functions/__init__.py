"""Column expressions: text parsing, derived features and CSV line handling."""

from txnguard.functions.numeric import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    amount_log,
    parse_decimal_text,
    parse_whole_number_text,
    trim_ascii,
    weekend_flag_approx,
    weekend_flag_weekly,
)

__all__ = [
    "DECIMAL_TEXT",
    "INTEGER_TEXT",
    "amount_log",
    "parse_decimal_text",
    "parse_whole_number_text",
    "trim_ascii",
    "weekend_flag_approx",
    "weekend_flag_weekly",
]
