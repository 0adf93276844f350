"""Column expressions shared by the operators; all JVM-side built-ins."""

from medallo.functions.values import (
    MISSING_TOKENS,
    base_name,
    null_if_missing,
    parse_date,
    parse_decimal,
    parse_utc_timestamp,
    quoted_list,
    strict_flag,
)

__all__ = [
    "MISSING_TOKENS",
    "base_name",
    "null_if_missing",
    "parse_date",
    "parse_decimal",
    "parse_utc_timestamp",
    "quoted_list",
    "strict_flag",
]
