"""Scalar column functions: missing values, dates, numbers, times and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from medallo.retail import DECIMAL_TYPE

# Text values that CSV readers of the landing files treat as a missing value.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Whole-text shapes accepted by the parsers; anything else is null.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: str | Column) -> Column:
    """The text itself, or null when it is one of the missing-value spellings."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def parse_date(c: str | Column) -> Column:
    """A date when the whole text is ``yyyy-MM-dd`` naming a real calendar day, else null."""
    c = _col(c)
    return F.when(c.rlike(_DATE_TEXT), c.try_cast("date"))


def parse_decimal(c: str | Column, dtype: str = DECIMAL_TYPE) -> Column:
    """An exact decimal for plain numbers (optional minus, digits, optional fraction).

    The cast rounds half-up to the scale of ``dtype``; grouping commas, currency
    signs, exponents, NaN and infinity give null, as does an overflow.
    """
    c = _col(c)
    return F.when(c.rlike(_NUMBER_TEXT), c.try_cast(dtype))


def parse_utc_timestamp(c: str | Column) -> Column:
    """A UTC instant for ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ssZ``, else null.

    The explicit offset makes the result independent of the session time zone.
    """
    c = _col(c)
    spaced = F.regexp_replace(F.regexp_replace(c, "T", " "), "Z$", "")
    parsed = F.try_to_timestamp(F.concat(spaced, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(c.rlike(_TIME_TEXT), parsed)


def strict_flag(c: str | Column) -> Column:
    """True only for the text ``true`` or ``1`` in any case; everything else is false."""
    return F.coalesce(F.lower(_col(c).cast("string")).isin("true", "1"), F.lit(False))


def base_name(path: str | Column) -> Column:
    """The text after the last slash of a path."""
    return F.substring_index(_col(path), "/", -1)


def quoted_list(arr: str | Column) -> Column:
    """Render an array of names as ``['a', 'b']``."""
    inner = F.array_join(F.transform(_col(arr), lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ", ")
    return F.concat(F.lit("["), inner, F.lit("]"))
