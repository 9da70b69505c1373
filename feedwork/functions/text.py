"""Text helpers for landed CSV-like lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space removed around CSV tokens: blank, tab, carriage return, line feed.
BLANKS = " \t\r\n"

INTEGER_RE = r"^[+-]?[0-9]+$"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip(col: Column) -> Column:
    """Trim blanks, tabs, carriage returns and line feeds from both ends."""
    return F.btrim(col, F.lit(BLANKS))


def token(tokens: Column, i: int) -> Column:
    """The ``i``-th (0-based) token of an array, null when absent."""
    return F.get(tokens, i)


def as_integer(text: Column, type_: str = "bigint") -> Column:
    """Integer text (optional sign, digits only) cast to ``type_``; null otherwise."""
    return F.when(text.rlike(INTEGER_RE), text.try_cast(type_))


def as_decimal_text(text: Column) -> Column:
    """``text`` when it is a plain decimal number, else null."""
    return F.when(text.rlike(DECIMAL_RE), text)
