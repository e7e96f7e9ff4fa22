"""Parsing numbers held as text (inventory cells)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  ASCII digits only.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c) -> Column:
    """True when the text, trimmed of spaces, is a decimal number; false for null."""
    return F.coalesce(F.trim(_col(c)).rlike(DECIMAL_TEXT), F.lit(False))


def decimal_or_null(c) -> Column:
    """The number a text cell holds, or null when it holds none ('', 'NaN', 'n/a', '$5')."""
    c = _col(c)
    return F.when(is_decimal_text(c), F.trim(c).try_cast("double"))


def decimal_or_zero(c) -> Column:
    """As :func:`decimal_or_null`, with 0 in place of a missing number."""
    return F.coalesce(decimal_or_null(c), F.lit(0.0))
