"""Calendar helpers for the incremental importer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, str)):
        return F.lit(str(value)).cast("date")
    raise TypeError(f"not a date: {value!r}")


def day_range(start, end) -> Column:
    """Every day from ``start`` through ``end`` inclusive, as an array.

    Empty when ``start`` is after ``end``: an unguarded ``sequence`` would
    count backwards.
    """
    s, e = _date(start), _date(end)
    return F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))
