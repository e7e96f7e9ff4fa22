"""Turning archived price documents into the daily price history.

A history row is one (date, product_id, finish).  The archive can list a
key several times: documents re-landed later, folders landed twice, a
product listed twice in one document.  The row that landed last, and
within a document the one furthest down, supplies every column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holofoil.operators.dedup import latest_per_key

HISTORY_KEY = ["date", "product_id", "finish"]
PRICE_COLUMNS = ["market_price", "low_price", "direct_low_price"]
# Provenance kept in the warehouse so that later loads can be merged with
# the same winner rule, whatever the batch boundaries.
ORDER_COLUMNS = ["landed_at", "pos"]

DIGITS_ONLY = r"^[0-9]+\z"


def is_numeric_folder(group_dir) -> Column:
    c = F.col(group_dir) if isinstance(group_dir, str) else group_dir
    return F.coalesce(c.rlike(DIGITS_ONLY), F.lit(False))


def is_valid_archive_row() -> Column:
    """A row loads when it names a product and sits in an all-digit group folder."""
    return F.col("product_id").isNotNull() & is_numeric_folder("group_dir")


def normalize_archive(archive: DataFrame) -> DataFrame:
    """Valid archive rows as history rows, keeping the ordering columns.

    An absent finish becomes ``''``; prices pass through unchanged.
    """
    return archive.filter(is_valid_archive_row()).select(
        F.col("archive_date").alias("date"),
        "product_id",
        F.col("group_dir").try_cast("bigint").alias("group_id"),
        F.coalesce(F.col("sub_type_name"), F.lit("")).alias("finish"),
        *PRICE_COLUMNS,
        *ORDER_COLUMNS,
    )


def dedup_history(rows: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per (date, product_id, finish): latest landed_at, then highest pos."""
    payload = ["group_id", *PRICE_COLUMNS] + (ORDER_COLUMNS if keep_order else [])
    out = latest_per_key(rows, HISTORY_KEY, ORDER_COLUMNS, payload)
    cols = ["date", "product_id", "group_id", "finish", *PRICE_COLUMNS]
    return out.select(*cols, *(ORDER_COLUMNS if keep_order else []))


def _date_lit(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def build_history(archive: DataFrame, first_date=None, as_of=None, keep_order: bool = False) -> DataFrame:
    """The de-duplicated history of every archive date in [first_date, as_of].

    Date bounds are applied to the archive before anything else, so they
    reach the scan as pushed filters.
    """
    if first_date is not None:
        archive = archive.filter(F.col("archive_date") >= _date_lit(first_date))
    if as_of is not None:
        archive = archive.filter(F.col("archive_date") <= _date_lit(as_of))
    return dedup_history(normalize_archive(archive), keep_order=keep_order)
