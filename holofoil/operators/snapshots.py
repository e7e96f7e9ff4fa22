"""Dated snapshot logs of tracked items and of the whole market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holofoil.operators.dedup import latest_per_key
from holofoil.operators.movers import with_change
from holofoil.schemas import SNAPSHOT_COLUMNS

LOG_KEY = ["date", "product_key"]


def merge_snapshots(log: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per (date, product_key): batch rows replace log rows of their date and key.

    Other log rows stay, earlier same-day rows included; exact repeats
    collapse.  Merging the same batch again gives the same log.
    """
    tagged = log.select(*SNAPSHOT_COLUMNS).withColumn("__batch", F.lit(0)).unionByName(
        batch.select(*SNAPSHOT_COLUMNS).withColumn("__batch", F.lit(1))
    )
    payload = [c for c in SNAPSHOT_COLUMNS if c not in LOG_KEY]
    # The batch flag decides; the remaining fields only make the pick deterministic.
    order = ["__batch", "product_id", "finish"]
    return latest_per_key(tagged, LOG_KEY, order, payload).select(*SNAPSHOT_COLUMNS)


def log_changes(log: DataFrame) -> DataFrame:
    """Price change of each (product_id, finish) between the log's two latest dates."""
    dates = log.select("date").distinct()
    new_date = dates.select(F.max("date")).scalar()
    old_date = dates.filter(F.col("date") < new_date).select(F.max("date")).scalar()
    cols = ["product_id", "finish"]
    new_rows = latest_per_key(log.filter(F.col("date") == new_date), cols, ["product_key", "market_price"],
                              ["product_key", "market_price"])
    old_rows = latest_per_key(log.filter(F.col("date") == old_date), cols, ["market_price"], ["market_price"])
    paired = new_rows.select(*cols, "product_key", F.col("market_price").alias("new_price")).join(
        old_rows.select(*cols, F.col("market_price").alias("old_price")), cols
    )
    changed = with_change(paired, "old_price", "new_price")
    return changed.select(
        *cols, "product_key", old_date.alias("old_date"), new_date.alias("new_date"),
        "old_price", "new_price", "dollar_change", "percent_change",
    )
