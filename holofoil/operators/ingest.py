"""Incremental loading of the price archive into the warehouse.

The importer keeps a high-water mark, the latest stored date.  A run visits
every day from the mark + 1 (or the first archive date) through ``as_of``
that has no stored row, loads what the archive holds for those days, and
builds the catalog of groups it sees for the first time.  A day skipped
because its archive was missing is not revisited once a later day loads,
unless a backfill is asked for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holofoil.functions.calendar import day_range
from holofoil.operators.catalog import catalog_import, uncached_groups, upsert_products
from holofoil.operators.dedup import latest_per_key
from holofoil.operators.history import (
    HISTORY_KEY,
    ORDER_COLUMNS,
    PRICE_COLUMNS,
    dedup_history,
    is_numeric_folder,
    normalize_archive,
)
from holofoil.sources.warehouse import deal_history

# Rows that one task scans are counted in so many partitions.
PARTS_PER_SCAN_TASK = 16


def high_water_mark(history: DataFrame) -> Column:
    """Latest stored date as a scalar column; null when nothing is stored."""
    return history.select(F.max("date")).scalar()


def pending_dates(history: DataFrame, as_of: dt.date, first_date: dt.date, backfill: bool = False) -> DataFrame:
    """Days the next run visits, ascending, skipping days already stored.

    Normally from the day after the high-water mark through ``as_of``; with
    ``backfill`` every day from ``first_date``.  Never runs backwards.  The
    result has one row per calendar day, so its size follows the calendar.
    """
    spark = history.sparkSession
    if backfill:
        start = F.lit(first_date)
    else:
        start = F.coalesce(F.date_add(high_water_mark(history), 1), F.lit(first_date))
    days = spark.range(1).select(F.explode(day_range(start, F.lit(as_of))).alias("date"))
    return days.join(history.select("date").distinct(), "date", "left_anti").orderBy("date")


def archive_rows_of(archive: DataFrame, days: list[dt.date]) -> DataFrame:
    """Archive rows of the given days.

    The days are a calendar-sized list that reaches the scan as literals,
    which skips the files and row groups of other days.
    """
    return archive.filter(F.col("archive_date").isin(days) if days else F.lit(False))


def counted_history(archive: DataFrame) -> DataFrame:
    """De-duplicated history rows, each with the number of ``listings`` that it stands for."""
    return latest_per_key(normalize_archive(archive), HISTORY_KEY, ORDER_COLUMNS, ["group_id", *PRICE_COLUMNS, *ORDER_COLUMNS],
                          extra={"listings": F.count(F.lit(1))})


def load_counts(archive: DataFrame) -> DataFrame:
    """Valid rows per archive date before de-duplication, and distinct keys among them.

    Counting holds the keys of a whole partition in memory.  The number of partitions
    therefore follows that of the archive's scan, which grows with its files.
    """
    rows = normalize_archive(archive).select(*HISTORY_KEY)
    parts = PARTS_PER_SCAN_TASK * rows.rdd.getNumPartitions()
    per_key = rows.repartition(parts, *HISTORY_KEY).groupBy("date", "product_id", "finish").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy(F.col("date").alias("archive_date")).agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("keys")
    )


def merge_history(stored: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Upsert normalized archive rows into stored history rows of the same dates.

    Both sides carry (landed_at, pos); the latest wins whatever the order in
    which batches arrive, so reloading a batch changes nothing.  The rows are dealt in the
    stored layout first, so they move once for both the merge and the write.
    """
    cols = ["date", "product_id", "group_id", "finish", "market_price", "low_price", "direct_low_price",
            "landed_at", "pos"]
    touched = batch_rows.select("date").distinct()
    existing = stored.join(F.broadcast(touched), "date", "left_semi").select(*cols)
    return dedup_history(deal_history(existing.unionByName(batch_rows.select(*cols))), keep_order=True)


def catalog_additions(feed: DataFrame, groups: DataFrame, products: DataFrame, new_history: DataFrame,
                      refresh: bool = False) -> DataFrame:
    """Catalog rows of groups seen in ``new_history`` whose catalog is not stored yet.

    Each such group contributes its earliest catalog document.  With
    ``refresh``, every seen group is reloaded.
    """
    seen = new_history.select("group_id", "date")
    return catalog_import(feed, groups, seen if refresh else uncached_groups(seen, products))


def updated_catalog(feed, groups, products, new_history, refresh=False) -> DataFrame:
    return upsert_products(products, catalog_additions(feed, groups, products, new_history, refresh))


def archive_rejects(archive: DataFrame, first_date: dt.date, last_date: dt.date) -> DataFrame:
    """What a load skips: days with no archive, non-numeric folders, rows without product id."""
    spark = archive.sparkSession
    days = spark.range(1).select(F.explode(day_range(F.lit(first_date), F.lit(last_date))).alias("archive_date"))
    present = archive.select("archive_date").distinct()
    missing = days.join(present, "archive_date", "left_anti").select(
        F.lit("missing_date").alias("kind"), "archive_date", F.lit(None).cast("string").alias("group_dir"),
        F.lit(0).cast("long").alias("rows"),
    )
    numeric = is_numeric_folder("group_dir")
    bad_folder = archive.filter(~numeric).groupBy("archive_date", "group_dir").agg(
        F.count(F.lit(1)).alias("rows")).select(F.lit("bad_folder").alias("kind"), "archive_date", "group_dir", "rows")
    no_id = archive.filter(numeric & F.col("product_id").isNull()).groupBy("archive_date", "group_dir").agg(
        F.count(F.lit(1)).alias("rows")).select(F.lit("no_product_id").alias("kind"), "archive_date", "group_dir",
                                                "rows")
    return missing.unionByName(bad_folder).unionByName(no_id)


def history_conflicts(archive: DataFrame) -> DataFrame:
    """Keys listed more than once on a date with different prices, and the price kept.

    Two aggregation levels: first per (key, price triple), then per key, so
    every step combines map-side.
    """
    rows = normalize_archive(archive)
    key = ["date", "product_id", "finish"]
    triple = ["market_price", "low_price", "direct_low_price"]
    per_variant = rows.groupBy(*key, *triple).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("landed_at", "pos")).alias("last")
    )
    per_key = per_variant.groupBy(*key).agg(
        F.sum("n").cast("long").alias("listed"),
        F.count(F.lit(1)).alias("variants"),
        F.max(F.struct(F.col("last.landed_at").alias("landed_at"), F.col("last.pos").alias("pos"),
                       F.col("market_price"))).alias("kept"),
    )
    return per_key.filter(F.col("variants") >= 2).select(
        *key, "listed", "variants", F.col("kept.market_price").alias("kept_market_price")
    )


def duplicate_documents(archive: DataFrame) -> DataFrame:
    """(archive_date, group_dir) folders whose rows landed at two or more times."""
    per_landing = archive.groupBy("archive_date", "group_dir", "landed_at").agg(F.count(F.lit(1)).alias("n"))
    per_doc = per_landing.groupBy("archive_date", "group_dir").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.sum("n").cast("long").alias("rows"),
    )
    return per_doc.filter(F.col("copies") >= 2)


def archive_lateness(archive: DataFrame, late_after_days: int = 2) -> DataFrame:
    """When each archive date first landed, how many days after it, and whether that is late."""
    per_folder = archive.groupBy("archive_date", "group_dir").agg(F.min("landed_at").alias("first"))
    per_date = per_folder.groupBy("archive_date").agg(
        F.min("first").alias("first_landed_at"), F.count(F.lit(1)).alias("folders")
    )
    lag = F.datediff(F.to_date("first_landed_at"), F.col("archive_date"))
    return per_date.select(
        "archive_date", "first_landed_at", lag.cast("int").alias("lag_days"),
        (lag > late_after_days).alias("late"), "folders",
    )


def late_dates(archive: DataFrame, late_after_days: int = 2) -> DataFrame:
    return archive_lateness(archive, late_after_days).filter("late").select(F.col("archive_date").alias("date"))


@dataclass(frozen=True)
class Schedule:
    """A daily import schedule: runs at ``run_time`` from ``first_run`` through ``last_run``."""

    first_date: dt.date
    first_run: dt.date
    last_run: dt.date
    run_time: dt.time = dt.time(6, 0)


def _at(day: Column, time: dt.time) -> Column:
    """The wall-clock timestamp of ``time`` on ``day``."""
    return F.to_timestamp_ntz(F.concat(day.cast("string"), F.lit(" " + time.strftime("%H:%M:%S"))))


def replay_schedule(archive: DataFrame, schedule: Schedule) -> DataFrame:
    """Which archive dates a daily schedule loads, and how many keys each gets.

    A date is visible to a run once one of its valid rows has landed by the
    run's time; its first chance is the first run on or after both the date
    itself and that landing.  A date loads exactly when no later date got
    an earlier first chance: such a date would load first and move the
    high-water mark past it.  This turns the day-by-day replay into one
    aggregation per date, a running minimum over the (calendar-sized) list
    of dates, and one join back to the rows visible at the loading run.
    """
    rows = normalize_archive(archive).filter(F.col("date") >= F.lit(schedule.first_date))
    first_seen = rows.groupBy("date").agg(F.min("landed_at").alias("first_landed"))
    landed_day = F.to_date("first_landed")
    seen_run = F.when(F.col("first_landed") <= _at(landed_day, schedule.run_time), landed_day).otherwise(
        F.date_add(landed_day, 1))
    chance = F.greatest(F.col("date"), seen_run, F.lit(schedule.first_run))
    firsts = first_seen.select("date", chance.alias("run_day")).filter(F.col("run_day") <= F.lit(schedule.last_run))
    # One row per archive date: the running minimum spans the calendar, not the data.
    later = Window.orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    loaded = firsts.withColumn("later_min", F.min("run_day").over(later)).filter(
        F.col("later_min").isNull() | (F.col("later_min") >= F.col("run_day"))
    ).select("date", "run_day")
    visible = rows.join(F.broadcast(loaded.withColumn("run_at", _at(F.col("run_day"), schedule.run_time))), "date").filter(
        F.col("landed_at") <= F.col("run_at"))
    keys = visible.select("date", "product_id", "finish").distinct()
    return keys.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
