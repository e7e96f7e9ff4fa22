"""Snapshot-log jobs: logging the day's prices and reading the logs back."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holofoil.operators import lists
from holofoil.operators.history import build_history
from holofoil.operators.ingest import archive_rows_of
from holofoil.operators.prices import finish_prices
from holofoil.operators.ranking import row_number_by
from holofoil.operators.snapshots import log_changes, merge_snapshots
from holofoil.plans.catalog import market_batch_keys
from holofoil.plans.common import first_prices, landed_dates, live_day, refreshed_catalog
from holofoil.plans.portfolio import upsert_inventory, upsert_watchlist
from holofoil.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_LOG
from holofoil.session import fresh_work_dir
from holofoil.sources.tables import read_table
from holofoil.sources.versions import publish, read_current

logger = logging.getLogger(__name__)


def tracked_batch(tracked: DataFrame, prices: DataFrame, as_of: dt.date, match_finish: bool = False) -> DataFrame:
    """Today's rows for tracked items: their saved identity with the live price.

    The live listing is matched on (group_id, product_id) whatever its
    finish; the logged finish stays the saved one.  With ``match_finish`` it must
    have the saved finish too, and ``prices`` one row for each.  Items without a live
    listing or without a group drop out.
    """
    key = ["group_id", "product_id", *(["finish"] if match_finish else [])]
    items = tracked.filter(F.col("group_id").isNotNull()).drop("market_price", "low_price", "source")
    return items.join(prices.select(*key, "market_price", "low_price"), key).withColumn("date", F.lit(as_of)).select(*SNAPSHOT_COLUMNS)


def publish_snapshots(landed: DataFrame, batch: DataFrame, target: str) -> DataFrame:
    """Merge a batch into the log in the folder ``target`` and return the log.

    The first run starts from the ``landed`` log, later ones go on from what the last one
    stored.  The number of rows logged goes to the Python log.  An empty batch writes no log.
    """
    batch = publish(batch, f"{target}/batch")
    stored = read_current(batch.sparkSession, f"{target}/log", SNAPSHOT_LOG)
    rows = batch.count()
    logger.info("%d snapshot rows logged in %s", rows, target)
    merged = merge_snapshots(landed if stored is None else stored, batch)
    return publish(merged, f"{target}/log") if rows else merged


def snapshot_tracked(spark: SparkSession, root: str, as_of: dt.date | None = None, target: str | None = None,
                     match_finish: bool = False) -> DataFrame:
    """Log the live price of every tracked item in the log that ``target`` holds (default: a new folder).

    ``as_of`` is the day to log them for, by default the day the live feed was fetched.  An item
    gets the price of its product's first listing, or with ``match_finish`` of the first one in
    the saved finish; items that are not on sale in that finish are then not logged.
    """
    prices = finish_prices(read_table(spark, root, "live_prices")) if match_finish else first_prices(spark, root)
    tracked = lists.tracked_items(read_table(spark, root, "watchlist"), read_table(spark, root, "inventory"))
    batch = tracked_batch(tracked, prices, as_of or live_day(spark, root), match_finish)
    return publish_snapshots(read_table(spark, root, "snapshot_log"), batch,
                             target or fresh_work_dir(spark, "tracked-log"))


def collector_day(spark: SparkSession, root: str, as_of: dt.date | None = None, target: str | None = None) -> DataFrame:
    """Save the picked items to the lists in ``target``, then log the price of everything now on them.

    Returns the rows logged.  A run that stops leaves each list and the log as it was or as it
    will be; the next run completes the rest, and a second one changes nothing.
    """
    target, day = target or fresh_work_dir(spark, "collector"), as_of or live_day(spark, root)
    watchlist, inventory = upsert_watchlist(spark, root, target), upsert_inventory(spark, root, target)
    batch = tracked_batch(lists.tracked_items(watchlist, lists.as_text(inventory)), first_prices(spark, root), day)
    publish_snapshots(read_table(spark, root, "snapshot_log"), batch, target)
    return read_current(spark, f"{target}/batch", SNAPSHOT_LOG)


def catch_up_snapshots(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Log the archived prices of all tracked items for the days on which no snapshot was taken.

    These are the history dates between the log's first and last date that it has no row of.
    An item is logged if its product and finish have a price row that day.  Returns the added rows.
    """
    target = target or fresh_work_dir(spark, "tracked-log")
    stored = read_current(spark, f"{target}/log", SNAPSHOT_LOG)
    log = read_table(spark, root, "snapshot_log") if stored is None else stored
    logged = sorted(r["date"] for r in log.select("date").distinct().collect() if r["date"])
    within = landed_dates(spark, root).filter(F.col("date").between(logged[0], logged[-1]) if logged else F.lit(False))
    missed = [r["date"] for r in within.collect() if r["date"] not in logged]
    items = lists.tracked_items(read_table(spark, root, "watchlist"), read_table(spark, root, "inventory"))
    history = build_history(archive_rows_of(read_table(spark, root, "price_archive"), missed))
    prices = history.select("date", "product_id", "finish", "market_price", "low_price")
    batch = items.drop("market_price", "low_price").join(prices, ["product_id", "finish"]).select(*SNAPSHOT_COLUMNS)
    publish_snapshots(log, batch, target)
    added = read_current(spark, f"{target}/batch", SNAPSHOT_LOG)
    for row in added.groupBy("date").count().orderBy("date").collect():
        logger.info("%d rows added for %s", row["count"], row["date"])
    return added


def market_batch(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Today's first live price of every catalogued, priced product of every listed set."""
    keyed = market_batch_keys(read_table(spark, root, "card_groups"), refreshed_catalog(spark, root),
                              first_prices(spark, root))
    return keyed.withColumn("date", F.lit(as_of or live_day(spark, root))).select(*SNAPSHOT_COLUMNS)


def snapshot_market(spark: SparkSession, root: str, as_of: dt.date | None = None, target: str | None = None) -> DataFrame:
    """Log the whole market's prices in the log that ``target`` holds (default: a new folder); ``as_of`` as above."""
    return publish_snapshots(read_table(spark, root, "market_log"), market_batch(spark, root, as_of),
                             target or fresh_work_dir(spark, "market-log"))


def snapshot_history_view(spark: SparkSession, root: str) -> DataFrame:
    """The tracked snapshot log as shown: newest date first."""
    log = read_table(spark, root, "snapshot_log")
    order = [F.col("date").desc(), "product_key", "product_id", "finish"]
    return row_number_by(log, order, "rank").select("rank", *SNAPSHOT_COLUMNS)


def snapshot_log_changes(spark: SparkSession, root: str) -> DataFrame:
    """Price change of each tracked item between the two latest snapshot dates."""
    return log_changes(read_table(spark, root, "snapshot_log"))


def market_log_changes(spark: SparkSession, root: str) -> DataFrame:
    """Price change of each product between the two latest market-log dates."""
    return log_changes(read_table(spark, root, "market_log"))


# Reference SQL (DuckDB) for the snapshot-log readers.

SNAPSHOT_HISTORY_VIEW_SQL = """SELECT CAST(ROW_NUMBER() OVER (ORDER BY date DESC, product_key, product_id, finish) AS INT)
       AS rank, date, product_key, name, set_name, number, rarity, finish, market_price, low_price, group_id, product_id
FROM snapshot_log"""


def _log_changes_sql(table: str) -> str:
    return f"""WITH d AS (SELECT MAX(date) AS new_date FROM {table}),
o AS (SELECT MAX(date) AS old_date FROM {table} WHERE date < (SELECT new_date FROM d)),
n AS (SELECT DISTINCT product_id, finish, product_key, market_price FROM {table} WHERE date = (SELECT new_date FROM d)),
p AS (SELECT DISTINCT product_id, finish, market_price FROM {table} WHERE date = (SELECT old_date FROM o))
SELECT n.product_id, n.finish, n.product_key, (SELECT old_date FROM o) AS old_date, (SELECT new_date FROM d) AS new_date,
       p.market_price AS old_price, n.market_price AS new_price, n.market_price - p.market_price AS dollar_change,
       CASE WHEN p.market_price <> 0 THEN (n.market_price - p.market_price) / p.market_price * 100 END AS percent_change
FROM n JOIN p ON p.product_id = n.product_id AND p.finish = n.finish"""


SNAPSHOT_LOG_CHANGES_SQL = _log_changes_sql("snapshot_log")
MARKET_LOG_CHANGES_SQL = _log_changes_sql("market_log")
