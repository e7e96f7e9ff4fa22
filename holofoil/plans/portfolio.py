"""Inventory and watchlist jobs: valuation, repricing, list upserts and views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holofoil.functions.classify import product_type
from holofoil.functions.formatting import money, signed_money
from holofoil.operators import inventory as inv
from holofoil.operators import lists
from holofoil.operators.catalog import newest_listings
from holofoil.operators.movers import with_change
from holofoil.operators.search import match_picks
from holofoil.plans.common import (
    COERCED_INVENTORY_SQL,
    DECIMAL_TEXT_SQL,
    HISTORY_SQL,
    LIVE_FIRST_SQL,
    PRODUCT_TYPE_SQL,
    REFRESHED_CATALOG_SQL,
    first_prices,
    landed_history,
    refreshed_catalog,
)
from holofoil.schemas import INVENTORY, WATCHLIST
from holofoil.session import fresh_work_dir
from holofoil.sources.csvfiles import scan_csv, write_csv
from holofoil.sources.tables import read_table
from holofoil.sources.versions import publish, read_current

REPORT_COLUMNS = ["product_key", "product_id", "finish", "qty", "sticker_price", "market_price", "market_value",
                  "sticker_vs_market", "potential_gain", "direction", "rank"]


def _report(spark, root) -> DataFrame:
    return inv.repricing_report(read_table(spark, root, "inventory"))


def _valued(spark, root) -> DataFrame:
    """The valued inventory with its repricing direction, unranked."""
    return inv.reprice_direction(inv.value_inventory(inv.coerce_inventory(read_table(spark, root, "inventory"))))


def repricing_report(spark: SparkSession, root: str) -> DataFrame:
    """Inventory valued at saved market prices, split into reprice-up and reprice-down lists."""
    return _report(spark, root).select(*REPORT_COLUMNS)


def repricing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Items to review and the upside and downside of repricing."""
    report = _valued(spark, root)
    gain = F.col("potential_gain")
    return report.agg(
        F.count(F.lit(1)).alias("items_to_review"),
        F.count(F.when(F.col("direction") == "up", 1)).alias("up_items"),
        F.count(F.when(F.col("direction") == "down", 1)).alias("down_items"),
        F.coalesce(F.sum(F.when(F.col("direction") == "up", gain)), F.lit(0.0)).alias("upside"),
        F.coalesce(F.sum(F.when(F.col("direction") == "down", gain)), F.lit(0.0)).alias("downside"),
    )


def portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    """Watchlist size, inventory size, inventory market value and total potential gain."""
    watch_count = read_table(spark, root, "watchlist").select(F.count(F.lit(1))).scalar()
    valued = inv.value_inventory(inv.coerce_inventory(read_table(spark, root, "inventory")))
    return valued.agg(
        F.count(F.lit(1)).alias("inventory_items"),
        F.coalesce(F.sum("market_value"), F.lit(0.0)).alias("inventory_value"),
        F.coalesce(F.sum("potential_gain"), F.lit(0.0)).alias("potential_gain"),
    ).select(watch_count.alias("watchlist_items"), "inventory_items", "inventory_value", "potential_gain")


def top_opportunities(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The inventory items with the largest potential gain from repricing to market."""
    report = _valued(spark, root)
    order = [F.col("potential_gain").desc_nulls_last(), "product_key", "product_id", "finish"]
    top = report.orderBy(*order).limit(k)
    # At most k rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "product_key", "product_id", "finish", "qty", "sticker_price", "market_price",
                         "sticker_vs_market", "potential_gain")


def inventory_view(spark: SparkSession, root: str) -> DataFrame:
    """The inventory as displayed, money as text."""
    report = _valued(spark, root)
    return report.select(
        "product_id", "finish", "name", "set_name", "number", "rarity", "qty",
        money("sticker_price").alias("sticker_text"),
        money("market_price").alias("market_text"),
        signed_money("sticker_vs_market").alias("gain_each_text"),
        signed_money("potential_gain").alias("total_gain_text"),
    )


def repricing_view(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The top opportunities and both repricing lists as displayed, money as text."""
    report = _report(spark, root).filter("direction <> 'none'").withColumn("section", F.col("direction"))
    order = [F.col("potential_gain").desc_nulls_last(), "product_key", "product_id", "finish"]
    # At most k rows reach this window.
    top = _valued(spark, root).orderBy(*order).limit(k).withColumns({
        "section": F.lit("top"), "rank": F.row_number().over(Window.orderBy(*order)).cast("int")})
    columns = ["section", "rank", "product_id", "name", "set_name", "number", "finish", "qty"]
    money_columns = [money("sticker_price").alias("sticker_text"), money("market_price").alias("market_text"),
                     signed_money("sticker_vs_market").alias("gain_each_text"), signed_money("potential_gain").alias("total_gain_text")]
    return top.select(*columns, *money_columns).unionByName(report.select(*columns, *money_columns))


def revalue_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The inventory valued at today's first live prices instead of saved prices."""
    coerced = inv.coerce_inventory(read_table(spark, root, "inventory"))
    live = first_prices(spark, root).select("group_id", "product_id", F.lit(True).alias("__live"),
                                            F.col("market_price").alias("live_market_price"))
    joined = coerced.join(live, ["group_id", "product_id"], "left")
    price = F.when(F.col("__live"), F.col("live_market_price")).otherwise(F.col("market_price"))
    return joined.select(
        "product_id", "finish", "qty", "sticker_price",
        F.col("market_price").alias("saved_market_price"),
        "live_market_price",
        price.alias("market_price"),
    ).withColumns({
        "market_value": F.col("qty") * F.col("market_price"),
        "potential_gain": (F.col("market_price") - F.col("sticker_price")) * F.col("qty"),
    })


def inventory_bad_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Inventory cells whose quantity or price text is not a number."""
    return inv.bad_number_cells(read_table(spark, root, "inventory"))


def portfolio_value_history(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Market value of the current inventory on every stored history date."""
    history = landed_history(spark, root, as_of)
    held = inv.coerce_inventory(read_table(spark, root, "inventory")).select("product_id", "finish", "qty")
    priced = history.filter(F.col("market_price").isNotNull()).select("date", "product_id", "finish", "market_price")
    matched = held.join(priced, ["product_id", "finish"])
    per_date = matched.groupBy("date").agg(
        F.count(F.lit(1)).alias("priced_items"),
        F.sum(F.col("qty") * F.col("market_price")).alias("value"),
    )
    dates = history.select("date").distinct()
    return dates.join(per_date, "date", "left").select(
        "date",
        F.coalesce(F.col("priced_items"), F.lit(0)).cast("long").alias("priced_items"),
        F.coalesce(F.col("value"), F.lit(0.0)).alias("value"),
    )


def inventory_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the inventory as CSV with a header and return the rows read back from it."""
    inventory = read_table(spark, root, "inventory")
    path = f"{fresh_work_dir(spark, 'inventory-export')}/inventory"
    write_csv(inventory, path)
    return scan_csv(spark, path, inventory.schema)


def set_completion(spark: SparkSession, root: str) -> DataFrame:
    """For each set with an owned card: its cards, those owned, and today's cost of the missing ones."""
    catalog = refreshed_catalog(spark, root)
    cards = catalog.filter(product_type("name", "number", "rarity") == "Single").select("group_id", "set_name", "product_id")
    held = inv.coerce_inventory(read_table(spark, root, "inventory")).filter(F.col("qty") > 0)
    owned = held.select("product_id").distinct().withColumn("held", F.lit(True))
    prices = first_prices(spark, root).select("group_id", "product_id", "market_price")
    joined = cards.join(owned, "product_id", "left").join(prices, ["group_id", "product_id"], "left")
    missing = F.col("held").isNull()
    return joined.groupBy("group_id", "set_name").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count("held").alias("owned"),
        F.coalesce(F.sum(F.when(missing, F.col("market_price"))), F.lit(0.0)).alias("missing_cost"),
        F.count_if(missing & F.col("market_price").isNull()).alias("unpriced"),
    ).filter(F.col("owned") > 0)


def pick_products(spark: SparkSession, root: str) -> DataFrame:
    """The products that the landed picks' labels stand for, with today's prices."""
    listings = newest_listings(read_table(spark, root, "product_feed"))
    return match_picks(read_table(spark, root, "list_picks"), read_table(spark, root, "card_groups"), listings,
                       first_prices(spark, root))


def watchlist_view(spark: SparkSession, root: str) -> DataFrame:
    """The watchlist as displayed, saved prices as money."""
    watch = read_table(spark, root, "watchlist")
    return watch.select("product_id", "finish", "name", "set_name", "number", "rarity",
                        money("market_price").alias("market_text"), money("low_price").alias("low_text"))


def watchlist_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each watchlist item's saved price against its current first live price."""
    watch = read_table(spark, root, "watchlist")
    live = first_prices(spark, root).select("group_id", "product_id", F.lit(True).alias("in_live"),
                                            F.col("market_price").alias("live_price"))
    joined = watch.join(live, ["group_id", "product_id"], "left").select(
        "product_key", "product_id", "finish", F.col("market_price").alias("saved_price"), "live_price",
        F.coalesce(F.col("in_live"), F.lit(False)).alias("in_live"),
    )
    return with_change(joined, "saved_price", "live_price")


def upsert_watchlist(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply the landed watchlist picks to the watchlist in the folder ``target`` (default: a new one).

    The first run starts from the landed watchlist, later ones from the stored one.
    """
    target = target or fresh_work_dir(spark, "lists")
    stored = read_current(spark, f"{target}/watchlist", WATCHLIST)
    current = read_table(spark, root, "watchlist") if stored is None else stored
    return publish(lists.upsert_watchlist(current, read_table(spark, root, "list_picks")), f"{target}/watchlist")


def upsert_inventory(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply the landed inventory picks to the inventory in the folder ``target`` (default: a new one).

    The first run starts from the landed inventory, later ones from the stored one.
    Picks that can't apply are stored beside it, as ``rejected_picks`` with the reason.
    """
    target = target or fresh_work_dir(spark, "lists")
    picks = read_table(spark, root, "list_picks")
    publish(lists.pick_rejections(picks), f"{target}/rejected_picks")
    stored = read_current(spark, f"{target}/inventory", INVENTORY)
    current = read_table(spark, root, "inventory") if stored is None else lists.as_text(stored)
    return publish(lists.upsert_inventory(current, picks), f"{target}/inventory")


def tracked_items(spark: SparkSession, root: str) -> DataFrame:
    """Watchlist and inventory merged to one row per product key, the watchlist winning."""
    return lists.tracked_items(read_table(spark, root, "watchlist"), read_table(spark, root, "inventory"))


def tracked_item_series(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Full stored price history of every tracked item, by its saved product and finish."""
    items = lists.tracked_items(read_table(spark, root, "watchlist"), read_table(spark, root, "inventory"))
    history = landed_history(spark, root, as_of)
    return items.select("product_key", "product_id", "finish").join(history, ["product_id", "finish"]).select(
        "product_key", "product_id", "finish", "date", "market_price", "low_price"
    )


# Reference SQL (DuckDB) for the inventory and watchlist jobs.

VALUED_INVENTORY_SQL = COERCED_INVENTORY_SQL + """,
valued AS (
  SELECT *, qty * market_price AS market_value, market_price - sticker_price AS sticker_vs_market,
         (market_price - sticker_price) * qty AS potential_gain,
         CASE WHEN market_price - sticker_price > 0 THEN 'up' WHEN market_price - sticker_price < 0 THEN 'down'
              ELSE 'none' END AS direction
  FROM coerced)"""

REPRICING_REPORT_SQL = f"""WITH {VALUED_INVENTORY_SQL}
SELECT product_key, product_id, finish, qty, sticker_price, market_price, market_value, sticker_vs_market,
       potential_gain, direction,
       CASE WHEN direction = 'up' THEN CAST(ROW_NUMBER() OVER (PARTITION BY direction
                 ORDER BY potential_gain DESC, product_key, product_id, finish) AS INT)
            WHEN direction = 'down' THEN CAST(ROW_NUMBER() OVER (PARTITION BY direction
                 ORDER BY potential_gain ASC, product_key, product_id, finish) AS INT) END AS rank
FROM valued"""

REPRICING_SUMMARY_SQL = f"""WITH {VALUED_INVENTORY_SQL}
SELECT COUNT(*) AS items_to_review, COUNT(*) FILTER (WHERE direction = 'up') AS up_items,
       COUNT(*) FILTER (WHERE direction = 'down') AS down_items,
       COALESCE(SUM(potential_gain) FILTER (WHERE direction = 'up'), 0.0) AS upside,
       COALESCE(SUM(potential_gain) FILTER (WHERE direction = 'down'), 0.0) AS downside
FROM valued"""

PORTFOLIO_SUMMARY_SQL = f"""WITH {VALUED_INVENTORY_SQL}
SELECT (SELECT COUNT(*) FROM watchlist) AS watchlist_items, COUNT(*) AS inventory_items,
       COALESCE(SUM(market_value), 0.0) AS inventory_value, COALESCE(SUM(potential_gain), 0.0) AS potential_gain
FROM valued"""

TOP_OPPORTUNITIES_SQL = f"""WITH {VALUED_INVENTORY_SQL}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY potential_gain DESC NULLS LAST, product_key, product_id, finish) AS INT)
       AS rank, product_key, product_id, finish, qty, sticker_price, market_price, sticker_vs_market, potential_gain
FROM valued ORDER BY rank LIMIT 10"""

_MONEY = "COALESCE('$' || format('{{:,.2f}}', {c}), '—')"
_SIGNED = "COALESCE(CASE WHEN {c} >= 0 THEN '+$' ELSE '-$' END || format('{{:,.2f}}', abs({c})), '—')"

INVENTORY_VIEW_SQL = f"""WITH {VALUED_INVENTORY_SQL}
SELECT product_id, finish, name, set_name, number, rarity, qty,
       {_MONEY.format(c='sticker_price')} AS sticker_text, {_MONEY.format(c='market_price')} AS market_text,
       {_SIGNED.format(c='sticker_vs_market')} AS gain_each_text, {_SIGNED.format(c='potential_gain')} AS total_gain_text
FROM valued"""

REPRICING_VIEW_SQL = f"""WITH {VALUED_INVENTORY_SQL},
sections AS (
  SELECT direction AS section, ROW_NUMBER() OVER (
           PARTITION BY direction ORDER BY CASE WHEN direction = 'up' THEN -potential_gain ELSE potential_gain END,
           product_key, product_id, finish) AS place, * FROM valued WHERE direction <> 'none'
  UNION ALL
  SELECT * FROM (SELECT 'top', ROW_NUMBER() OVER (ORDER BY potential_gain DESC NULLS LAST, product_key, product_id, finish) AS place, *
                 FROM valued) WHERE place <= 10)
SELECT section, CAST(place AS INT) AS rank, product_id, name, set_name, number, finish, qty,
       {_MONEY.format(c='sticker_price')} AS sticker_text, {_MONEY.format(c='market_price')} AS market_text,
       {_SIGNED.format(c='sticker_vs_market')} AS gain_each_text, {_SIGNED.format(c='potential_gain')} AS total_gain_text
FROM sections"""

WATCHLIST_VIEW_SQL = f"""SELECT product_id, finish, name, set_name, number, rarity,
       {_MONEY.format(c='market_price')} AS market_text, {_MONEY.format(c='low_price')} AS low_text FROM watchlist"""

REVALUE_INVENTORY_SQL = f"""WITH {COERCED_INVENTORY_SQL}, {LIVE_FIRST_SQL},
priced AS (
  SELECT c.product_id, c.finish, c.qty, c.sticker_price, c.market_price AS saved_market_price,
         l.market_price AS live_market_price,
         CASE WHEN l.product_id IS NOT NULL THEN l.market_price ELSE c.market_price END AS market_price
  FROM coerced c LEFT JOIN live_first l ON l.group_id = c.group_id AND l.product_id = c.product_id)
SELECT *, qty * market_price AS market_value, (market_price - sticker_price) * qty AS potential_gain FROM priced"""

INVENTORY_BAD_NUMBERS_SQL = " UNION ALL ".join(
    f"SELECT product_id, finish, '{c}' AS column_name, {c} AS raw, {d} AS replaced_by FROM inventory "
    f"WHERE NOT COALESCE({DECIMAL_TEXT_SQL.format(c=c)}, false)"
    for c, d in [("qty", "0.0"), ("sticker_price", "0.0"), ("market_price", "CAST(NULL AS DOUBLE)")])

PORTFOLIO_VALUE_HISTORY_SQL = f"""WITH {HISTORY_SQL}, {COERCED_INVENTORY_SQL},
dates AS (SELECT DISTINCT date FROM history),
matched AS (
  SELECT h.date, c.qty * h.market_price AS v FROM coerced c
  JOIN history h ON h.product_id = c.product_id AND h.finish = c.finish WHERE h.market_price IS NOT NULL)
SELECT d.date, COUNT(m.v) AS priced_items, COALESCE(SUM(m.v), 0.0) AS value
FROM dates d LEFT JOIN matched m ON m.date = d.date GROUP BY d.date"""

WATCHLIST_CHANGES_SQL = f"""WITH {LIVE_FIRST_SQL}
SELECT w.product_key, w.product_id, w.finish, w.market_price AS saved_price, l.market_price AS live_price,
       l.product_id IS NOT NULL AS in_live, l.market_price - w.market_price AS dollar_change,
       CASE WHEN w.market_price <> 0 THEN (l.market_price - w.market_price) / w.market_price * 100 END
         AS percent_change
FROM watchlist w LEFT JOIN live_first l ON l.group_id = w.group_id AND l.product_id = w.product_id"""

_LIST_COLS = "product_key, name, set_name, number, rarity, finish, market_price, low_price, group_id, product_id"

UPSERT_WATCHLIST_SQL = f"""WITH picks AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_key ORDER BY picked_at DESC, pick_id DESC) rn
                 FROM list_picks WHERE list_name = 'watchlist') WHERE rn = 1)
SELECT {_LIST_COLS} FROM watchlist WHERE product_key NOT IN (SELECT product_key FROM picks)
UNION ALL SELECT {_LIST_COLS} FROM picks"""

UPSERT_INVENTORY_SQL = f"""WITH {COERCED_INVENTORY_SQL},
picks AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_key ORDER BY picked_at DESC, pick_id DESC) rn
                 FROM list_picks WHERE list_name = 'inventory'
                   AND NOT COALESCE(qty < 0, false) AND NOT COALESCE(sticker_price < 0, false)) WHERE rn = 1)
SELECT product_key, name, set_name, number, rarity, finish, qty, sticker_price, market_price, low_price, group_id,
       product_id FROM coerced WHERE product_key NOT IN (SELECT product_key FROM picks)
UNION ALL
SELECT product_key, name, set_name, number, rarity, finish, COALESCE(CAST(qty AS DOUBLE), 1.0),
       COALESCE(sticker_price, market_price, 0.0), market_price, low_price, group_id, product_id FROM picks"""

TRACKED_ITEMS_SQL = f"""WITH {COERCED_INVENTORY_SQL},
both_lists AS (
  SELECT 0 AS list_order, 'watchlist' AS source, {_LIST_COLS} FROM watchlist
  UNION ALL SELECT 1, 'inventory', {_LIST_COLS} FROM coerced)
SELECT product_key, source, name, set_name, number, rarity, finish, market_price, low_price, group_id, product_id
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_key ORDER BY list_order, product_id, finish) rn
      FROM both_lists) WHERE rn = 1"""

TRACKED_ITEM_SERIES_SQL = f"""WITH {HISTORY_SQL}, {COERCED_INVENTORY_SQL},
both_lists AS (
  SELECT 0 AS list_order, {_LIST_COLS} FROM watchlist
  UNION ALL SELECT 1, {_LIST_COLS} FROM coerced),
tracked AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_key ORDER BY list_order, product_id, finish) rn
                 FROM both_lists) WHERE rn = 1)
SELECT t.product_key, t.product_id, t.finish, h.date, h.market_price, h.low_price
FROM tracked t JOIN history h ON h.product_id = t.product_id AND h.finish = t.finish"""

COLLECTOR_DAY_SQL = f"""WITH watched AS ({UPSERT_WATCHLIST_SQL}), held AS ({UPSERT_INVENTORY_SQL}), {LIVE_FIRST_SQL},
both_lists AS (
  SELECT 0 AS list_order, {_LIST_COLS} FROM watched UNION ALL SELECT 1, {_LIST_COLS} FROM held),
items AS (
  SELECT * FROM both_lists QUALIFY ROW_NUMBER() OVER (PARTITION BY product_key ORDER BY list_order, product_id, finish) = 1)
SELECT DATE '2025-04-01' AS date, i.product_key, i.name, i.set_name, i.number, i.rarity, i.finish, l.market_price, l.low_price,
       i.group_id, i.product_id
FROM items i JOIN live_first l ON l.group_id = i.group_id AND l.product_id = i.product_id"""

CATCH_UP_SNAPSHOTS_SQL = f"""WITH {HISTORY_SQL}, items AS ({TRACKED_ITEMS_SQL}),
missed AS (
  SELECT DISTINCT date FROM history WHERE date > (SELECT MIN(date) FROM snapshot_log) AND date < (SELECT MAX(date) FROM snapshot_log)
     AND date NOT IN (SELECT date FROM snapshot_log))
SELECT h.date, i.product_key, i.name, i.set_name, i.number, i.rarity, i.finish, h.market_price, h.low_price, i.group_id, i.product_id
FROM items i JOIN history h ON h.product_id = i.product_id AND h.finish = i.finish WHERE h.date IN (SELECT date FROM missed)"""

INVENTORY_SQL = "SELECT * FROM inventory"

SET_COMPLETION_SQL = f"""WITH {REFRESHED_CATALOG_SQL}, {LIVE_FIRST_SQL}, {COERCED_INVENTORY_SQL},
cards AS (
  SELECT r.group_id, r.set_name, l.market_price,
         r.product_id IN (SELECT product_id FROM coerced WHERE qty > 0) AS held
  FROM (SELECT * FROM refreshed WHERE {PRODUCT_TYPE_SQL} = 'Single') r LEFT JOIN live_first l USING (group_id, product_id))
SELECT group_id, set_name, COUNT(*) AS cards, COUNT(*) FILTER (held) AS owned,
       COALESCE(SUM(market_price) FILTER (NOT held), 0.0) AS missing_cost,
       COUNT(*) FILTER (NOT held AND market_price IS NULL) AS unpriced
FROM cards GROUP BY ALL HAVING owned > 0"""

PICK_PRODUCTS_SQL = f"""WITH {REFRESHED_CATALOG_SQL}, {LIVE_FIRST_SQL},
results AS (
  SELECT r.product_id, r.group_id, l.market_price, l.low_price, g.pos AS group_pos, r.pos,
         COALESCE(r.name, '') || ' | ' || COALESCE(g.name, '') || ' | ' || r.number || ' | ' || COALESCE(l.finish, '')
           AS product_key
  FROM refreshed r JOIN card_groups g USING (group_id) LEFT JOIN live_first l USING (group_id, product_id)),
firsts AS (
  SELECT *, COUNT(*) OVER (PARTITION BY product_key) AS matches FROM results
  QUALIFY ROW_NUMBER() OVER (PARTITION BY product_key ORDER BY group_pos, pos, product_id) = 1)
SELECT p.pick_id, p.product_key, COALESCE(f.matches, 0) AS matches, f.product_id, f.group_id, f.market_price, f.low_price
FROM list_picks p LEFT JOIN firsts f USING (product_key)"""
