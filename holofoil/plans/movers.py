"""Movers jobs: the dashboard's price-change views over the stored history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holofoil.functions.classify import ALL_ERAS, ALL_TYPES
from holofoil.functions.formatting import money, signed_money, signed_percent
from holofoil.operators import movers as mv
from holofoil.operators.ranking import top_k_per_group
from holofoil.plans.common import (
    ERA_OF_SET_NAME_SQL as _ERA,
    HISTORY_SQL,
    IMPORTED_CATALOG_SQL,
    PRODUCT_TYPE_SQL as _PT,
    imported_catalog,
    landed_dates,
    landed_history,
)
from holofoil.plans.ingest import last_archive_date, run_import
from holofoil.session import fresh_work_dir, materialize
from holofoil.sources import warehouse
from holofoil.sources.tables import read_table

CHANGE_COLUMNS = ["old_price", "current_price", "dollar_change", "percent_change"]


def _inputs(spark, root, as_of, share_history: bool = False):
    """History and the importer's catalog.

    Jobs that scan the whole history anyway pass ``share_history`` so the
    catalog reads its group ids from the same de-duplication; jobs that only
    read two dates let the catalog use a narrower pass of its own.
    """
    history = landed_history(spark, root, as_of)
    return history, imported_catalog(spark, root, history if share_history else None, as_of)


def _dates(spark, root, as_of) -> mv.ComparisonDates:
    """Comparison dates from a pass over the archive's dates alone."""
    return mv.ComparisonDates(landed_dates(spark, root, as_of))


def movers(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Default movers: 30-day market-price changes of at least 10% on cards worth $10+."""
    history, products = _inputs(spark, root, as_of)
    return mv.movers(history, products, dates=_dates(spark, root, as_of)).select(*mv.MOVER_COLUMNS)


def stored_movers(spark: SparkSession, warehouse_dir: str, params: mv.MoverParams = mv.MoverParams()) -> DataFrame:
    """Ranked movers over the history and products table that imports keep in ``warehouse_dir``.

    The stored dates come from folder names and reach the scan as literals, so only the
    files of the two compared dates are opened.
    """
    path = f"{warehouse_dir}/history"
    dates = mv.ComparisonDates(warehouse.dates_table(spark, warehouse.stored_dates(spark, path)))
    products = warehouse.scan_products(spark, f"{warehouse_dir}/products")
    return mv.movers(warehouse.scan_history(spark, path), products, params, dates).select(*mv.MOVER_COLUMNS)


def movers_from_warehouse(spark: SparkSession, root: str, as_of: dt.date | None = None, buckets: int = 2) -> DataFrame:
    """Default movers over the stored history and products table, which an import writes first.

    The history is stored in ``buckets`` of product and finish, so that comparing two dates
    moves no rows.
    """
    archive, feed, groups = (read_table(spark, root, t) for t in ("price_archive", "product_feed", "card_groups"))
    folder = fresh_work_dir(spark, "warehouse")
    warehouse.bucket_history(spark, f"{folder}/history", buckets)
    run_import(spark, archive, feed, groups, folder, as_of or last_archive_date(spark, root))
    return stored_movers(spark, folder)


def price_change_pairs(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Every product and finish priced on both default comparison dates, unfiltered."""
    history = landed_history(spark, root, as_of)
    dates = _dates(spark, root, as_of)
    pairs = mv.pair_prices(history, dates.old_date(30), dates.latest, enough=dates.enough())
    return pairs.select("product_id", "finish", *CHANGE_COLUMNS)


def comparison_dates(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The stored date each look-back choice compares against."""
    return mv.comparison_dates(landed_dates(spark, root, as_of))


def movers_summary(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Mover count, the two compared dates and the number of stored dates."""
    history, products = _inputs(spark, root, as_of)
    dates = _dates(spark, root, as_of)
    found = mv.filtered_movers(history, products, dates=dates)
    counted = found.agg(F.count(F.lit(1)).alias("movers"))
    enough = dates.enough()
    return counted.select(
        F.col("movers").cast("long"),
        F.when(enough, dates.latest).alias("new_date"),
        F.when(enough, dates.old_date(30)).alias("old_date"),
        dates.count.cast("long").alias("data_points"),
    )


def movers_report(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Default movers with prices and changes formatted for display."""
    out = movers(spark, root, as_of)
    return out.select(
        "rank", "product_id", "finish", "name", "set_name", "number", "rarity", "product_type", "era",
        money("old_price").alias("old_price_text"),
        money("current_price").alias("current_price_text"),
        signed_money("dollar_change").alias("dollar_change_text"),
        signed_percent("percent_change").alias("percent_change_text"),
    )


def movers_all_timeframes(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Default movers for every look-back choice, as one table.

    The six old dates form a six-row table joined to the history once, so
    the latest date's rows, the catalog join and the classifiers are shared
    by all timeframes instead of being rebuilt per timeframe.
    """
    history, products = _inputs(spark, root, as_of, share_history=True)
    params = mv.MoverParams()
    dates = _dates(spark, root, as_of)
    choices = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("timeframe"), dates.old_date(days).alias("old_date"))
        for label, days in mv.TIMEFRAMES])).alias("t")).select("t.*")
    new_side = history.filter(dates.enough() & (F.col("date") == dates.latest)).select(
        "product_id", "finish", F.col("market_price").alias("current_price"))
    old_side = history.join(F.broadcast(choices), history["date"] == choices["old_date"]).select(
        "timeframe", "old_date", "product_id", "finish", F.col("market_price").alias("old_price"))
    pairs = mv.with_change(new_side.join(old_side, ["product_id", "finish"]), "old_price", "current_price")
    kept = pairs.filter(mv.price_bounds(params.min_current, params.max_previous) & mv.min_move(params.min_percent))
    classified = mv.attach_catalog(kept, products).filter(mv.in_segments(params.types, params.eras))
    return classified.select("timeframe", "product_id", "finish", "old_date", dates.latest.alias("new_date"),
                             *CHANGE_COLUMNS)


def movers_by_source(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Default movers measured on market, low and direct-low price.

    The two dates are paired once with all three prices; each source then
    applies the tests to its own column only.
    """
    history, products = _inputs(spark, root, as_of)
    params = mv.MoverParams()
    dates = _dates(spark, root, as_of)
    old, new = dates.old_date(params.days), dates.latest
    both = history.filter(dates.enough() & ((F.col("date") == old) | (F.col("date") == new)))
    columns = [c for _, c in mv.SOURCES]
    new_side = both.filter(F.col("date") == new).select("product_id", "finish", *[F.col(c).alias("n_" + c) for c in columns])
    old_side = both.filter(F.col("date") == old).select("product_id", "finish", *[F.col(c).alias("o_" + c) for c in columns])
    paired = new_side.join(old_side, ["product_id", "finish"])
    per_source = paired.select("product_id", "finish", F.explode(F.array(*[
        F.struct(F.lit(label).alias("source"), F.col("o_" + c).alias("old_price"), F.col("n_" + c).alias("current_price"))
        for label, c in mv.SOURCES])).alias("s")).select("product_id", "finish", "s.*")
    changed = mv.with_change(per_source, "old_price", "current_price")
    kept = changed.filter(mv.price_bounds(params.min_current, params.max_previous) & mv.min_move(params.min_percent))
    classified = mv.attach_catalog(kept, products).filter(mv.in_segments(params.types, params.eras))
    return classified.select("source", "product_id", "finish", *CHANGE_COLUMNS)


def movers_sort_modes(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Default movers ranked under all four sort modes."""
    history, products = _inputs(spark, root, as_of)
    base = materialize(
        mv.filtered_movers(history, products, dates=_dates(spark, root, as_of)).select(
            "product_id", "finish", "dollar_change", "percent_change"))
    out = base
    for label, column, descending in mv.SORT_MODES:
        ranked = mv.rank_movers(base, column, descending, f"rank_{label}")
        out = out.join(ranked.select("product_id", "finish", f"rank_{label}"), ["product_id", "finish"])
    return out


def movers_max_previous(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Default movers whose old price was at most $10: cards that crossed the $10 line."""
    history, products = _inputs(spark, root, as_of)
    ranked = mv.movers(history, products, mv.MoverParams(max_previous=10.0), _dates(spark, root, as_of))
    return ranked.select("rank", "product_id", "finish", *CHANGE_COLUMNS)


def all_eras_movers(history: DataFrame, products: DataFrame, dates: mv.ComparisonDates | None = None) -> DataFrame:
    return mv.movers(history, products, mv.MoverParams(types=ALL_TYPES, eras=ALL_ERAS), dates)


def movers_all_eras(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Default movers with every product type and era allowed."""
    history, products = _inputs(spark, root, as_of)
    return all_eras_movers(history, products, _dates(spark, root, as_of)).select(
        "rank", "product_id", "finish", "name", "set_name", "product_type", "era", *CHANGE_COLUMNS
    )


def movers_segment_counts(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """How many movers of each product type and era rose and fell."""
    history, products = _inputs(spark, root, as_of)
    found = mv.filtered_movers(history, products, mv.MoverParams(types=ALL_TYPES, eras=ALL_ERAS), _dates(spark, root, as_of))
    return found.groupBy("product_type", "era").agg(
        F.count(F.lit(1)).alias("movers"),
        F.count(F.when(F.col("dollar_change") > 0, 1)).alias("rises"),
        F.count(F.when(F.col("dollar_change") < 0, 1)).alias("falls"),
    )


def tracked_movers(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Default movers among the products and finishes the collector watches or holds."""
    history, products = _inputs(spark, root, as_of)
    watch = read_table(spark, root, "watchlist").select(
        "product_id", "finish", F.lit(True).alias("w"), F.lit(False).alias("i"))
    held = read_table(spark, root, "inventory").select(
        "product_id", "finish", F.lit(False).alias("w"), F.lit(True).alias("i"))
    flags = watch.unionByName(held).groupBy("product_id", "finish").agg(
        F.max("w").alias("in_watchlist"), F.max("i").alias("in_inventory"))
    found = mv.filtered_movers(history, products, dates=_dates(spark, root, as_of)).join(flags, ["product_id", "finish"])
    return mv.rank_movers(found).select(
        "rank", "product_id", "finish", "in_watchlist", "in_inventory", *CHANGE_COLUMNS
    )


def top_movers_per_set(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The three biggest dollar gainers of every set among the default movers."""
    history, products = _inputs(spark, root, as_of)
    found = mv.filtered_movers(history, products, dates=_dates(spark, root, as_of))
    order = [F.col("dollar_change").desc_nulls_last(), F.col("product_id").asc(), F.col("finish").asc()]
    top = top_k_per_group(found, ["set_name"], order, 3, "set_rank")
    return top.select("set_name", F.col("set_rank").cast("int"), "product_id", "finish",
                      "dollar_change", "percent_change")


def daily_movers(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Day-over-day movers: every stored date against the stored date before it."""
    history, products = _inputs(spark, root, as_of, share_history=True)
    params = mv.MoverParams()
    dates = history.select("date").distinct()
    # One row per stored day: its size follows the calendar span, not the data.
    steps = dates.select(
        F.col("date").alias("new_date"),
        F.lag("date").over(Window.orderBy("date")).alias("old_date"),
    ).filter(F.col("old_date").isNotNull())
    new_side = history.select(F.col("date").alias("new_date"), "product_id", "finish",
                              F.col(params.price_column).alias("current_price"))
    old_side = history.select(F.col("date").alias("old_date"), "product_id", "finish",
                              F.col(params.price_column).alias("old_price"))
    pairs = new_side.join(steps, "new_date").join(old_side, ["old_date", "product_id", "finish"])
    changed = mv.with_change(pairs, "old_price", "current_price")
    kept = changed.filter(mv.price_bounds(params.min_current, params.max_previous) & mv.min_move(params.min_percent))
    classified = mv.attach_catalog(kept, products).filter(mv.in_segments(params.types, params.eras))
    return classified.select("new_date", "old_date", "product_id", "finish", *CHANGE_COLUMNS)


# Reference SQL (DuckDB) for the movers jobs.

def _movers_sql(days="30", price="market_price", max_previous=0.0, all_segments=False, select=None) -> str:
    from holofoil.functions.classify import DEFAULT_ERAS, DEFAULT_TYPES
    from holofoil.plans.common import ERA_OF_SET_NAME_SQL, HISTORY_SQL, IMPORTED_CATALOG_SQL, PRODUCT_TYPE_SQL
    old = ("(SELECT MIN(date) FROM dates)" if days is None else
           f"COALESCE((SELECT MAX(date) FROM dates WHERE date <= b.new_date - {days}), (SELECT MIN(date) FROM dates))")
    upper = f" AND old_price <= {max_previous}" if max_previous > 0 else ""
    segment = "" if all_segments else (
        " AND product_type IN (" + ", ".join(f"'{t}'" for t in DEFAULT_TYPES) + ")"
        " AND era IN (" + ", ".join(f"'{e}'" for e in DEFAULT_ERAS) + ")")
    select = select or ("ROW_NUMBER() OVER (ORDER BY dollar_change DESC, product_id, finish) AS rank, product_id, "
                        "finish, name, set_name, number, rarity, product_type, era, old_date, new_date, old_price, "
                        "current_price, dollar_change, percent_change")
    return f"""WITH {HISTORY_SQL}, {IMPORTED_CATALOG_SQL},
dates AS (SELECT DISTINCT date FROM history),
resolved AS (SELECT b.new_date, {old} AS old_date
             FROM (SELECT MAX(date) AS new_date, COUNT(*) AS n FROM dates) b WHERE b.n >= 2),
pairs AS (
  SELECT n.product_id, n.finish, o.{price} AS old_price, n.{price} AS current_price, r.old_date, r.new_date
  FROM resolved r JOIN history n ON n.date = r.new_date
  JOIN history o ON o.date = r.old_date AND o.product_id = n.product_id AND o.finish = n.finish),
changes AS (
  SELECT *, current_price - old_price AS dollar_change, ((current_price - old_price) / old_price) * 100 AS percent_change
  FROM pairs WHERE old_price IS NOT NULL AND current_price IS NOT NULL AND old_price > 0 AND current_price >= 10{upper}),
classified AS (
  SELECT ch.*, c.name, c.set_name, c.number, c.rarity, {PRODUCT_TYPE_SQL} AS product_type, {ERA_OF_SET_NAME_SQL} AS era
  FROM changes ch LEFT JOIN catalog c USING (product_id) WHERE abs(percent_change) >= 10),
kept AS (SELECT * FROM classified WHERE true{segment})
SELECT {select} FROM kept"""


MOVERS_SQL = _movers_sql()

MOVERS_MAX_PREVIOUS_SQL = _movers_sql(max_previous=10.0, select=(
    "ROW_NUMBER() OVER (ORDER BY dollar_change DESC, product_id, finish) AS rank, product_id, finish, old_price, "
    "current_price, dollar_change, percent_change"))

MOVERS_ALL_ERAS_SQL = _movers_sql(all_segments=True, select=(
    "ROW_NUMBER() OVER (ORDER BY dollar_change DESC, product_id, finish) AS rank, product_id, finish, name, "
    "set_name, product_type, era, old_price, current_price, dollar_change, percent_change"))

MOVERS_SEGMENT_COUNTS_SQL = _movers_sql(all_segments=True, select=(
    "product_type, era, COUNT(*) AS movers, COUNT(*) FILTER (WHERE dollar_change > 0) AS rises, "
    "COUNT(*) FILTER (WHERE dollar_change < 0) AS falls")) + " GROUP BY product_type, era"

MOVERS_SORT_MODES_SQL = _movers_sql(select=(
    "product_id, finish, dollar_change, percent_change, "
    "ROW_NUMBER() OVER (ORDER BY dollar_change DESC, product_id, finish) AS rank_dollar_gain, "
    "ROW_NUMBER() OVER (ORDER BY percent_change DESC, product_id, finish) AS rank_percent_gain, "
    "ROW_NUMBER() OVER (ORDER BY dollar_change ASC, product_id, finish) AS rank_dollar_drop, "
    "ROW_NUMBER() OVER (ORDER BY percent_change ASC, product_id, finish) AS rank_percent_drop"))

MOVERS_BY_SOURCE_SQL = " UNION ALL ".join(
    "(" + _movers_sql(price=column, select=(
        f"'{label}' AS source, product_id, finish, old_price, current_price, dollar_change, percent_change")) + ")"
    for label, column in mv.SOURCES)

MOVERS_ALL_TIMEFRAMES_SQL = " UNION ALL ".join(
    "(" + _movers_sql(days=None if days is None else str(days), select=(
        f"'{label}' AS timeframe, product_id, finish, old_date, new_date, old_price, current_price, dollar_change, "
        "percent_change")) + ")"
    for label, days in mv.TIMEFRAMES)

TOP_MOVERS_PER_SET_SQL = "SELECT * FROM (" + _movers_sql(select=(
    "set_name, CAST(ROW_NUMBER() OVER (PARTITION BY set_name ORDER BY dollar_change DESC, product_id, finish) AS INT)"
    " AS set_rank, product_id, finish, dollar_change, percent_change")) + ") WHERE set_rank <= 3"

MOVERS_SUMMARY_SQL = """WITH {h}, {c},
dates AS (SELECT DISTINCT date FROM history)
SELECT (SELECT COUNT(*) FROM ({m})) AS movers,
       CASE WHEN COUNT(*) >= 2 THEN MAX(date) END AS new_date,
       CASE WHEN COUNT(*) >= 2 THEN COALESCE((SELECT MAX(date) FROM dates WHERE date <= (SELECT MAX(date) FROM dates) - 30),
                                             MIN(date)) END AS old_date,
       COUNT(*) AS data_points
FROM dates""".format(h=HISTORY_SQL, c=IMPORTED_CATALOG_SQL, m=MOVERS_SQL)

TRACKED_MOVERS_SQL = """SELECT ROW_NUMBER() OVER (ORDER BY m.dollar_change DESC, m.product_id, m.finish) AS rank,
       m.product_id, m.finish,
       EXISTS (SELECT 1 FROM watchlist w WHERE w.product_id = m.product_id AND w.finish = m.finish) AS in_watchlist,
       EXISTS (SELECT 1 FROM inventory i WHERE i.product_id = m.product_id AND i.finish = m.finish) AS in_inventory,
       m.old_price, m.current_price, m.dollar_change, m.percent_change
FROM (""" + MOVERS_SQL + """) m
WHERE EXISTS (SELECT 1 FROM watchlist w WHERE w.product_id = m.product_id AND w.finish = m.finish)
   OR EXISTS (SELECT 1 FROM inventory i WHERE i.product_id = m.product_id AND i.finish = m.finish)"""

PRICE_CHANGE_PAIRS_SQL = f"""WITH {HISTORY_SQL},
dates AS (SELECT DISTINCT date FROM history),
resolved AS (SELECT b.new_date, COALESCE((SELECT MAX(date) FROM dates WHERE date <= b.new_date - 30),
                                         (SELECT MIN(date) FROM dates)) AS old_date
             FROM (SELECT MAX(date) AS new_date, COUNT(*) AS n FROM dates) b WHERE b.n >= 2)
SELECT n.product_id, n.finish, o.market_price AS old_price, n.market_price AS current_price,
       n.market_price - o.market_price AS dollar_change,
       CASE WHEN o.market_price <> 0 THEN ((n.market_price - o.market_price) / o.market_price) * 100 END
         AS percent_change
FROM resolved r JOIN history n ON n.date = r.new_date
JOIN history o ON o.date = r.old_date AND o.product_id = n.product_id AND o.finish = n.finish"""

COMPARISON_DATES_SQL = f"""WITH {HISTORY_SQL},
dates AS (SELECT DISTINCT date FROM history),
b AS (SELECT MAX(date) AS new_date, MIN(date) AS earliest, COUNT(*) AS n FROM dates),
t(timeframe, days) AS (VALUES ('1 Day', 1), ('7 Days', 7), ('30 Days', 30), ('90 Days', 90), ('1 Year', 365),
                              ('All Time', NULL))
SELECT t.timeframe, CAST(t.days AS INT) AS days, b.new_date,
       CASE WHEN t.days IS NULL THEN b.earliest
            ELSE COALESCE((SELECT MAX(date) FROM dates WHERE date <= b.new_date - t.days), b.earliest) END AS old_date
FROM b, t WHERE b.n >= 2"""

DAILY_MOVERS_SQL = f"""WITH {HISTORY_SQL}, {IMPORTED_CATALOG_SQL},
steps AS (SELECT date AS new_date, LAG(date) OVER (ORDER BY date) AS old_date FROM (SELECT DISTINCT date FROM history)),
pairs AS (
  SELECT s.new_date, s.old_date, n.product_id, n.finish, o.market_price AS old_price, n.market_price AS current_price
  FROM steps s JOIN history n ON n.date = s.new_date
  JOIN history o ON o.date = s.old_date AND o.product_id = n.product_id AND o.finish = n.finish),
changes AS (
  SELECT *, current_price - old_price AS dollar_change, ((current_price - old_price) / old_price) * 100 AS percent_change
  FROM pairs WHERE old_price IS NOT NULL AND current_price IS NOT NULL AND old_price > 0 AND current_price >= 10),
classified AS (
  SELECT ch.*, {_PT} AS product_type, {_ERA} AS era
  FROM changes ch LEFT JOIN catalog c USING (product_id) WHERE abs(percent_change) >= 10)
SELECT new_date, old_date, product_id, finish, old_price, current_price, dollar_change, percent_change
FROM classified WHERE product_type IN ('Single', 'Sealed')
  AND era IN ('Scarlet & Violet', 'Sword & Shield', 'Sun & Moon', 'XY', 'Black & White', 'DP/HGSS', 'EX Era')"""
