"""Shared inputs of the jobs: the history and catalogs derived from landed feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holofoil.operators.catalog import catalog_import, catalog_refresh
from holofoil.operators.dedup import latest_per_key
from holofoil.operators.history import HISTORY_KEY, ORDER_COLUMNS, build_history, is_valid_archive_row, normalize_archive
from holofoil.operators.prices import live_first_prices
from holofoil.sources.tables import read_table

# The archive starts on this date; the importer never visits earlier days.
FIRST_ARCHIVE_DATE = dt.date(2024, 2, 8)


def live_day(spark: SparkSession, root: str) -> dt.date | None:
    """The day the landed live feed was fetched, which jobs on current prices treat as today."""
    return read_table(spark, root, "live_prices").agg(F.to_date(F.max("fetched_at"))).first()[0]


def landed_history(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The price history an import through ``as_of`` (default: of all that has landed) would store."""
    return build_history(read_table(spark, root, "price_archive"), FIRST_ARCHIVE_DATE, as_of)


def _archive_through(spark: SparkSession, root: str, as_of: dt.date | None) -> DataFrame:
    """Archive rows of the days that an import through ``as_of`` visits."""
    archive = read_table(spark, root, "price_archive").filter(F.col("archive_date") >= F.lit(FIRST_ARCHIVE_DATE))
    return archive if as_of is None else archive.filter(F.col("archive_date") <= F.lit(as_of))


def landed_dates(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The dates that the history through ``as_of`` has rows for, without building it."""
    return (_archive_through(spark, root, as_of).filter(is_valid_archive_row())
            .select(F.col("archive_date").alias("date")).distinct())


def history_groups(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The distinct (group_id, date) pairs of the history's rows, without building it.

    A product that only one group lists gives that group a history row on each of its
    dates, so these rows are only counted.  The few products that several groups list are
    de-duplicated, because each key goes to the group that landed last.  To leave them out of
    the count, their rows are subtracted from it, and only those of them that won are added again.
    """
    rows = normalize_archive(_archive_through(spark, root, as_of)).select(*HISTORY_KEY, *ORDER_COLUMNS, "group_id")
    shared = (rows.groupBy("product_id").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high"))
              .filter("low < high").select("product_id"))
    # A hash join keeps only the shared products in memory; a merge join would sort the whole archive.
    contested = rows.join(shared.hint("shuffle_hash"), "product_id", "left_semi")
    won = latest_per_key(contested, HISTORY_KEY, ORDER_COLUMNS, ["group_id"])
    signed = [part.select("group_id", "date", F.lit(n).alias("n")) for part, n in ((rows, 1), (contested, -1), (won, 1))]
    return (signed[0].unionByName(signed[1]).unionByName(signed[2]).groupBy("group_id", "date").agg(F.sum("n").alias("n"))
            .filter("n > 0").select("group_id", "date"))


def imported_catalog(spark: SparkSession, root: str, history: DataFrame | None = None,
                     as_of: dt.date | None = None) -> DataFrame:
    """The products table the importer builds for the groups its history saw."""
    groups_seen = history_groups(spark, root, as_of) if history is None else history
    return catalog_import(read_table(spark, root, "product_feed"), read_table(spark, root, "card_groups"),
                          groups_seen)


def refreshed_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The products table rebuilt from every catalog document, newest listing winning."""
    return catalog_refresh(read_table(spark, root, "product_feed"), read_table(spark, root, "card_groups"))


def first_prices(spark: SparkSession, root: str) -> DataFrame:
    return live_first_prices(read_table(spark, root, "live_prices"))


# Reference SQL (DuckDB) for the shared inputs, used by the tests that
# compare each job with an independent formulation over the same tables.

def _sql_terms(column: str, terms) -> str:
    tests = [f"starts_with({column}, '{t[1:]}')" if t.startswith("^") else f"contains({column}, '{t}')"
             for t in terms]
    return "(" + " OR ".join(tests) + ")"


def _era_sql(column: str) -> str:
    from holofoil.functions.classify import ERA_RULES, FALLBACK_ERA
    low = f"lower({column})"
    whens = " ".join(f"WHEN {_sql_terms(low, terms)} THEN '{label}'" for label, terms in ERA_RULES)
    return f"CASE WHEN {column} IS NULL THEN '{FALLBACK_ERA}' {whens} ELSE '{FALLBACK_ERA}' END"


def _type_sql(name: str, number: str, rarity: str) -> str:
    from holofoil.functions.classify import SEALED_WORDS
    def present(c):
        return f"({c} IS NULL OR regexp_replace({c}, '^\\s+|\\s+$', '', 'g') <> '')"
    sealed = _sql_terms(f"COALESCE(lower({name}), 'none')", SEALED_WORDS)
    return (f"CASE WHEN {present(number)} AND {present(rarity)} THEN 'Single' "
            f"WHEN {sealed} THEN 'Sealed' ELSE 'Other' END")


ERA_OF_SET_NAME_SQL = _era_sql("set_name")
PRODUCT_TYPE_SQL = _type_sql("name", "number", "rarity")

HISTORY_SQL = """
history AS (
  SELECT date, product_id, group_id, finish, market_price, low_price, direct_low_price FROM (
    SELECT archive_date AS date, product_id, TRY_CAST(group_dir AS BIGINT) AS group_id,
           COALESCE(sub_type_name, '') AS finish, market_price, low_price, direct_low_price,
           ROW_NUMBER() OVER (PARTITION BY archive_date, product_id, COALESCE(sub_type_name, '')
                              ORDER BY landed_at DESC, pos DESC) AS rn
    FROM price_archive
    WHERE product_id IS NOT NULL AND regexp_full_match(group_dir, '[0-9]+')
      AND archive_date BETWEEN DATE '2024-02-08' AND DATE '2025-04-01') t
  WHERE rn = 1)"""

IMPORTED_CATALOG_SQL = """
first_docs AS (
  SELECT f.* FROM product_feed f
  JOIN (SELECT group_id, MIN(fetched_at) AS fetched_at FROM product_feed
        WHERE group_id IN (SELECT group_id FROM history) GROUP BY group_id) m
  USING (group_id, fetched_at)),
catalog AS (
  SELECT c.product_id, c.group_id, c.name, COALESCE(g.name, 'Group ' || c.group_id) AS set_name,
         COALESCE(list_filter(c.extended_data, lambda e: e.name = 'Number')[1].value, '') AS number,
         COALESCE(list_filter(c.extended_data, lambda e: e.name = 'Rarity')[1].value, '') AS rarity
  FROM (SELECT f.*, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY first_date DESC, group_id DESC, pos DESC) rn
        FROM first_docs f JOIN (SELECT group_id, MIN(date) AS first_date FROM history GROUP BY group_id) USING (group_id)) c
  LEFT JOIN card_groups g ON g.group_id = c.group_id
  WHERE c.rn = 1)"""

NEWEST_LISTING_SQL = """
newest AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY fetched_at DESC, pos DESC) rn
                 FROM product_feed) WHERE rn = 1)"""

REFRESHED_CATALOG_SQL = NEWEST_LISTING_SQL + """,
refreshed AS (
  SELECT c.product_id, c.group_id, c.name, COALESCE(g.name, 'Group ' || c.group_id) AS set_name,
         COALESCE(list_filter(c.extended_data, lambda e: e.name = 'Number')[1].value, '') AS number,
         COALESCE(list_filter(c.extended_data, lambda e: e.name = 'Rarity')[1].value, '') AS rarity,
         c.fetched_at, c.pos
  FROM newest c LEFT JOIN card_groups g ON g.group_id = c.group_id)"""

LIVE_FIRST_SQL = """
live_first AS (
  SELECT group_id, product_id, COALESCE(sub_type_name, '') AS finish, sub_type_name, market_price, low_price,
         direct_low_price, listings FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY group_id, product_id ORDER BY pos) rn,
           COUNT(*) OVER (PARTITION BY group_id, product_id) AS listings
    FROM live_prices WHERE product_id IS NOT NULL) WHERE rn = 1)"""

DECIMAL_TEXT_SQL = "regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"


def _num(c: str, default: str) -> str:
    test = DECIMAL_TEXT_SQL.format(c=c)
    return f"CASE WHEN COALESCE({test}, false) THEN CAST(trim({c}, ' ') AS DOUBLE) ELSE {default} END"


COERCED_INVENTORY_SQL = f"""
coerced AS (
  SELECT product_key, name, set_name, number, rarity, finish,
         {_num('qty', '0.0')} AS qty, {_num('sticker_price', '0.0')} AS sticker_price,
         {_num('market_price', 'NULL')} AS market_price, low_price, group_id, product_id
  FROM inventory)"""
