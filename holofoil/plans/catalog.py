"""Catalog, live-price and search jobs."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from holofoil.functions.classify import era, product_type
from holofoil.functions.formatting import money
from holofoil.functions.text import attribute, product_key
from holofoil.operators import catalog as cat
from holofoil.operators.dedup import earliest_per_key
from holofoil.operators.ingest import updated_catalog
from holofoil.operators.name_index import find_terms, name_pieces
from holofoil.operators.prices import attach_price, first_live_rows, live_first_prices as first_prices_of
from holofoil.operators.ranking import row_number_by
from holofoil.operators.search import find_in_group, search, select_groups
from holofoil.plans.common import (
    ERA_OF_SET_NAME_SQL,
    HISTORY_SQL,
    IMPORTED_CATALOG_SQL,
    LIVE_FIRST_SQL,
    NEWEST_LISTING_SQL,
    PRODUCT_TYPE_SQL,
    REFRESHED_CATALOG_SQL,
    first_prices,
    history_groups,
    landed_history,
    refreshed_catalog,
)
from holofoil.session import fresh_work_dir, materialize
from holofoil.sources.csvfiles import write_csv
from holofoil.sources.tables import read_table
from holofoil.sources.warehouse import scan_products, write_table

logger = logging.getLogger(__name__)

# The group the single-set jobs look at, named exactly as in the groups feed.
DEFAULT_SET_NAME = "SV: Vanguard Promo Cards"


def catalog_import(spark: SparkSession, root: str, target: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Add the earliest catalog of each priced group to the products table in the folder ``target``.

    Groups with stored products are left alone.  Without ``target`` a new table is made.
    """
    path = f"{target or fresh_work_dir(spark, 'catalog')}/products"
    updated = updated_catalog(read_table(spark, root, "product_feed"), read_table(spark, root, "card_groups"),
                              scan_products(spark, path), history_groups(spark, root, as_of))
    return write_table(updated, path)


def catalog_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the products table in ``target`` (default: a new folder) by every product's newest listing."""
    return write_table(refreshed_catalog(spark, root), f"{target or fresh_work_dir(spark, 'catalog')}/products")


def catalog_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Every named attribute of each product's newest listing, first value winning."""
    newest = cat.newest_listings(read_table(spark, root, "product_feed"))
    pairs = newest.select("product_id", F.posexplode("extended_data").alias("i", "e")).filter(
        F.col("e.name").isNotNull()
    )
    grouped = pairs.groupBy("product_id", F.col("e.name").alias("attribute")).agg(
        F.min(F.struct("i", F.col("e.value").alias("value"))).alias("first"),
        F.count(F.lit(1)).cast("int").alias("occurrences"),
    )
    return grouped.select("product_id", "attribute", F.col("first.value").alias("value"), "occurrences")


def catalog_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogued product classified by product type and era."""
    products = refreshed_catalog(spark, root)
    return products.select(
        "product_id", "name", "set_name", "number", "rarity",
        product_type("name", "number", "rarity").alias("product_type"),
        era("set_name").alias("era"),
    )


def group_eras(spark: SparkSession, root: str) -> DataFrame:
    """Each card set assigned to an era by keyword rules on its name."""
    return read_table(spark, root, "card_groups").select("group_id", "name", era("name").alias("era"))


def uncatalogued_products(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Products with price history but no catalog entry, with their history's span and size."""
    history = landed_history(spark, root, as_of)
    catalogued = read_table(spark, root, "product_feed").select("product_id")
    spans = history.groupBy("product_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("history_rows"),
        F.countDistinct("finish").alias("finishes"),
    )
    return spans.join(catalogued, "product_id", "left_anti")


def catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """Products whose name, number or rarity changed between first and newest listing."""
    feed = read_table(spark, root, "product_feed")
    order = ["fetched_at", "pos"]
    payload = [F.col("name"), F.col("extended_data")]
    both = feed.groupBy("product_id").agg(
        F.min(F.struct(*order, *payload)).alias("first"),
        F.max(F.struct(*order, *payload)).alias("last"),
        F.count(F.lit(1)).alias("listings"),
    )
    out = both.select(
        "product_id",
        F.col("first.name").alias("first_name"),
        F.col("last.name").alias("last_name"),
        attribute("first.extended_data", "Number").alias("first_number"),
        attribute("last.extended_data", "Number").alias("last_number"),
        attribute("first.extended_data", "Rarity").alias("first_rarity"),
        attribute("last.extended_data", "Rarity").alias("last_rarity"),
        "listings",
    )
    changed = (
        ~F.col("first_name").eqNullSafe(F.col("last_name"))
        | (F.col("first_number") != F.col("last_number"))
        | (F.col("first_rarity") != F.col("last_rarity"))
    )
    return out.filter(changed)


def group_coverage(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Per set: listed in the groups feed, catalogued, live-priced and historical product counts."""
    groups = read_table(spark, root, "card_groups")
    feed = read_table(spark, root, "product_feed")
    live = read_table(spark, root, "live_prices").filter(F.col("product_id").isNotNull())
    history = landed_history(spark, root, as_of)
    catalogued = refreshed_catalog(spark, root)

    live_pairs = live.select("group_id", "product_id").distinct()
    live_uncat = live_pairs.join(feed.select("product_id").distinct(), "product_id", "left_anti")
    metrics = ["listed", "catalogued", "live", "in_history", "live_uncatalogued"]

    def part(df, metric, value):
        cols = [F.lit(None).cast("long").alias(m) if m != metric else value.alias(m) for m in metrics]
        return df.select(F.col("group_id"), *cols)

    parts = [
        part(groups.select("group_id"), "listed", F.lit(1).cast("long")),
        # Groups known only from rows that count nowhere still get their row.
        *[part(ids.select("group_id").distinct(), "live_uncatalogued", F.lit(0).cast("long"))
          for ids in (read_table(spark, root, "live_prices"), feed)],
        part(catalogued.groupBy("group_id").agg(F.countDistinct("product_id").alias("n")), "catalogued", F.col("n")),
        part(live_pairs.groupBy("group_id").agg(F.count(F.lit(1)).alias("n")), "live", F.col("n")),
        part(history.select("group_id", "product_id").distinct().groupBy("group_id").agg(F.count(F.lit(1)).alias("n")),
             "in_history", F.col("n")),
        part(live_uncat.groupBy("group_id").agg(F.count(F.lit(1)).alias("n")), "live_uncatalogued", F.col("n")),
    ]
    merged = reduce(DataFrame.unionByName, parts).groupBy("group_id").agg(*[F.max(m).alias(m) for m in metrics])
    return merged.select(
        "group_id",
        F.col("listed").isNotNull().alias("listed"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in metrics[1:]],
    )


def live_first_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each product's first live listing in its group's price feed, with its listing count."""
    return first_prices(spark, root)


def live_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Live listings that carry no product id and so take part in no lookup."""
    live = read_table(spark, root, "live_prices")
    return live.filter(F.col("product_id").isNull()).select("group_id", "pos", "sub_type_name", "market_price")


def search_catalog(spark: SparkSession, root: str, term: str = "bit", max_sets: int = 40) -> DataFrame:
    """Search names in the first forty sets of the groups feed, with current first prices."""
    groups = read_table(spark, root, "card_groups")
    return search(select_groups(groups, None, max_sets), refreshed_catalog(spark, root), first_prices(spark, root), term)


def search_view(spark: SparkSession, root: str, term: str = "bit", max_sets: int = 40) -> DataFrame:
    """The search results as displayed: in feed order, prices as text."""
    places = read_table(spark, root, "card_groups").groupBy("group_id").agg(F.min("pos").alias("group_pos"))
    listed = cat.newest_listings(read_table(spark, root, "product_feed")).select("product_id", "pos")
    found = search_catalog(spark, root, term, max_sets).join(places, "group_id").join(listed, "product_id")
    ranked = row_number_by(found, ["group_pos", "group_id", "pos", "product_id"], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "name", "set_name", "number", "rarity", "finish",
                         money("market_price").alias("market_text"), money("low_price").alias("low_text"), "group_id", "product_id")


def search_by_set(spark: SparkSession, root: str, set_filter: str = "sv", term: str = "ex") -> DataFrame:
    """Search names in every set whose name contains a filter, ignoring the set cap."""
    groups = read_table(spark, root, "card_groups")
    return search(select_groups(groups, set_filter), refreshed_catalog(spark, root), first_prices(spark, root), term)


def find_printings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Other products whose name contains a watched item's name, with today's price of both.

    All items are looked up at once, in an index of the catalog's names that is
    stored in the folder ``target`` (default: a new one).
    """
    named = refreshed_catalog(spark, root).join(read_table(spark, root, "card_groups").select("group_id"), "group_id", "left_semi")
    index = write_table(name_pieces(named).sortWithinPartitions("piece"),
                        f"{target or fresh_work_dir(spark, 'catalog')}/name_pieces")
    prices = first_prices(spark, root)
    items = read_table(spark, root, "watchlist").select(
        F.col("product_id").alias("item_product_id"), F.col("finish").alias("item_finish"), F.col("name").alias("item_name"),
        F.lower("name").alias("term"), F.col("group_id").alias("item_group_id"))
    priced_items = items.join(prices.select(
        F.col("group_id").alias("item_group_id"), F.col("product_id").alias("item_product_id"),
        F.col("market_price").alias("item_market_price")), ["item_group_id", "item_product_id"], "left")
    found = priced_items.join(find_terms(items, named, index), "term").filter("product_id <> item_product_id")
    return found.join(attach_price(named, prices), "product_id").select(
        "item_product_id", "item_finish", "item_name", "product_id", "name", "set_name", "number", "market_price",
        "item_market_price", (F.col("item_market_price") - F.col("market_price")).alias("saving"))


def _named_group(spark, root, set_name):
    return read_table(spark, root, "card_groups").filter(F.col("name") == F.lit(set_name)).select("group_id")


def find_products(spark: SparkSession, root: str, set_name: str = DEFAULT_SET_NAME, term: str = "ash") -> DataFrame:
    """Name and id of the first twenty products of one set whose name contains a term."""
    feed, group = read_table(spark, root, "product_feed"), _named_group(spark, root, set_name)
    # Only products ever listed in the set can have their newest listing there.
    ever = feed.join(group, "group_id", "left_semi").select("product_id").distinct()
    newest = cat.newest_listings(feed.join(ever, "product_id", "left_semi"))
    in_group = newest.join(group, "group_id", "left_semi")
    top = find_in_group(in_group, term, 20)
    # At most twenty rows reach this window.
    w = Window.orderBy("fetched_at", "pos", "product_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "name")


def group_price_list(catalog: DataFrame, live: DataFrame) -> DataFrame:
    """Catalogued products with a live listing, priced from their smallest-pos listing.

    ``sub_type`` is the listing's sub_type_name as given: null stays null.
    """
    first = first_live_rows(live, ["sub_type_name", "market_price", "low_price"])
    return catalog.join(first, ["group_id", "product_id"]).select(
        "group_id", "product_id", "name", "market_price", "low_price", F.col("sub_type_name").alias("sub_type")
    )


def export_group_prices(spark: SparkSession, root: str, set_name: str = DEFAULT_SET_NAME,
                        target: str | None = None) -> DataFrame:
    """Write one set's current price list as CSV to ``target`` (default: a new folder) and return its rows."""
    catalog = refreshed_catalog(spark, root).join(_named_group(spark, root, set_name), "group_id", "left_semi")
    prices = materialize(group_price_list(catalog, read_table(spark, root, "live_prices")).drop("group_id"))
    target = target or f"{fresh_work_dir(spark, 'price-list')}/prices"
    logger.info("%d prices written to %s", write_price_list(prices, target), target)
    return prices


def export_all_group_prices(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the current price list of every set, unlisted ones too, as CSV per set and return all rows."""
    prices = materialize(group_price_list(refreshed_catalog(spark, root), read_table(spark, root, "live_prices")))
    target = target or f"{fresh_work_dir(spark, 'price-lists')}/prices"
    logger.info("%d prices written to %s", write_price_lists(prices, target), target)
    return prices


def write_price_list(prices: DataFrame, path: str) -> int:
    """Write one set's price list as a single CSV file with a header; return the rows written.

    A single file has a single writer, so the rows of the set meet in one task.
    """
    observed = Observation("price_list")
    counted = prices.observe(observed, F.count(F.lit(1)).alias("rows"))
    write_csv(counted.repartition(1), path)
    return int(observed.get["rows"])


def write_price_lists(prices: DataFrame, path: str) -> int:
    """Write every set's price list, one CSV file with a header per group folder; return the rows written."""
    observed = Observation("price_lists")
    counted = prices.observe(observed, F.count(F.lit(1)).alias("rows"))
    write_csv(counted.repartition("group_id"), path, partition_by=["group_id"])
    return int(observed.get["rows"])


def market_batch_keys(groups: DataFrame, catalog: DataFrame, first_prices: DataFrame) -> DataFrame:
    """Keys a whole-market snapshot would log: catalogued, live-priced products of listed groups."""
    listed = catalog.join(groups.select("group_id", F.col("name").alias("group_name")), "group_id")
    priced = listed.join(first_prices.select("group_id", "product_id", "finish", "market_price", "low_price"),
                         ["group_id", "product_id"])
    return priced.withColumn("set_name", F.col("group_name")).withColumn(
        "product_key", product_key("name", "set_name", "number", "finish"))


def colliding_product_keys(spark: SparkSession, root: str) -> DataFrame:
    """Product keys shared by distinct products, which keyed lists would merge."""
    batch = market_batch_keys(read_table(spark, root, "card_groups"), refreshed_catalog(spark, root),
                              first_prices_of(read_table(spark, root, "live_prices")))
    pairs = batch.select("product_key", "product_id").distinct()
    stats = pairs.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("products"),
        F.min("product_id").alias("min_product_id"),
        F.max("product_id").alias("max_product_id"),
    )
    return stats.filter(F.col("products") >= 2)


def catalog_import_contested(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Products that the first catalogs of several groups list, and the group whose row an import keeps."""
    feed = read_table(spark, root, "product_feed").unionByName(read_table(spark, root, "shared_listings"))
    return cat.contested_listings(feed, history_groups(spark, root, as_of))


def live_deals(spark: SparkSession, root: str, min_price: float = 10.0, min_discount: float = 10.0) -> DataFrame:
    """Products whose lowest live offer lies well below their market price.

    Per group, product and finish the first live listing counts.  Products
    missing from the catalog stay, without names.
    """
    live = read_table(spark, root, "live_prices").filter(F.col("product_id").isNotNull()).withColumn(
        "finish", F.coalesce("sub_type_name", F.lit("")))
    first = earliest_per_key(live, ["group_id", "product_id", "finish"], ["pos"], ["market_price", "low_price"])
    discount = (F.col("market_price") - F.col("low_price")) / F.col("market_price") * 100
    deals = first.filter(F.col("market_price") >= min_price).withColumn("discount_percent", discount).filter(
        F.col("discount_percent") >= min_discount)
    names = refreshed_catalog(spark, root).select("product_id", "name", "set_name")
    return deals.join(names, "product_id", "left").select(
        "group_id", "product_id", "finish", "name", "set_name", "market_price", "low_price", "discount_percent")


# Reference SQL (DuckDB) for the catalog, live-price and search jobs.

CATALOG_IMPORT_CONTESTED_SQL = f"""WITH {HISTORY_SQL},
feed AS (SELECT * FROM product_feed UNION ALL SELECT * FROM shared_listings),
taken AS (SELECT group_id, MIN(date) AS first_date FROM history GROUP BY group_id),
listed AS (
  SELECT product_id, group_id, arg_max(name, pos) AS name, ANY_VALUE(first_date) AS first_date
  FROM feed JOIN taken USING (group_id)
  WHERE (group_id, fetched_at) IN (SELECT (group_id, MIN(fetched_at)) FROM feed GROUP BY group_id)
  GROUP BY product_id, group_id)
SELECT *, COUNT(*) OVER (PARTITION BY product_id) AS groups,
       ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY first_date DESC, group_id DESC) = 1 AS kept
FROM listed QUALIFY groups >= 2"""

LIVE_DEALS_SQL = f"""WITH {REFRESHED_CATALOG_SQL},
firsts AS (
  SELECT *, COALESCE(sub_type_name, '') AS finish FROM live_prices WHERE product_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY group_id, product_id, COALESCE(sub_type_name, '') ORDER BY pos) = 1)
SELECT f.group_id, f.product_id, f.finish, r.name, r.set_name, f.market_price, f.low_price,
       (f.market_price - f.low_price) / f.market_price * 100 AS discount_percent
FROM firsts f LEFT JOIN refreshed r USING (product_id)
WHERE f.market_price >= 10 AND (f.market_price - f.low_price) / f.market_price * 100 >= 10"""

CATALOG_IMPORT_SQL = f"WITH {HISTORY_SQL}, {IMPORTED_CATALOG_SQL} SELECT * FROM catalog"

CATALOG_REFRESH_SQL = (f"WITH {REFRESHED_CATALOG_SQL} "
                       "SELECT product_id, group_id, name, set_name, number, rarity FROM refreshed")

CATALOG_ATTRIBUTES_SQL = f"""WITH {NEWEST_LISTING_SQL},
pairs AS (SELECT product_id, generate_subscripts(extended_data, 1) AS i, unnest(extended_data) AS e FROM newest)
SELECT product_id, e.name AS attribute, arg_min(e.value, i) AS value, CAST(COUNT(*) AS INT) AS occurrences
FROM pairs WHERE e.name IS NOT NULL GROUP BY product_id, e.name"""

CATALOG_SEGMENTS_SQL = (f"WITH {REFRESHED_CATALOG_SQL} SELECT product_id, name, set_name, number, rarity, "
                        f"{PRODUCT_TYPE_SQL} AS product_type, {ERA_OF_SET_NAME_SQL} AS era FROM refreshed")

GROUP_ERAS_SQL = "SELECT group_id, name, " + ERA_OF_SET_NAME_SQL.replace("set_name", "name") + " AS era FROM card_groups"

UNCATALOGUED_PRODUCTS_SQL = f"""WITH {HISTORY_SQL}
SELECT product_id, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS history_rows,
       COUNT(DISTINCT finish) AS finishes
FROM history WHERE product_id NOT IN (SELECT product_id FROM product_feed) GROUP BY product_id"""

CATALOG_CHANGES_SQL = """WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY fetched_at, pos) AS first_rn,
         ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY fetched_at DESC, pos DESC) AS last_rn,
         COUNT(*) OVER (PARTITION BY product_id) AS listings,
         COALESCE(list_filter(extended_data, lambda e: e.name = 'Number')[1].value, '') AS number,
         COALESCE(list_filter(extended_data, lambda e: e.name = 'Rarity')[1].value, '') AS rarity
  FROM product_feed)
SELECT f.product_id, f.name AS first_name, l.name AS last_name, f.number AS first_number, l.number AS last_number,
       f.rarity AS first_rarity, l.rarity AS last_rarity, f.listings
FROM ranked f JOIN ranked l ON f.product_id = l.product_id AND f.first_rn = 1 AND l.last_rn = 1
WHERE f.name IS DISTINCT FROM l.name OR f.number <> l.number OR f.rarity <> l.rarity"""

LIVE_FIRST_PRICES_SQL = (f"WITH {LIVE_FIRST_SQL} SELECT group_id, product_id, finish, market_price, low_price, "
                         "direct_low_price, listings FROM live_first")

LIVE_FEED_REJECTS_SQL = ("SELECT group_id, pos, sub_type_name, market_price FROM live_prices "
                         "WHERE product_id IS NULL")


def _search_sql(groups_sql: str, term: str) -> str:
    return f"""WITH {REFRESHED_CATALOG_SQL}, {LIVE_FIRST_SQL},
chosen AS ({groups_sql}),
matches AS (
  SELECT r.group_id, r.product_id, r.name, ch.name AS set_name, r.number, r.rarity
  FROM refreshed r JOIN chosen ch ON ch.group_id = r.group_id
  WHERE '{term}' <> '' AND contains(lower(r.name), lower('{term}')))
SELECT m.group_id, m.product_id, m.name, m.set_name, m.number, m.rarity, COALESCE(l.finish, '') AS finish,
       l.market_price, l.low_price,
       concat_ws(' | ', COALESCE(m.name, ''), COALESCE(m.set_name, ''), COALESCE(m.number, ''),
                 COALESCE(l.finish, '')) AS product_key
FROM matches m LEFT JOIN live_first l ON l.group_id = m.group_id AND l.product_id = m.product_id"""


SEARCH_CATALOG_SQL = _search_sql("SELECT group_id, name FROM card_groups ORDER BY pos, group_id LIMIT 40", "bit")

SEARCH_VIEW_SQL = f"""WITH found AS ({SEARCH_CATALOG_SQL}),
newest_pos AS (SELECT product_id, pos FROM product_feed
               QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY fetched_at DESC, pos DESC) = 1),
places AS (SELECT group_id, MIN(pos) AS group_pos FROM card_groups GROUP BY group_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY group_pos, group_id, pos, product_id) AS INT) AS rank, name, set_name, number, rarity, finish,
       COALESCE('$' || format('{{:,.2f}}', market_price), '—') AS market_text,
       COALESCE('$' || format('{{:,.2f}}', low_price), '—') AS low_text, group_id, product_id
FROM found JOIN places USING (group_id) JOIN newest_pos USING (product_id)"""

SEARCH_BY_SET_SQL = _search_sql("SELECT group_id, name FROM card_groups WHERE contains(lower(name), 'sv')", "ex")

FIND_PRINTINGS_SQL = f"""WITH {REFRESHED_CATALOG_SQL}, {LIVE_FIRST_SQL},
named AS (SELECT r.product_id, r.group_id, r.name, g.name AS set_name, r.number
          FROM refreshed r JOIN card_groups g ON g.group_id = r.group_id)
SELECT w.product_id AS item_product_id, w.finish AS item_finish, w.name AS item_name, p.product_id, p.name, p.set_name,
       p.number, l.market_price, i.market_price AS item_market_price, i.market_price - l.market_price AS saving
FROM watchlist w
JOIN named p ON w.name <> '' AND contains(lower(p.name), lower(w.name)) AND p.product_id <> w.product_id
LEFT JOIN live_first l ON l.group_id = p.group_id AND l.product_id = p.product_id
LEFT JOIN live_first i ON i.group_id = w.group_id AND i.product_id = w.product_id"""

FIND_PRODUCTS_SQL = f"""WITH {NEWEST_LISTING_SQL}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY fetched_at, pos, product_id) AS INT) AS rank, product_id, name FROM (
  SELECT * FROM newest
  WHERE group_id IN (SELECT group_id FROM card_groups WHERE name = '{DEFAULT_SET_NAME}')
    AND contains(lower(name), 'ash')
  ORDER BY fetched_at, pos, product_id LIMIT 20)"""

_PRICE_LIST_SQL = f"""WITH {REFRESHED_CATALOG_SQL}, {LIVE_FIRST_SQL}
SELECT r.group_id, r.product_id, r.name, l.market_price, l.low_price, l.sub_type_name AS sub_type
FROM refreshed r JOIN live_first l ON l.group_id = r.group_id AND l.product_id = r.product_id"""

EXPORT_ALL_GROUP_PRICES_SQL = _PRICE_LIST_SQL

EXPORT_GROUP_PRICES_SQL = (
    "SELECT product_id, name, market_price, low_price, sub_type FROM (" + _PRICE_LIST_SQL + ") p "
    f"WHERE group_id IN (SELECT group_id FROM card_groups WHERE name = '{DEFAULT_SET_NAME}')")

COLLIDING_PRODUCT_KEYS_SQL = f"""WITH {REFRESHED_CATALOG_SQL}, {LIVE_FIRST_SQL},
keys AS (
  SELECT DISTINCT concat_ws(' | ', COALESCE(r.name, ''), COALESCE(g.name, ''), COALESCE(r.number, ''), l.finish)
         AS product_key, r.product_id
  FROM refreshed r JOIN card_groups g ON g.group_id = r.group_id
  JOIN live_first l ON l.group_id = r.group_id AND l.product_id = r.product_id)
SELECT product_key, COUNT(*) AS products, MIN(product_id) AS min_product_id, MAX(product_id) AS max_product_id
FROM keys GROUP BY product_key HAVING COUNT(*) >= 2"""

GROUP_COVERAGE_SQL = f"""WITH {HISTORY_SQL}, {REFRESHED_CATALOG_SQL},
ids AS (SELECT group_id FROM card_groups UNION SELECT group_id FROM product_feed
        UNION SELECT group_id FROM live_prices UNION SELECT group_id FROM history),
live AS (SELECT DISTINCT group_id, product_id FROM live_prices WHERE product_id IS NOT NULL)
SELECT i.group_id,
       i.group_id IN (SELECT group_id FROM card_groups) AS listed,
       (SELECT COUNT(DISTINCT product_id) FROM refreshed r WHERE r.group_id = i.group_id) AS catalogued,
       (SELECT COUNT(*) FROM live l WHERE l.group_id = i.group_id) AS live,
       (SELECT COUNT(DISTINCT product_id) FROM history h WHERE h.group_id = i.group_id) AS in_history,
       (SELECT COUNT(*) FROM live l WHERE l.group_id = i.group_id
          AND l.product_id NOT IN (SELECT product_id FROM product_feed)) AS live_uncatalogued
FROM ids i WHERE i.group_id IS NOT NULL"""
