"""Building the products table from catalog feed documents.

Two policies exist.  The importer takes each priced group's catalog once,
from its earliest document, and never refreshes it (``catalog_import``).
A refresh takes every product's newest listing (``catalog_refresh``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holofoil.functions.text import attribute
from holofoil.operators.dedup import latest_per_key

LISTING_ORDER = ["fetched_at", "pos"]
# The order in which an import takes the catalogs of groups.
TAKEN_ORDER = ["first_date", "group_id"]


def set_names(groups: DataFrame) -> DataFrame:
    """(group_id, set_name) from the groups feed, names exactly as given."""
    return groups.select("group_id", F.col("name").alias("set_name"))


def attach_set_name(df: DataFrame, groups: DataFrame, how: str = "left") -> DataFrame:
    """Add ``set_name``; groups missing from the feed read ``'Group <id>'`` on a left join."""
    joined = df.join(set_names(groups), "group_id", how)
    fallback = F.concat(F.lit("Group "), F.col("group_id").cast("string"))
    return joined.withColumn("set_name", F.coalesce(F.col("set_name"), fallback))


def lift_attributes(listings: DataFrame) -> DataFrame:
    """Add ``number`` and ``rarity`` from the first matching attribute, else ``''``."""
    return listings.withColumns(
        {
            "number": attribute("extended_data", "Number"),
            "rarity": attribute("extended_data", "Rarity"),
        }
    )


def newest_listings(feed: DataFrame, extra=None) -> DataFrame:
    """Each product's newest catalog row: latest fetched_at, then highest pos."""
    return latest_per_key(
        feed,
        ["product_id"],
        LISTING_ORDER,
        ["group_id", "name", "extended_data", "fetched_at", "pos"],
        extra=extra,
    )


def to_products(listings: DataFrame, groups: DataFrame) -> DataFrame:
    """Catalog rows (product_id, group_id, name, set_name, number, rarity)."""
    lifted = lift_attributes(listings)
    return attach_set_name(lifted, groups).select(
        "product_id", "group_id", "name", "set_name", "number", "rarity"
    )


def catalog_refresh(feed: DataFrame, groups: DataFrame) -> DataFrame:
    """The products table rebuilt from every document, newest listing winning."""
    return to_products(newest_listings(feed), groups)


def first_documents(feed: DataFrame, group_ids: DataFrame | None = None) -> DataFrame:
    """Rows of each group's earliest catalog document (smallest fetched_at).

    ``group_ids`` restricts the groups; only its ``group_id`` column is used.
    """
    if group_ids is not None:
        feed = feed.join(group_ids.select("group_id").distinct(), "group_id", "left_semi")
    firsts = feed.groupBy("group_id").agg(F.min("fetched_at").alias("fetched_at"))
    return feed.join(firsts, ["group_id", "fetched_at"], "left_semi")


def taken_listings(feed: DataFrame, taken: DataFrame) -> DataFrame:
    """One row per (product_id, group_id) listed by the earliest documents of the taken groups.

    ``taken`` holds (group_id, date) rows, such as a history; ``first_date``
    is the group's earliest.  Listed twice in a document, the highest pos wins.
    """
    first_dates = taken.groupBy("group_id").agg(F.min("date").alias("first_date"))
    listings = latest_per_key(first_documents(feed, first_dates), ["product_id", "group_id"], ["pos"],
                              ["name", "extended_data"])
    return listings.join(first_dates, "group_id")


def catalog_import(feed: DataFrame, groups: DataFrame, history: DataFrame) -> DataFrame:
    """The products table as the importer builds it.

    Each group that has history rows contributes its earliest catalog
    document.  Groups are taken in order of their first history date, then
    of their id, and a later group's listing replaces an earlier one's.
    Products listed only in later documents stay uncatalogued.
    """
    listings = latest_per_key(taken_listings(feed, history), ["product_id"], TAKEN_ORDER,
                              ["group_id", "name", "extended_data"])
    return to_products(listings, groups)


def contested_listings(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Products that two or more taken groups list, one row per group, ``kept`` marking the winner."""
    listings = taken_listings(feed, history).select("product_id", "group_id", "name", "first_date")
    winners = latest_per_key(listings, ["product_id"], TAKEN_ORDER, ["group_id"],
                             extra={"groups": F.count(F.lit(1))}).filter("groups >= 2")
    return listings.join(winners.withColumnRenamed("group_id", "kept_group"), "product_id").select(
        "product_id", "group_id", "name", "first_date", "groups", (F.col("group_id") == F.col("kept_group")).alias("kept"))


def uncached_groups(groups: DataFrame, products: DataFrame) -> DataFrame:
    """Groups none of whose products are stored yet: the catalogs to load."""
    return groups.join(products.select("group_id").distinct(), "group_id", "left_anti")


def upsert_products(products: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert or replace on ``product_id``: batch rows replace stored ones."""
    tagged = products.withColumn("__batch", F.lit(0)).unionByName(batch.withColumn("__batch", F.lit(1)))
    cols = [c for c in products.columns if c != "product_id"]
    return latest_per_key(tagged, ["product_id"], ["__batch"], cols).select(*products.columns)
