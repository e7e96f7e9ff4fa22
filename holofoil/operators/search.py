"""Catalog search: literal, case-insensitive name matching with current prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holofoil.functions.text import contains_ignore_case, product_key
from holofoil.operators.catalog import lift_attributes
from holofoil.operators.dedup import earliest_per_key
from holofoil.operators.prices import attach_price

SEARCH_COLUMNS = ["group_id", "product_id", "name", "set_name", "number", "rarity", "finish",
                  "market_price", "low_price", "product_key"]


def select_groups(groups: DataFrame, set_filter: str | None = None, max_sets: int = 40) -> DataFrame:
    """Groups to search.

    With a filter: every group whose name contains it, ignoring case and the
    cap.  Without: the first ``max_sets`` groups in feed order, a bounded
    set that is safe to broadcast.
    """
    if set_filter:
        return groups.filter(contains_ignore_case("name", set_filter))
    return F.broadcast(groups.orderBy("pos", "group_id").limit(max_sets))


def match_picks(picks: DataFrame, groups: DataFrame, listings: DataFrame, first_prices: DataFrame) -> DataFrame:
    """The product that each picked label stands for, with today's first live price.

    ``listings`` holds each product's newest catalog row.  A label is the
    product key that a search shows; of several products with one label the
    first in feed order is taken: by the group's pos, the listing's pos, then
    product_id.  A label that no product carries gives nulls and 0 matches.
    """
    named = lift_attributes(listings).join(
        groups.select("group_id", F.col("pos").alias("group_pos"), F.col("name").alias("set_name")), "group_id")
    results = attach_price(named, first_prices, "left").withColumn(
        "product_key", product_key("name", "set_name", "number", "finish"))
    wanted = results.join(picks.select("product_key"), "product_key", "left_semi")
    found = earliest_per_key(wanted, ["product_key"], ["group_pos", "pos", "product_id"],
                             ["product_id", "group_id", "market_price", "low_price"], extra={"matches": F.count(F.lit(1))})
    return picks.select("pick_id", "product_key").join(found, "product_key", "left").select(
        "pick_id", "product_key", F.coalesce("matches", F.lit(0).cast("long")).alias("matches"),
        "product_id", "group_id", "market_price", "low_price")


def search(selected_groups: DataFrame, catalog: DataFrame, first_prices: DataFrame, term: str) -> DataFrame:
    """Products of the selected groups whose name contains ``term``, with first live prices.

    Each match gets the finish and prices of its first live listing, or
    finish ``''`` and null prices.  An empty term searches nothing.
    """
    names = selected_groups.select("group_id", F.col("name").alias("group_name"))
    candidates = catalog.join(names, "group_id")
    if not term:
        candidates = candidates.filter(F.lit(False))
    matches = candidates.filter(contains_ignore_case("name", term or ""))
    priced = attach_price(matches.withColumn("set_name", F.col("group_name")), first_prices, "left")
    return priced.withColumn(
        "product_key", product_key("name", "set_name", "number", "finish")
    ).select(*SEARCH_COLUMNS)


def find_in_group(listings: DataFrame, term: str, limit: int = 20) -> DataFrame:
    """First ``limit`` products of one group whose name contains ``term``.

    ``listings`` holds the group's newest catalog rows with their
    ``fetched_at`` and ``pos``; feed order is (fetched_at, pos), then
    product_id.  An empty term matches everything.
    """
    matches = listings.filter(contains_ignore_case("name", term)) if term else listings
    return matches.orderBy("fetched_at", "pos", "product_id").limit(limit)
