"""Keyed lists: the watchlist, the inventory and the set of tracked items.

Lists are keyed by ``product_key`` text.  An upsert removes every stored row
carrying a picked key and appends the key's latest pick; rows whose key no
pick carries stay as they are, repeated keys included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holofoil.functions.numbers import decimal_or_null, decimal_or_zero
from holofoil.operators.dedup import earliest_per_key, latest_per_key
from holofoil.schemas import WATCHLIST_COLUMNS

PICK_ORDER = ["picked_at", "pick_id"]
INVENTORY_COLUMNS = ["product_key", "name", "set_name", "number", "rarity", "finish", "qty", "sticker_price",
                     "market_price", "low_price", "group_id", "product_id"]


def latest_picks(picks: DataFrame, payload) -> DataFrame:
    """The last pick of every product key, in (picked_at, pick_id) order."""
    return latest_per_key(picks, ["product_key"], PICK_ORDER, [c for c in payload if c != "product_key"])


def upsert_watchlist(watchlist: DataFrame, picks: DataFrame) -> DataFrame:
    """Apply watchlist picks; a rerun with the same picks changes nothing."""
    chosen = latest_picks(picks.filter(F.col("list_name") == "watchlist"), WATCHLIST_COLUMNS)
    kept = watchlist.join(chosen.select("product_key"), "product_key", "left_anti")
    return kept.select(*WATCHLIST_COLUMNS).unionByName(chosen.select(*WATCHLIST_COLUMNS))


def pick_rejections(picks: DataFrame) -> DataFrame:
    """Inventory picks that cannot apply, with the reason."""
    reason = (
        F.when(F.col("qty") < 0, F.lit("negative qty"))
        .when(F.col("sticker_price") < 0, F.lit("negative sticker_price"))
    )
    return picks.filter(F.col("list_name") == "inventory").withColumn("reason", reason).filter(
        F.col("reason").isNotNull()
    )


def upsert_inventory(inventory_raw: DataFrame, picks: DataFrame) -> DataFrame:
    """Apply inventory picks: quantity and sticker price are replaced, never added.

    A pick's null qty means 1 and a null sticker price means its market price,
    or 0.  Picks with a negative qty or sticker price are left out (see
    :func:`pick_rejections`).  Untouched rows keep their values, coerced.
    """
    inv_picks = picks.filter(F.col("list_name") == "inventory")
    valid = inv_picks.filter(~(F.coalesce(F.col("qty") < 0, F.lit(False)) |
                               F.coalesce(F.col("sticker_price") < 0, F.lit(False))))
    chosen = latest_picks(valid, INVENTORY_COLUMNS).select(
        "product_key", "name", "set_name", "number", "rarity", "finish",
        F.coalesce(F.col("qty").cast("double"), F.lit(1.0)).alias("qty"),
        F.coalesce(F.col("sticker_price"), F.col("market_price"), F.lit(0.0)).alias("sticker_price"),
        "market_price", "low_price", "group_id", "product_id",
    )
    kept = inventory_raw.join(chosen.select("product_key"), "product_key", "left_anti").select(
        "product_key", "name", "set_name", "number", "rarity", "finish",
        decimal_or_zero("qty").alias("qty"),
        decimal_or_zero("sticker_price").alias("sticker_price"),
        decimal_or_null("market_price").alias("market_price"),
        "low_price", "group_id", "product_id",
    )
    return kept.unionByName(chosen)


def as_text(inventory: DataFrame) -> DataFrame:
    """A stored inventory in the form of an inventory file, whose numbers are text."""
    return inventory.withColumns({c: F.col(c).cast("string") for c in ("qty", "sticker_price", "market_price")})


def tracked_items(watchlist: DataFrame, inventory_raw: DataFrame) -> DataFrame:
    """One row per product key over both lists; the watchlist row wins.

    Within one list the row with the smallest product_id, then finish, is
    taken.  Inventory market prices are read from text (bad text is null).
    """
    watch = watchlist.select(*WATCHLIST_COLUMNS).withColumn("source", F.lit("watchlist")).withColumn(
        "__list", F.lit(0))
    held = inventory_raw.withColumn("market_price", decimal_or_null("market_price")).select(
        *WATCHLIST_COLUMNS).withColumn("source", F.lit("inventory")).withColumn("__list", F.lit(1))
    payload = ["source", *[c for c in WATCHLIST_COLUMNS if c != "product_key"]]
    picked = earliest_per_key(watch.unionByName(held), ["product_key"], ["__list", "product_id", "finish"], payload)
    return picked.select("product_key", "source", "name", "set_name", "number", "rarity", "finish",
                         "market_price", "low_price", "group_id", "product_id")
