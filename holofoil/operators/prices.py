"""Current prices from the live feed.

The live paths (search, snapshots, exports) use a product's first listing
in its group's price document, whatever its finish, even when that row's
prices are null.  Rows without a product id take part in no lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holofoil.operators.dedup import earliest_per_key


def first_live_rows(live: DataFrame, payload=("sub_type_name", "market_price", "low_price", "direct_low_price"),
                    with_listings: bool = False) -> DataFrame:
    """The smallest-pos live row per (group_id, product_id), sub_type_name as given."""
    extra = {"listings": F.count(F.lit(1))} if with_listings else None
    return earliest_per_key(
        live.filter(F.col("product_id").isNotNull()),
        ["group_id", "product_id"],
        ["pos"],
        list(payload),
        extra=extra,
    )


def live_first_prices(live: DataFrame) -> DataFrame:
    """(group_id, product_id, finish, market_price, low_price, direct_low_price, listings).

    ``finish`` is the first row's sub_type_name with null turned into ``''``.
    """
    first = first_live_rows(live, with_listings=True)
    return first.select(
        "group_id",
        "product_id",
        F.coalesce(F.col("sub_type_name"), F.lit("")).alias("finish"),
        "market_price",
        "low_price",
        "direct_low_price",
        F.col("listings").cast("long").alias("listings"),
    )


def finish_prices(live: DataFrame) -> DataFrame:
    """The first listing of every product in each finish: group_id, product_id, finish and its prices."""
    listed = live.filter(F.col("product_id").isNotNull()).withColumn("finish", F.coalesce("sub_type_name", F.lit("")))
    return earliest_per_key(listed, ["group_id", "product_id", "finish"], ["pos"], ["market_price", "low_price", "direct_low_price"])


def attach_price(products: DataFrame, first_prices: DataFrame, how: str = "left") -> DataFrame:
    """Join each product to its first live price on (group_id, product_id).

    With ``how='left'`` unpriced products keep finish ``''`` and null prices;
    ``'inner'`` drops them (a row whose prices are null still matches).
    """
    priced = first_prices.select("group_id", "product_id", "finish", "market_price", "low_price")
    out = products.join(priced, ["group_id", "product_id"], how)
    if how == "left":
        out = out.withColumn("finish", F.coalesce(F.col("finish"), F.lit("")))
    return out
