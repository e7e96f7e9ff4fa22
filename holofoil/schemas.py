"""Schemas of the landed tables and of the tables the library writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ATTRIBUTE = _struct(("name", StringType()), ("value", StringType()))

CARD_GROUPS = _struct(
    ("group_id", LongType()),
    ("pos", IntegerType()),
    ("name", StringType()),
    ("abbreviation", StringType()),
    ("is_supplemental", BooleanType()),
    ("published_on", DateType()),
    ("modified_on", TimestampNTZType()),
)

PRODUCT_FEED = _struct(
    ("product_id", LongType()),
    ("group_id", LongType()),
    ("pos", IntegerType()),
    ("name", StringType()),
    ("clean_name", StringType()),
    ("extended_data", ArrayType(ATTRIBUTE)),
    ("modified_on", TimestampNTZType()),
    ("fetched_at", TimestampNTZType()),
)

PRICE_ARCHIVE = _struct(
    ("archive_date", DateType()),
    ("group_dir", StringType()),
    ("pos", IntegerType()),
    ("product_id", LongType()),
    ("sub_type_name", StringType()),
    ("low_price", DoubleType()),
    ("mid_price", DoubleType()),
    ("high_price", DoubleType()),
    ("market_price", DoubleType()),
    ("direct_low_price", DoubleType()),
    ("landed_at", TimestampNTZType()),
)

LIVE_PRICES = _struct(
    ("group_id", LongType()),
    ("pos", IntegerType()),
    ("product_id", LongType()),
    ("sub_type_name", StringType()),
    ("low_price", DoubleType()),
    ("mid_price", DoubleType()),
    ("high_price", DoubleType()),
    ("market_price", DoubleType()),
    ("direct_low_price", DoubleType()),
    ("fetched_at", TimestampNTZType()),
)

_LIST_TEXT = [
    ("product_key", StringType()),
    ("name", StringType()),
    ("set_name", StringType()),
    ("number", StringType()),
    ("rarity", StringType()),
    ("finish", StringType()),
]
_LIST_IDS = [("group_id", LongType()), ("product_id", LongType())]

WATCHLIST = _struct(*_LIST_TEXT, ("market_price", DoubleType()), ("low_price", DoubleType()), *_LIST_IDS)

# The inventory file as stored: numbers are still text until coerced.
INVENTORY_RAW = _struct(
    *_LIST_TEXT,
    ("qty", StringType()),
    ("sticker_price", StringType()),
    ("market_price", StringType()),
    ("low_price", DoubleType()),
    *_LIST_IDS,
)

# The inventory after coercion of its numeric text.
INVENTORY = _struct(
    *_LIST_TEXT,
    ("qty", DoubleType()),
    ("sticker_price", DoubleType()),
    ("market_price", DoubleType()),
    ("low_price", DoubleType()),
    *_LIST_IDS,
)

SNAPSHOT_LOG = _struct(("date", DateType()), *[(f.name, f.dataType) for f in WATCHLIST.fields])

LIST_PICKS = _struct(
    ("pick_id", LongType()),
    ("picked_at", TimestampNTZType()),
    ("list_name", StringType()),
    *[(f.name, f.dataType) for f in WATCHLIST.fields],
    ("qty", LongType()),
    ("sticker_price", DoubleType()),
)

FEED_DOCUMENTS = _struct(
    ("document_id", LongType()),
    ("path", StringType()),
    ("landed_at", TimestampNTZType()),
    ("body", StringType()),
)

PRODUCTS = _struct(
    ("product_id", LongType()),
    ("group_id", LongType()),
    ("name", StringType()),
    ("set_name", StringType()),
    ("number", StringType()),
    ("rarity", StringType()),
)

HISTORY = _struct(
    ("date", DateType()),
    ("product_id", LongType()),
    ("group_id", LongType()),
    ("finish", StringType()),
    ("market_price", DoubleType()),
    ("low_price", DoubleType()),
    ("direct_low_price", DoubleType()),
)

HISTORY_COLUMNS = [f.name for f in HISTORY.fields]
PRODUCT_COLUMNS = [f.name for f in PRODUCTS.fields]
WATCHLIST_COLUMNS = [f.name for f in WATCHLIST.fields]
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_LOG.fields]

TABLE_SCHEMAS = {
    "card_groups": CARD_GROUPS,
    "product_feed": PRODUCT_FEED,
    "price_archive": PRICE_ARCHIVE,
    "live_prices": LIVE_PRICES,
    "watchlist": WATCHLIST,
    "inventory": INVENTORY_RAW,
    "snapshot_log": SNAPSHOT_LOG,
    "market_log": SNAPSHOT_LOG,
    "list_picks": LIST_PICKS,
    "shared_listings": PRODUCT_FEED,
    "feed_documents": FEED_DOCUMENTS,
}
