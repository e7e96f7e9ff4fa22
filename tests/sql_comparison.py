"""Test data folders, DuckDB over the landed tables, and rows in comparable form."""

import math
import os

import duckdb

TABLES = ["card_groups", "product_feed", "price_archive", "live_prices", "watchlist", "inventory", "snapshot_log",
          "market_log", "list_picks", "shared_listings"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def normalize(rows):
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        return v
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
