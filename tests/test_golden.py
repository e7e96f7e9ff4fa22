"""Small hand-built cases for the rules the jobs must keep exactly."""

import datetime as dt

from pyspark.sql import functions as F

from sql_comparison import data_dir
from holofoil.functions import era, product_type
from holofoil.functions.classify import ALL_ERAS, ALL_TYPES
from holofoil.operators import movers as mv
from holofoil.operators.history import dedup_history, normalize_archive
from holofoil.operators.ingest import load_counts, pending_dates
from holofoil.operators.lists import upsert_inventory
from holofoil.operators.prices import live_first_prices
from holofoil.operators.snapshots import merge_snapshots
from holofoil.plans import catalog, portfolio, snapshots
from holofoil.schemas import HISTORY, INVENTORY_RAW, LIST_PICKS, PRICE_ARCHIVE, LIVE_PRICES, PRODUCTS, SNAPSHOT_LOG
from holofoil.sources.versions import read_current

D1, D2, D3, D4 = dt.date(2024, 2, 8), dt.date(2024, 2, 20), dt.date(2024, 3, 18), dt.date(2024, 3, 25)
EVOLVING = "SWSH07: Evolving Skies"


def _history(spark):
    grid = {
        (1, "Holofoil"): [8, 10, 14, 15],
        (1, "Normal"): [None, 10, None, 11],
        (2, "Normal"): [100, 200, 160, 150],
        (3, "Holofoil"): [None, 300, None, 400],
        (4, "Normal"): [None, 11, None, 12.1],
        (5, "Normal"): [None, 0, None, 20],
        (6, "Normal"): [10, None, None, 30],
        (6, "Holofoil"): [None, 20, None, 9],
        (99, "Normal"): [None, 10, None, 20],
    }
    rows = []
    for (pid, finish), prices in grid.items():
        for day, price in zip([D1, D2, D3, D4], prices):
            if price is not None:
                rows.append((day, pid, 1, finish, float(price), None, None))
    # Product 5 Holofoil is listed with a null price on the comparison date.
    rows += [(D2, 5, 1, "Holofoil", None, None, None), (D4, 5, 1, "Holofoil", 20.0, None, None)]
    return spark.createDataFrame(rows, HISTORY)


def _catalog(spark):
    return spark.createDataFrame(
        [
            (1, 1, "Alpha", EVOLVING, "001", "Rare"),
            (2, 1, "Alpha Booster Box", EVOLVING, "", ""),
            (3, 8, "Gamma", "Base Set", "003", "Rare"),
            (4, 1, "Delta", EVOLVING, "004", "Rare"),
            (5, 1, "Epsilon", EVOLVING, "005", "Rare"),
            (6, 1, "Zeta", EVOLVING, "006", "Rare"),
        ],
        PRODUCTS,
    )


def test_movers_defaults(spark):
    out = mv.movers(_history(spark), _catalog(spark)).orderBy("rank").collect()
    got = [(r["rank"], r["product_id"], r["finish"], round(r["dollar_change"], 6), round(r["percent_change"], 6))
           for r in out]
    assert got == [(1, 1, "Holofoil", 5.0, 50.0), (2, 1, "Normal", 1.0, 10.0), (3, 2, "Normal", -50.0, -25.0)]
    assert {(r["old_date"], r["new_date"]) for r in out} == {(D2, D4)}


def test_movers_all_eras_and_price_line(spark):
    h, c = _history(spark), _catalog(spark)
    every = mv.movers(h, c, mv.MoverParams(types=ALL_TYPES, eras=ALL_ERAS)).collect()
    assert {r["product_id"] for r in every} == {1, 2, 3, 99}
    uncatalogued = [r for r in every if r["product_id"] == 99][0]
    assert (uncatalogued["product_type"], uncatalogued["era"]) == ("Single", "Other/Promo")
    capped = mv.movers(h, c, mv.MoverParams(max_previous=10.0)).collect()
    assert {(r["product_id"], r["finish"]) for r in capped} == {(1, "Holofoil"), (1, "Normal")}


def test_comparison_dates(spark):
    rows = {r["timeframe"]: r["old_date"] for r in mv.comparison_dates(_history(spark)).collect()}
    assert rows == {"1 Day": D3, "7 Days": D3, "30 Days": D2, "90 Days": D1, "1 Year": D1, "All Time": D1}


def test_movers_need_two_dates(spark):
    one_day = _history(spark).filter(F.col("date") == D4)
    assert mv.movers(one_day, _catalog(spark)).count() == 0
    assert mv.comparison_dates(one_day).count() == 0


def test_product_type_and_era(spark):
    df = spark.createDataFrame(
        [("Alpha Booster Box", "001", "Rare", "SV01: Base Set"), ("Alpha Booster Box", "", "", "Plasma Storm"),
         ("Giratina", "", "Rare", "Next Destinies"), ("Alpha", " ", "Rare", "Base Set"), (None, None, None, None),
         ("Alpha", "\t", "Rare", "  sv leading space"), ("Alpha", "7", "Rare", "League Promos")],
        "name string, number string, rarity string, set_name string")
    got = [(r[0], r[1]) for r in df.select(product_type("name", "number", "rarity"), era("set_name")).collect()]
    assert got == [("Single", "Scarlet & Violet"), ("Sealed", "Sun & Moon"), ("Sealed", "EX Era"),
                   ("Other", "Vintage/WOTC"), ("Single", "Other/Promo"), ("Other", "Other/Promo"),
                   ("Single", "Other/Promo")]


def test_feed_order(spark):
    landed = dt.datetime(2024, 2, 9, 1, 0)
    live = spark.createDataFrame(
        [(1, 0, 1, "Holofoil", None, None, None, 5.0, None, landed), (1, 1, 1, "Normal", None, None, None, 2.0, None, landed),
         (1, 2, 1, "Holofoil", None, None, None, 6.0, None, landed), (1, 3, None, "Normal", None, None, None, 1.0, None, landed)],
        LIVE_PRICES)
    first = live_first_prices(live).collect()
    assert [(r["product_id"], r["finish"], r["market_price"], r["listings"]) for r in first] == [(1, "Holofoil", 5.0, 3)]
    archive = spark.createDataFrame(
        [(D1, "1", i, r["product_id"], r["sub_type_name"], None, None, None, r["market_price"], None, landed)
         for i, r in enumerate(live.filter("product_id is not null").orderBy("pos").collect())], PRICE_ARCHIVE)
    stored = {(r["finish"], r["market_price"]) for r in dedup_history(normalize_archive(archive)).collect()}
    assert stored == {("Holofoil", 6.0), ("Normal", 2.0)}
    assert load_counts(archive).collect()[0]["rows"] == 3


def test_inventory_quantity_is_replaced(spark):
    inv = spark.createDataFrame([], INVENTORY_RAW)
    t = dt.datetime(2025, 1, 1)
    picks = spark.createDataFrame(
        [(1, t, "inventory", "K", "n", "s", "1", "r", "Normal", 4.0, 3.0, 1, 7, 2, None),
         (2, t + dt.timedelta(hours=1), "inventory", "K", "n", "s", "1", "r", "Normal", 4.0, 3.0, 1, 7, 3, None),
         (3, t + dt.timedelta(hours=2), "inventory", "K", "n", "s", "1", "r", "Normal", 4.0, 3.0, 1, 7, -1, None)],
        LIST_PICKS)
    out = upsert_inventory(inv, picks).collect()
    assert [(r["qty"], r["sticker_price"]) for r in out] == [(3.0, 4.0)]


def test_snapshot_merge_keeps_other_same_day_rows(spark):
    day = dt.date(2025, 4, 1)
    def row(key, price):
        return (day, key, "n", "s", "1", "r", "Normal", price, None, 1, 1)
    log = spark.createDataFrame([row("A", 1.0), row("B", 2.0), row("B", 2.0)], SNAPSHOT_LOG)
    batch = spark.createDataFrame([row("A", 5.0)], SNAPSHOT_LOG)
    merged = merge_snapshots(log, batch)
    assert sorted((r["product_key"], r["market_price"]) for r in merged.collect()) == [("A", 5.0), ("B", 2.0)]
    again = merge_snapshots(merged, batch)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_pending_dates_never_run_backwards(spark):
    history = spark.createDataFrame([(D4, 1, 1, "Normal", 1.0, None, None)], HISTORY)
    assert pending_dates(history, D4, D1).count() == 0
    assert pending_dates(history, D3, D1).count() == 0
    assert [r["date"] for r in pending_dates(history, D4 + dt.timedelta(days=2), D1).orderBy("date").collect()] == [
        D4 + dt.timedelta(days=1), D4 + dt.timedelta(days=2)]
    empty = spark.createDataFrame([], HISTORY)
    assert pending_dates(empty, D1 + dt.timedelta(days=1), D1).count() == 2


def test_published_tables_hold_rejects_and_survive_reruns(spark, scratch_dir):
    root = data_dir("sf0.001")

    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    for job in (portfolio.upsert_inventory, catalog.catalog_import, snapshots.snapshot_tracked):
        once = rows(job(spark, root, target=f"{scratch_dir}/published"))
        assert rows(job(spark, root, target=f"{scratch_dir}/published")) == once
    rejected = read_current(spark, f"{scratch_dir}/published/rejected_picks")
    assert "reason" in rejected.columns
