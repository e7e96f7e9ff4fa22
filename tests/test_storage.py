"""Stored tables: later runs build on earlier ones, and a stop at any step loses nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sql_comparison import data_dir
from holofoil.operators.history import build_history
from holofoil.operators.prices import finish_prices, live_first_prices
from holofoil.plans import ingest, snapshots
from holofoil.plans.portfolio import upsert_inventory, upsert_watchlist
from holofoil.sources import warehouse
from holofoil.sources.tables import read_table
from holofoil.sources.versions import publish, read_current, versions


def test_a_stopped_write_leaves_the_table(spark, scratch_dir):
    path, schema = f"{scratch_dir}/table", "id long"
    assert read_current(spark, path, schema) is None
    publish(spark.range(3), path)
    publish(read_current(spark, path, schema).filter("id > 0"), path)
    with pytest.raises(Exception, match="stopped"):
        publish(spark.range(9).withColumn("id", F.raise_error(F.lit("stopped")).cast("long")), path)
    assert sorted(r["id"] for r in read_current(spark, path, schema).collect()) == [1, 2] and len(versions(spark, path)) == 2


def test_lists_keep_earlier_batches(spark, scratch_dir):
    root = data_dir("sf0.001")
    for table in ("watchlist", "inventory"):
        read_table(spark, root, table).write.parquet(f"{scratch_dir}/{table}.parquet")
    picks = read_table(spark, root, "list_picks").filter("qty IS NULL OR qty > 0").limit(1)
    for number in range(2):
        for name in ("watchlist", "inventory"):
            batch = picks.withColumns({"product_key": F.lit(f"new {number}"), "list_name": F.lit(name), "sticker_price": F.lit(2.5)})
            batch.write.mode("overwrite").parquet(f"{scratch_dir}/list_picks.parquet")
            spark.catalog.refreshByPath(f"{scratch_dir}/list_picks.parquet")
            stored = (upsert_watchlist if name == "watchlist" else upsert_inventory)(spark, scratch_dir, f"{scratch_dir}/lists")
            added = {r["product_key"] for r in stored.filter("product_key LIKE 'new %'").collect()}
            assert added == {f"new {n}" for n in range(number + 1)}
            assert stored.count() == read_table(spark, root, name).count() + number + 1


def test_logs_keep_earlier_days(spark, scratch_dir):
    root, target = data_dir("sf0.001"), f"{scratch_dir}/log"
    before = read_table(spark, root, "snapshot_log").select("date", "product_key").distinct().count()
    days = [dt.date(2025, 4, 2), dt.date(2025, 4, 3)]
    for day in [*days, days[1]]:
        log = snapshots.snapshot_tracked(spark, root, day, target)
    counts = {r["date"]: r["count"] for r in log.groupBy("date").count().collect()}
    assert counts[days[0]] == counts[days[1]] > 0 and sum(counts.values()) == before + 2 * counts[days[0]]


def test_prices_of_the_saved_finish(spark, scratch_dir):
    live = spark.createDataFrame([(1, 7, 0, None, 1.0), (1, 7, 2, "Foil", 3.0), (1, 7, 1, "Foil", 2.0), (1, 8, 3, "Normal", 4.0), (1, None, 4, "Foil", 5.0)],
                                 "group_id long, product_id long, pos int, sub_type_name string, market_price double")
    live = live.withColumns({"low_price": F.lit(0.5), "direct_low_price": F.lit(None).cast("double")})
    items = spark.createDataFrame([("a", 1, 7, "Foil"), ("b", 1, 7, ""), ("c", 1, 8, "Foil"), ("d", None, 7, "Foil")],
                                  "product_key string, group_id long, product_id long, finish string")
    items = items.withColumns({c: F.lit("x") for c in ("name", "set_name", "number", "rarity")})
    logged = {}
    for match in (False, True):
        prices = finish_prices(live) if match else live_first_prices(live)
        logged[match] = {r["product_key"]: r["market_price"] for r in snapshots.tracked_batch(items, prices, dt.date(2025, 4, 2), match).collect()}
    assert logged == {False: {"a": 1.0, "b": 1.0, "c": 4.0}, True: {"a": 2.0, "b": 1.0}}
    # Every item on sale in its finish is on sale at all, so the stricter log holds some of the same items.
    root, day = data_dir("sf0.001"), dt.date(2025, 4, 2)
    loose, strict = (snapshots.snapshot_tracked(spark, root, day, f"{scratch_dir}/{match}", match).filter(F.col("date") == F.lit(day))
                     for match in (False, True))
    keys = ["product_key", "finish"]
    assert strict.count() > 0 and strict.select(*keys).subtract(loose.select(*keys)).isEmpty()


@pytest.mark.parametrize("stopped_write", ["second history step", "catalog"])
def test_a_stopped_import_is_finished_by_the_next(spark, scratch_dir, monkeypatch, stopped_write):
    root, last = data_dir("sf0.001"), dt.date(2024, 2, 20)
    archive, feed, groups = (read_table(spark, root, t) for t in ("price_archive", "product_feed", "card_groups"))
    write_history, write_table, calls = warehouse.write_history, warehouse.write_table, []

    def history_stops(rows, path):
        calls.append(path)
        if len(calls) == 2 and stopped_write != "catalog":
            # Half of the step is stored, as after a lost driver.
            write_history(rows.filter("product_id % 2 = 0"), path)
            raise RuntimeError("stopped")
        write_history(rows, path)

    def table_stops(rows, path):
        if path.endswith("/products"):
            raise RuntimeError("stopped")
        return write_table(rows, path)

    monkeypatch.setattr(warehouse, "write_history", history_stops)
    monkeypatch.setattr(warehouse, "write_table", table_stops)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.run_import(spark, archive, feed, groups, scratch_dir, last, days_per_step=5)
    monkeypatch.undo()
    done = ingest.run_import(spark, archive, feed, groups, scratch_dir, last, days_per_step=5)
    assert ingest.run_import(spark, archive, feed, groups, scratch_dir, last).loaded_dates == []
    columns = ["date", "product_id", "finish", "market_price"]
    want = build_history(archive, dt.date(2024, 2, 8), last).select(*columns)
    assert sorted(map(tuple, warehouse.scan_history(spark, done.history_path).select(*columns).collect())) == sorted(map(tuple, want.collect()))
    whole = ingest.run_import(spark, archive, feed, groups, f"{scratch_dir}/whole", last)
    products = [sorted(map(tuple, warehouse.scan_products(spark, p).collect())) for p in (done.products_path, whole.products_path)]
    assert products[0] == products[1] != []
