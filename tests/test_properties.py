"""Properties: numbering, idempotent loads, restarts, round trips, and plan shape."""

import datetime as dt
import os
import random
import re
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sql_comparison import data_dir
from holofoil.functions.numbers import is_decimal_text
from holofoil.operators import movers as mv
from holofoil.operators.history import build_history, is_numeric_folder, normalize_archive
from holofoil.operators.ingest import Schedule, archive_rows_of, replay_schedule
from holofoil.operators.lists import upsert_watchlist
from holofoil.operators.ranking import row_number_by
from holofoil.plans import catalog as catalog_job
from holofoil.plans import movers as movers_job
from holofoil.plans import streams as streams_job
from holofoil.plans.ingest import run_import
from holofoil.schemas import INVENTORY_RAW, PRICE_ARCHIVE, PRODUCTS
from holofoil.sources.csvfiles import scan_csv, write_csv
from holofoil.sources.tables import read_table
from holofoil.streaming import ingest as stream_module
from holofoil.streaming.ingest import ingest_stream, stream_load_counts


def test_row_number_matches_a_single_window(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, 1.0, 2.0, 3.5, -1.0]), rng.choice("abc")) for i in range(500)]
    small = spark.createDataFrame(rows, "id long, v double, k string").repartition(5)
    # Large enough that every range partitioning samples its own limits.
    large = spark.range(200_000).select("id", (F.xxhash64("id") % 5000).cast("double").alias("v"), F.lit("a").alias("k"))
    order = [F.col("v").desc_nulls_last(), F.col("k").asc(), F.col("id").asc()]
    for df in (small, large.repartition(16)):
        ranked = row_number_by(df, order).select("id", "rank")
        window = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rank"))
        assert ranked.count() == df.count()
        assert ranked.exceptAll(window).isEmpty()


def test_watchlist_upsert_is_idempotent(spark):
    root = data_dir("odd")
    watch, picks = read_table(spark, root, "watchlist"), read_table(spark, root, "list_picks")
    once = upsert_watchlist(watch, picks)
    twice = upsert_watchlist(once, picks)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def _archive_rows():
    """A made-up archive: two groups, late and re-landed documents, an odd folder."""
    t = dt.datetime
    rows = []
    def doc(day, group, landed, prices):
        for pos, (pid, finish, price) in enumerate(prices):
            rows.append((day, group, pos, pid, finish, None, None, None, price, None, landed))
    d = [dt.date(2024, 2, 8) + dt.timedelta(days=i) for i in range(6)]
    doc(d[0], "10", t(2024, 2, 9, 1), [(1, "Normal", 1.0), (2, None, 2.0)])
    doc(d[1], "10", t(2024, 2, 10, 5, 59), [(1, "Normal", 1.5), (1, "Normal", 1.6)])
    doc(d[1], "10", t(2024, 2, 11, 9), [(1, "Normal", 1.7), (3, "Holofoil", 9.0)])
    doc(d[2], "10", t(2024, 2, 25, 1), [(1, "Normal", 2.0)])
    doc(d[3], "10", t(2024, 2, 12, 7), [(1, "Normal", 2.5), (None, "Normal", 3.0)])
    doc(d[3], "10 (1)", t(2024, 2, 12, 7), [(1, "Normal", 99.0)])
    doc(d[5], "11", t(2024, 2, 14, 2), [(4, "", 4.0)])
    return rows


def _simulate(rows, first, runs, run_time):
    """Brute-force replay of a daily schedule, one run at a time."""
    valid = [r for r in rows if r[3] is not None and r[1].isdigit()]
    loaded, mark = {}, None
    for run_day in runs:
        cutoff = dt.datetime.combine(run_day, run_time)
        day = first if mark is None else mark + dt.timedelta(days=1)
        while day <= run_day:
            seen = [r for r in valid if r[0] == day and r[10] <= cutoff]
            if seen:
                loaded[day] = len({(r[3], r[4] or "") for r in seen})
                mark = day
            day += dt.timedelta(days=1)
    return loaded


def test_replay_matches_brute_force(spark):
    rows = _archive_rows()
    archive = spark.createDataFrame(rows, PRICE_ARCHIVE)
    first = dt.date(2024, 2, 8)
    runs = [dt.date(2024, 2, 9) + dt.timedelta(days=i) for i in range(20)]
    sched = Schedule(first_date=first, first_run=runs[0], last_run=runs[-1], run_time=dt.time(6, 0))
    got = {r["date"]: r["rows"] for r in replay_schedule(archive, sched).collect()}
    assert got == _simulate(rows, first, runs, dt.time(6, 0))


def test_import_rerun_and_incremental(spark, scratch_dir):
    archive = spark.createDataFrame(_archive_rows(), PRICE_ARCHIVE)
    root = data_dir("sf0.001")
    feed, groups = read_table(spark, root, "product_feed"), read_table(spark, root, "card_groups")
    first = dt.date(2024, 2, 8)
    whole = f"{scratch_dir}/whole"
    run_import(spark, archive, feed, groups, whole, dt.date(2024, 2, 20), first)
    again = run_import(spark, archive, feed, groups, whole, dt.date(2024, 2, 20), first)
    assert again.loaded_dates == []
    stepwise = f"{scratch_dir}/stepwise"
    for day in range(9, 21):
        run_import(spark, archive, feed, groups, stepwise, dt.date(2024, 2, day), first)
    cols = ["date", "product_id", "finish", "market_price"]
    a = sorted(map(tuple, spark.read.parquet(f"{whole}/history").select(*cols).collect()))
    b = sorted(map(tuple, spark.read.parquet(f"{stepwise}/history").select(*cols).collect()))
    expected = sorted(map(tuple, build_history(archive).select(*cols).collect()))
    assert a == expected
    assert b == expected


def test_stream_restart_loads_each_row_once(spark, scratch_dir):
    rows = _archive_rows()
    landing = f"{scratch_dir}/landing"
    early = [r for r in rows if r[10] < dt.datetime(2024, 2, 12)]
    later = [r for r in rows if r[10] >= dt.datetime(2024, 2, 12)]
    spark.createDataFrame(early, PRICE_ARCHIVE).coalesce(1).write.parquet(f"{landing}/part1")
    for f in os.listdir(f"{landing}/part1"):
        if f.endswith(".parquet"):
            shutil.copy(f"{landing}/part1/{f}", f"{landing}/a.parquet")
    wh, ck = f"{scratch_dir}/wh", f"{scratch_dir}/ck"
    ingest_stream(spark, landing, wh, ck, "*.parquet")
    counts, cck = f"{scratch_dir}/counts", f"{scratch_dir}/cck"
    stream_load_counts(spark, landing, counts, cck, "*.parquet")
    spark.createDataFrame(later, PRICE_ARCHIVE).coalesce(1).write.parquet(f"{landing}/part2")
    for f in os.listdir(f"{landing}/part2"):
        if f.endswith(".parquet"):
            shutil.copy(f"{landing}/part2/{f}", f"{landing}/b.parquet")
    ingest_stream(spark, landing, wh, ck, "*.parquet")
    ingest_stream(spark, landing, wh, ck, "*.parquet")
    stream_load_counts(spark, landing, counts, cck, "*.parquet")
    stream_load_counts(spark, landing, counts, cck, "*.parquet")
    got_counts = {(r["archive_date"], r["group_dir"]): r["rows"] for r in spark.read.parquet(counts).collect()}
    want = {}
    for r in rows:
        want[(r[0], r[1])] = want.get((r[0], r[1]), 0) + 1
    assert got_counts == want
    stored = {(r["date"], r["product_id"], r["finish"]): r["market_price"]
              for r in spark.read.parquet(f"{wh}/history").collect()}
    # The second run starts with the mark at the latest date loaded by the first.
    mark = max(r[0] for r in early if r[3] is not None and r[1].isdigit())
    archive = spark.createDataFrame([r for r in rows if r in early or r[0] > mark], PRICE_ARCHIVE)
    expected = {(r["date"], r["product_id"], r["finish"]): r["market_price"] for r in build_history(archive).collect()}
    assert stored == expected


def test_csv_round_trip(spark, scratch_dir):
    # Made-up list rows covering CSV edge cases.
    rows = [
        ("a | b", "Name, with comma", 'say "hi"', "045", "", "Normal", " 2 ", "$5.00", None, None, 1, 1),
        ("k2", "Éclair", None, "", None, "", "", "NaN", "1,5", 0.5, None, 2),
        ("k3", "two\nlines", "s", " 7 ", "r", "Holofoil", "abc", "", "", 1.0, 3, 3),
    ]
    df = spark.createDataFrame(rows, INVENTORY_RAW)
    write_csv(df, f"{scratch_dir}/inv")
    back = scan_csv(spark, f"{scratch_dir}/inv", INVENTORY_RAW)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    assert scan_csv(spark, f"{scratch_dir}/absent", INVENTORY_RAW).count() == 0


def test_movers_plan_pushes_dates_and_stays_native(spark):
    root = data_dir("sf0.001")
    archive = build_history(read_table(spark, root, "price_archive"), dt.date(2024, 2, 8), dt.date(2025, 4, 1))
    catalog = spark.createDataFrame([], PRODUCTS)
    plan = mv.filtered_movers(archive, catalog)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The comparison dates reach the archive scan as literals.
    assert re.search(r"PushedFilters: [^\n]*EqualTo\(archive_date,20", plan)


def test_import_reads_pending_days_only(spark):
    archive = read_table(spark, data_dir("sf0.001"), "price_archive")
    plan = archive_rows_of(archive, [dt.date(2025, 3, 30)])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: [^\n]*2025-03-30", plan)


def test_movers_from_warehouse_read_two_partitions(spark):
    root = data_dir("sf0.001")
    assert movers_job.movers_from_warehouse(spark, root).collect() == movers_job.movers(spark, root).collect()


def test_movers_follow_the_day_asked_for(spark, scratch_dir):
    root = data_dir("sf0.001")
    for table in ("product_feed", "card_groups"):
        read_table(spark, root, table).write.parquet(f"{scratch_dir}/{table}.parquet")
    archive = read_table(spark, root, "price_archive")
    late = archive.filter("archive_date = DATE'2025-03-31'").withColumn("archive_date", F.lit(dt.date(2025, 4, 9)))
    archive.unionByName(late).write.parquet(f"{scratch_dir}/price_archive.parquet")
    newest = movers_job.comparison_dates(spark, scratch_dir, as_of=dt.date(2025, 4, 10)).agg(F.max("new_date")).first()[0]
    assert newest == dt.date(2025, 4, 9)


def _landed(spark, folder, rows, name):
    """Write rows as one landed file."""
    spark.createDataFrame(rows, PRICE_ARCHIVE).coalesce(1).write.parquet(f"{folder}/{name}.parts")
    part = next(f for f in os.listdir(f"{folder}/{name}.parts") if f.endswith(".parquet"))
    os.makedirs(f"{folder}/landing", exist_ok=True)
    shutil.copy(f"{folder}/{name}.parts/{part}", f"{folder}/landing/{name}.parquet")


def test_stopped_stream_goes_on_with_its_mark(spark, scratch_dir, monkeypatch):
    rows = sorted(_archive_rows(), key=lambda r: r[0], reverse=True)
    half = len(rows) // 2
    _landed(spark, scratch_dir, rows[:half], "a")
    _landed(spark, scratch_dir, rows[half:], "b")
    landing, wh, ck = (f"{scratch_dir}/{d}" for d in ("landing", "wh", "ck"))
    calls = []

    def fails_second(batch):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped between two batches")
        return normalize_archive(batch)

    monkeypatch.setattr(stream_module, "normalize_archive", fails_second)
    with pytest.raises(Exception, match="stopped between"):
        ingest_stream(spark, landing, wh, ck, max_files_per_trigger=1)
    monkeypatch.undo()
    ingest_stream(spark, landing, wh, ck, max_files_per_trigger=1)
    table = spark.createDataFrame(rows, PRICE_ARCHIVE)
    want = build_history(table, dt.date(2024, 1, 1), dt.date(2026, 1, 1)).select("date", "product_id", "finish")
    got = spark.read.parquet(f"{wh}/history").select("date", "product_id", "finish")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    # A second stream with a checkpoint of its own finds nothing newer and changes nothing.
    ingest_stream(spark, landing, wh, f"{scratch_dir}/ck2")
    assert spark.read.parquet(f"{wh}/history").count() == want.count()


def test_streams_read_tables_that_are_folders(spark, scratch_dir):
    read_table(spark, data_dir("sf0.001"), "price_archive").repartition(3).write.parquet(f"{scratch_dir}/price_archive.parquet")
    streamed = streams_job.ingest_stream(spark, scratch_dir).count()
    assert streamed == streams_job.ingest_stream(spark, data_dir("sf0.001")).count() > 0


def test_group_coverage_lists_groups_without_products(spark, scratch_dir):
    root = data_dir("sf0.001")
    for table in ("product_feed", "card_groups", "price_archive"):
        read_table(spark, root, table).write.parquet(f"{scratch_dir}/{table}.parquet")
    live = read_table(spark, root, "live_prices")
    lone = live.limit(1).withColumns({"group_id": F.lit(-5).cast("long"), "product_id": F.lit(None).cast("long")})
    live.unionByName(lone).write.parquet(f"{scratch_dir}/live_prices.parquet")
    found = catalog_job.group_coverage(spark, scratch_dir).filter("group_id = -5").collect()
    assert [tuple(r) for r in found] == [(-5, False, 0, 0, 0, 0)]


def test_csv_rewrite_replaces_the_whole_folder(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "set_id long, name string")
    write_csv(rows, f"{scratch_dir}/out", ["set_id"])
    write_csv(rows.filter("set_id = 1"), f"{scratch_dir}/out", ["set_id"])
    assert [d for d in os.listdir(f"{scratch_dir}/out") if d.startswith("set_id=")] == ["set_id=1"]


def test_trailing_line_break_is_no_number(spark):
    row = spark.createDataFrame([("5\n",)], "v string").select(is_decimal_text("v"), is_numeric_folder("v")).first()
    assert tuple(row) == (False, False)


def test_price_list_exports(spark, scratch_dir):
    root = data_dir("sf0.01")
    one = catalog_job.export_group_prices(spark, root)
    assert catalog_job.write_price_list(one, f"{scratch_dir}/one") == one.count()
    assert len([f for f in os.listdir(f"{scratch_dir}/one") if f.endswith(".csv")]) == 1
    every = catalog_job.export_all_group_prices(spark, root)
    assert catalog_job.write_price_lists(every, f"{scratch_dir}/all") == every.count()
    folders = [d for d in os.listdir(f"{scratch_dir}/all") if d.startswith("group_id=")]
    assert len(folders) == every.select("group_id").distinct().count()
    for d in folders:
        assert len([f for f in os.listdir(f"{scratch_dir}/all/{d}") if f.endswith(".csv")]) == 1
