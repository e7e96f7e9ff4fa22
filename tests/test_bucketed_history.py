"""A history in buckets: dates are replaced one by one, and comparing two of them moves no rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sql_comparison import data_dir
from holofoil.operators.movers import ComparisonDates, pair_prices
from holofoil.plans import ingest
from holofoil.plans.movers import stored_movers
from holofoil.sources import warehouse
from holofoil.sources.tables import read_table

DAYS = [dt.date(2025, 1, day) for day in (1, 2, 3)]
COLUMNS = ["date", "product_id", "finish", "market_price"]


def prices(spark, days, price):
    rows = spark.range(200).select(F.explode(F.array(*map(F.lit, days))).alias("date"), F.col("id").alias("product_id"),
                                   F.when(F.col("id") % 2 == 0, "Foil").otherwise("").alias("finish"))
    return rows.withColumns({"group_id": F.lit(1).cast("long"), "market_price": F.lit(price), "low_price": F.lit(None).cast("double"),
                             "direct_low_price": F.lit(None).cast("double")})


@pytest.fixture
def plain_joins(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("mode", ["dynamic", "static"])
def test_a_write_replaces_its_own_dates(spark, scratch_dir, mode):
    path, before = f"{scratch_dir}/history", spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    warehouse.bucket_history(spark, path, 3)
    assert warehouse.stored_dates(spark, path) == [] and warehouse.scan_history(spark, path).count() == 0
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        warehouse.write_history(prices(spark, DAYS[:2], 1.0), path)
        warehouse.write_history(prices(spark, DAYS[1:], 2.0), path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    found = warehouse.scan_history(spark, path).groupBy("date", "market_price").count().orderBy("date").collect()
    assert [tuple(r) for r in found] == [(DAYS[0], 1.0, 200), (DAYS[1], 2.0, 200), (DAYS[2], 2.0, 200)]
    assert warehouse.stored_dates(spark, path) == DAYS
    with pytest.raises(ValueError, match="another layout"):
        warehouse.bucket_history(spark, path, 4)


def test_another_session_finds_the_buckets(spark, scratch_dir, plain_joins):
    path = f"{scratch_dir}/collector's history"
    warehouse.bucket_history(spark, path, 3)
    warehouse.write_history(prices(spark, DAYS, 1.0), path)
    spark.sql(f"DROP TABLE {warehouse._bucketed_table(spark, path)}")
    assert warehouse.scan_history(spark, path).count() == 600


def test_comparing_two_dates_moves_no_rows(spark, scratch_dir, plain_joins):
    path = f"{scratch_dir}/history"
    warehouse.bucket_history(spark, path, 3)
    warehouse.write_history(prices(spark, DAYS[:1], 1.0).unionByName(prices(spark, DAYS[1:], 2.0)), path)
    dates = ComparisonDates(warehouse.dates_table(spark, warehouse.stored_dates(spark, path)))
    pairs = pair_prices(warehouse.scan_history(spark, path), dates.old_date(30), dates.latest)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("SelectedBucketsCount: 3 out of 3") == 2
    assert pairs.filter("dollar_change = 1.0").count() == 200


def test_imports_keep_the_layout(spark, scratch_dir):
    root, last = data_dir("sf0.001"), dt.date(2024, 3, 20)
    archive, feed, groups = (read_table(spark, root, t) for t in ("price_archive", "product_feed", "card_groups"))
    warehouse.bucket_history(spark, f"{scratch_dir}/buckets/history", 2)
    results = []
    for folder in ("buckets", "plain"):
        for day in (last - dt.timedelta(days=2), last):
            done = ingest.run_import(spark, archive, feed, groups, f"{scratch_dir}/{folder}", day)
        assert done.loaded_dates and done.loaded_dates[0] > last - dt.timedelta(days=2)
        history = warehouse.scan_history(spark, done.history_path).select(*COLUMNS)
        results.append((sorted(map(str, history.collect())), stored_movers(spark, f"{scratch_dir}/{folder}").collect()))
    assert results[0] == results[1] and results[0][0]
