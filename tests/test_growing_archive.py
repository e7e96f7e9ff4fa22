"""Jobs over the price archive whose memory and shuffles must not outgrow its size."""

import datetime as dt

from holofoil.operators.history import normalize_archive
from holofoil.operators.ingest import load_counts, merge_history
from holofoil.plans.common import history_groups
from holofoil.schemas import PRICE_ARCHIVE
from holofoil.sources.warehouse import STORED_HISTORY

DAYS = [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]


def archive(spark, rows):
    """Archive rows of (day, group, product, finish, hour of landing)."""
    table = [{"archive_date": DAYS[d], "group_dir": g, "pos": i, "product_id": p, "sub_type_name": f, "market_price": float(i),
              "landed_at": dt.datetime(2024, 3, 3, hour)} for i, (d, g, p, f, hour) in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c.name) for c in PRICE_ARCHIVE.fields) for r in table], PRICE_ARCHIVE)


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_groups_of_the_history_are_found_without_sorting_the_archive(spark, scratch_dir, capsys):
    # Groups 1 and 2 both list product 7. Group 2 lands last on the first day, group 1 on the second.
    rows = [(0, "1", 7, "N", 1), (0, "2", 7, "N", 2), (1, "2", 7, "N", 1), (1, "1", 7, "N", 2),
            (0, "3", 8, "N", 1), (0, "3", 8, "N", 1), (1, "3", 8, None, 1), (1, "2", 9, "N", 1), (1, "x", 9, "N", 1), (0, "4", None, "N", 1)]
    archive(spark, rows).write.parquet(f"{scratch_dir}/price_archive.parquet")
    found = history_groups(spark, scratch_dir)
    assert sorted(map(tuple, found.collect())) == [(1, DAYS[1]), (2, DAYS[0]), (2, DAYS[1]), (3, DAYS[0]), (3, DAYS[1])]
    # Too many products to broadcast.
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        assert "SortMergeJoin" not in plan(history_groups(spark, scratch_dir), capsys)
    finally:
        spark.conf.set(threshold, before)


def test_load_counts_use_more_partitions_for_a_larger_archive(spark, capsys):
    rows = archive(spark, [(0, "1", 7, "N", 1), (0, "1", 7, "N", 2), (0, "1", 7, None, 1), (1, "2", 7, "N", 1)])
    counts = [load_counts(rows.repartition(n)) for n in (2, 20)]
    assert all(sorted(map(tuple, c.collect())) == [(DAYS[0], 3, 2), (DAYS[1], 1, 1)] for c in counts)
    assert "finish#" in plan(counts[1], capsys) and ", 320)" in plan(counts[1], capsys) and ", 32)" in plan(counts[0], capsys)


def test_merged_history_moves_once(spark, capsys):
    rows = normalize_archive(archive(spark, [(0, "1", 7, "N", 1), (0, "2", 7, "N", 2), (1, "2", 8, "N", 1)]))
    merged = merge_history(spark.createDataFrame([], STORED_HISTORY), rows)
    assert sorted((r["date"], r["product_id"], r["group_id"]) for r in merged.collect()) == [(DAYS[0], 7, 2), (DAYS[1], 8, 2)]
    moves = plan(merged, capsys).split("== Initial Plan ==")[0]
    assert "rangepartitioning(date" in moves and "finish" not in "".join(x for x in moves.splitlines() if "Exchange hashpartitioning" in x)
