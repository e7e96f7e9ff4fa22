"""Numbering rows in a total order without funnelling them through one task.

A window with no partition clause sorts every row in a single task.
``row_number_by`` instead range-partitions the rows on the ordering, sorts
each range in its own task, counts the rows of every range, and adds the
running count of the ranges before it.  Only the per-range counts (one row
per partition) are gathered in one place.  The sorted ranges are checkpointed,
so every pass sees the same rows even if an executor is lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holofoil.session import materialize

# monotonically_increasing_id puts the partition index above bit 33.
_ROW_BITS = 33


def _order_col(c) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def row_number_by(df: DataFrame, order: Sequence, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... in the given order over the whole DataFrame.

    ``order`` holds column names (ascending) or sort expressions such as
    ``F.col("x").desc()``; it should end with a unique key so that the
    numbering is deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_exprs = [_order_col(c) for c in order]
    # Range limits come from a sample, so a second pass could deal the rows
    # differently.  The dealt and sorted rows are therefore checkpointed with
    # their tags, and both the counts and the numbers come from that one copy.
    tagged = materialize(
        df.repartitionByRange(n, *sort_exprs).sortWithinPartitions(*sort_exprs).select(
            "*",
            F.spark_partition_id().alias("__part"),
            F.monotonically_increasing_id().alias("__mono"),
        )
    )
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__part",
        F.coalesce(
            F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    local = F.col("__mono") - F.shiftleft(F.col("__part").cast("long"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.col("__offset") + local + 1).cast("int"))
        .drop("__part", "__mono", "__offset")
    )


def row_number_within(df: DataFrame, groups: Sequence[str], order: Sequence, name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... within each group, for a few large groups.

    Rows are numbered once over (groups, order); each group's first number,
    found by aggregation, is then subtracted.  Suited to groupings with few
    values (a direction, a list name) where a window would put each whole
    group in one task.
    """
    numbered = row_number_by(df, [*groups, *order], "__global")
    starts = numbered.groupBy(*groups).agg(F.min("__global").alias("__start"))
    return (
        numbered.join(starts, list(groups), "left")
        .withColumn(name, (F.col("__global") - F.col("__start") + 1).cast("int"))
        .drop("__global", "__start")
    )


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k.

    A ``row_number() <= k`` filter is planned as a group limit that already
    runs before the shuffle, so each task forwards at most ``k`` rows per
    group and a huge group costs no more than a small one.
    """
    w = Window.partitionBy(*groups).orderBy(*[_order_col(c) for c in order])
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
