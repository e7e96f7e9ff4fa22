"""Helpers that the corpus operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holofoil.session import fresh_work_dir, materialize

__all__ = ["connected_components", "crc_bucket", "materialize", "releasing", "small_batches", "stored"]


def stored(rows: DataFrame, label: str) -> DataFrame:
    """A Parquet copy in a new work folder: smaller than a checkpoint of whole texts, and read column by column."""
    path = fresh_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def crc_bucket(column: str, buckets: int):
    """crc32 of the column's value as text, modulo ``buckets``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % buckets


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Slice record batches so that ``column`` holds about ``limit`` bytes in each.

    A batch holds a fixed number of rows, so very long texts could make it
    large.  A single value above the limit is passed on alone.
    """
    for batch in batches:
        if batch.nbytes <= limit:
            yield batch
            continue
        start, size = 0, 0
        for i, n in enumerate(pc.binary_length(batch.column(column)).fill_null(0).to_pylist()):
            if size and size + n > limit:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        yield batch.slice(start)


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run`` for ``mapInArrow``, followed by a return of its free memory to the system.

    Spark keeps idle Python workers, and these would hold on to what a task's models and
    texts once took while later stages need it.
    """
    def run_and_release(batches):
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        system = ctypes.CDLL(None)
        if hasattr(system, "malloc_trim"):  # GNU systems only; others have no such call.
            system.malloc_trim(0)

    return run_and_release


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest ``value`` reachable from every node, as ``component``.

    ``nodes`` holds distinct 64-bit ids in column ``node`` and a long
    ``value`` for each; ``links`` holds pairs ``a``, ``b`` of node ids in any
    direction.  Returns ``node`` and ``component``; a node without links keeps
    its own value.

    Each round hooks every linked node onto the smallest of its neighbours
    and itself, then rewrites the links between the hooked groups.  Ids are
    hashed one to one first, so long chains shrink by a constant share per
    round instead of one step.  Every round's hooks are checkpointed, which
    cuts the lineage and lets adaptive execution split a hot node's rows.
    """
    edges = materialize(
        links.filter("a <> b").select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    )
    hooks = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = materialize(both.groupBy("a").agg(F.min("b").alias("low"))
                           .select(F.col("a").alias("from"), F.least("a", "low").alias("to")))
        hooks.append(hook)
        edges = materialize(
            edges.join(hook.toDF("a", "a2"), "a").join(hook.toDF("b", "b2"), "b")
            .filter("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct()
        )
    if not hooks:
        return nodes.select("node", F.col("value").alias("component"))
    labels = nodes.select("node", "value", F.xxhash64("node").alias("label"))
    for hook in hooks:
        labels = (labels.join(hook, labels["label"] == hook["from"], "left")
                  .select("node", "value", F.coalesce("to", "label").alias("label")))
    labels = materialize(labels)
    lowest = materialize(labels.groupBy("label").agg(F.min("value").alias("component"), F.count("*").alias("size"))
                         .filter("size > 1").drop("size"))
    return labels.join(lowest, "label", "left").select("node", F.coalesce("component", "value").alias("component"))
