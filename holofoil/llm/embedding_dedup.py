"""Near-duplicate vectors through a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), in order.
Vectors with almost the same direction share most of them, so an inverted list
per pair of pivots brings together exactly the vectors that share at least two.
Pairs that share enough are verified by their cosine in double precision.

A large group of near copies would make a pair of every two of them.  So the
vectors of crowded lists are gathered first: those within half the threshold
angle of one center form a ball and are all linked to each other.  Balls are then
compared by their centers, and single members only where that leaves it open.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from holofoil.llm.common import connected_components, materialize


# Bounds the pivots that every task holds, and the sample they come from.
MOST_PIVOTS = 4096
# Lists with more vectors than this are gathered into balls before pairs are made.
CROWDED = 32
# Angles closer than this to a limit, in radians, are left to the exact comparison.
EDGE = 1e-6


def usable(vector: str):
    """Whether a vector column is non-empty, free of nulls, finite and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_pivots(vectors: DataFrame, pivots: int, apart: float = 0.8) -> dict[tuple[int, int], np.ndarray]:
    """Up to ``pivots`` unit vectors for each label and length.

    They are picked from a sample of ``4 * pivots`` vectors per label, drawn by
    a hash of the vector, and lie at cosines below ``apart`` from each other:
    pivots close together would come in a random order.  Labels are classes,
    few by nature, so the sample stays small.
    """
    first = Window.partitionBy("label", "dim").orderBy(F.xxhash64("vector"), "id")
    rows = vectors.withColumn("nth", F.row_number().over(first)).filter(F.col("nth") <= 4 * pivots).collect()
    sample: dict = {}
    for row in rows:
        sample.setdefault((row["label"], row["dim"]), []).append(row["vector"])
    chosen = {}
    for key, group in sample.items():
        points = _unit(np.array(group, float))
        kept = points[:1]
        for point in points[1:]:
            if len(kept) < pivots and (kept @ point).max() < apart:
                kept = np.vstack([kept, point])
        chosen[key] = kept
    return chosen


def _unit(matrix: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps very large and very small values finite.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def describe(vectors: DataFrame, pivots: dict, nearest: int) -> DataFrame:
    """Add ``near`` to (id, label, dim): the numbers of the ``nearest`` pivots, ascending.

    A label with fewer pivots gets negative numbers in their place, the same for all its vectors.
    """
    known = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches):
        for batch in batches:
            frame = batch.to_pandas()
            for key, part in frame.groupby(["label", "dim"]):
                points = known.value[key]
                rows = _unit(np.stack(part["vector"].to_list()).astype(float))
                order = np.argsort(-(rows @ points.T), axis=1, kind="stable")[:, :nearest]
                absent = np.tile(np.arange(order.shape[1] - nearest, 0), (len(part), 1))
                near = np.sort(np.hstack([order, absent]), axis=1).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[c].to_numpy()) for c in ("id", "label", "dim")] + [pa.array(list(near), pa.list_(pa.int32()))],
                    ["id", "label", "dim", "near"])

    return (vectors.select("id", "label", "dim", "vector")
            .mapInArrow(run, "id long, label long, dim int, near array<int>"))


@F.pandas_udf(DoubleType())
def cosine(u: pd.Series, v: pd.Series) -> pd.Series:
    """Cosine of two vectors of equal length, in double precision."""
    out = np.zeros(len(u))
    for _, rows in pd.Series(range(len(u))).groupby(u.map(len).to_numpy()):
        i = rows.to_numpy()
        left, right = (_unit(np.stack(s.iloc[i].to_list()).astype(float)) for s in (u, v))
        out[i] = np.einsum("ij,ij->i", left, right)
    return pd.Series(out)


def pivot_count(vectors: DataFrame) -> int:
    """Four times the square root of the largest label's size, MOST_PIVOTS at most.

    Lists are kept per pair of pivots, so their length stays the same as the table grows.
    """
    largest = vectors.groupBy("label", "dim").count().agg(F.max("count")).first()[0] or 1
    return min(math.isqrt(16 * largest), MOST_PIVOTS)


def angle(u: str, v: str) -> Column:
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine(u, v))))


def gather(vectors: DataFrame, lists: DataFrame, most_apart: float) -> DataFrame:
    """Add ``ball``, the id of a center at most ``most_apart`` away, and ``apart``, the angle to it.

    Every crowded list proposes its first vector, in the order of a hash, as a center.
    Of the centers near enough, and itself, a vector takes the first in that order, so
    that the copies in different lists agree on few centers.
    """
    order = F.struct(F.xxhash64("id").alias("hash"), F.col("id"))
    key = ["label", "dim", "list"]
    first = lists.groupBy(*key).agg(F.count("*").alias("n"), F.min(order).alias("first")).filter(F.col("n") > CROWDED).drop("n")
    tried = lists.join(first, key).filter(F.col("first") < order).select("id", F.col("first.id").alias("ball")).distinct()
    near = (tried.join(vectors.select("id", F.col("vector").alias("u")), "id")
            .join(vectors.select(F.col("id").alias("ball"), F.col("vector").alias("v")), "ball")
            .withColumn("apart", angle("u", "v")).filter(F.col("apart") <= most_apart)
            .groupBy("id").agg(F.min(F.struct(F.xxhash64("ball"), "ball", "apart")).alias("taken")))
    return vectors.join(near, "id", "left").select(
        *vectors.columns, F.coalesce("taken.ball", "id").alias("ball"), F.coalesce("taken.apart", F.lit(0.0)).alias("apart"))


def linked_vectors(vectors: DataFrame, threshold: float, pivots: int | None = None, nearest: int = 6, shared: int = 2) -> DataFrame:
    """Count the links of distinct vectors and find their groups.

    ``vectors`` holds id (unique), label, dim, vector, size (equal rows that it stands for)
    and value.  The inverted lists are keyed by ``shared`` pivots at once, so two vectors
    meet when their count of shared pivots among the ``nearest`` reaches ``shared``.
    ``pivots`` defaults to ``pivot_count``.  Returns id, ``links`` (other rows at a cosine of
    ``threshold`` or more) and ``component`` (smallest value reachable).
    """
    pivots = pivots or pivot_count(vectors)
    limit = math.acos(threshold)
    keys = [F.array(*[F.col("near")[i] for i in choice]) for choice in combinations(range(nearest), shared)]
    lists = (materialize(describe(vectors, fit_pivots(vectors, pivots), nearest))
             .select("id", "label", "dim", F.explode(F.array(*keys)).alias("list")))
    members = materialize(gather(vectors, lists, limit / 2 - EDGE))
    balls = materialize(members.groupBy("ball").agg(F.max("apart").alias("radius"), F.sum("size").alias("size"), F.min("value").alias("value"))
                        .join(vectors.select(F.col("id").alias("ball"), "vector"), "ball"))

    listed = lists.join(members.select("id", "ball"), "id").select("label", "dim", "list", "ball").distinct()
    meet = (listed.withColumnRenamed("ball", "a").join(listed.withColumnRenamed("ball", "b"), ["label", "dim", "list"])
            .filter("a < b").select("a", "b").distinct())
    x = balls.select(F.col("ball").alias("a"), F.col("vector").alias("u"), F.col("radius").alias("ru"), F.col("size").alias("size_a"))
    y = balls.select(F.col("ball").alias("b"), F.col("vector").alias("v"), F.col("radius").alias("rv"), F.col("size").alias("size_b"))
    reach = F.col("ru") + F.col("rv")
    close = materialize(meet.join(x, "a").join(y, "b").withColumn("angle", angle("u", "v"))
                        .filter(F.col("angle") - reach <= limit + EDGE)
                        .select("a", "b", "size_a", "size_b", (F.col("angle") + reach <= limit - EDGE).alias("whole")))

    # Whole balls are linked, or else single members of both are compared.
    whole = close.filter("whole")
    x = members.select(F.col("ball").alias("a"), F.col("id").alias("id_a"), F.col("vector").alias("u"), F.col("size").alias("n_a"))
    y = members.select(F.col("ball").alias("b"), F.col("id").alias("id_b"), F.col("vector").alias("v"), F.col("size").alias("n_b"))
    single = materialize(close.filter("NOT whole").select("a", "b").join(x, "a").join(y, "b")
                         .filter(cosine("u", "v") >= threshold).select("a", "b", "id_a", "id_b", "n_a", "n_b"))
    of_ball = _both_ways(whole, ("a", "size_b"), ("b", "size_a"), "ball", "ball_links")
    of_member = _both_ways(single, ("id_a", "n_b"), ("id_b", "n_a"), "id", "member_links")
    links = whole.select("a", "b").unionByName(single.select("a", "b").distinct())
    groups = connected_components(balls.select(F.col("ball").alias("node"), "value"), links).withColumnRenamed("node", "ball")
    counted = balls.select("ball", F.col("size").alias("in_ball")).join(of_ball, "ball", "left").join(groups, "ball")
    total = F.col("in_ball") - 1 + F.coalesce("ball_links", F.lit(0)) + F.coalesce("member_links", F.lit(0))
    return (members.select("id", "ball").join(counted, "ball").join(of_member, "id", "left")
            .select("id", total.alias("links"), "component"))


def _both_ways(pairs: DataFrame, left: tuple[str, str], right: tuple[str, str], key: str, total: str) -> DataFrame:
    """Sum what each end of the pairs is linked to."""
    ends = F.explode(F.array(*[F.struct(F.col(end).alias(key), F.col(size).alias("n")) for end, size in (left, right)]))
    return pairs.select(ends.alias("end")).groupBy(f"end.{key}").agg(F.sum("end.n").alias(total))


def embedding_groups(embeddings: DataFrame, threshold: float = 0.98, id_column: str = "vec_id",
                     vector_column: str = "embedding", label_column: str = "label", **index) -> DataFrame:
    """Links and near-duplicate group of every vector.

    Only vectors with equal, non-null labels and equal lengths are compared.
    Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing.  Equal vectors are grouped first and count
    as linked.  Returns ``id_column``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (whether
    the vector is that smallest one).  ``index`` sets the options of
    ``linked_vectors``.

    Every row counts as a vector of its own, also where several share an id.  Rows
    without id are linked like others; a group without any id has a null
    ``component_id``, and all of it is kept.
    """
    rows = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                             F.col(vector_column).alias("vector"))
    good = F.col("label").isNotNull() & usable("vector")
    classes = materialize(rows.filter(good).groupBy("label", "vector").agg(F.min("id").alias("value"), F.count("*").alias("size"))
                          .withColumns({"dim": F.size("vector"), "id": F.monotonically_increasing_id()}))
    found = materialize(linked_vectors(classes, threshold, **index).join(classes.select("id", "label", "vector"), "id").drop("id")
                        .withColumn("found", F.lit(True)))
    # Rows that take no part get a null vector here, which joins with nothing.
    out = rows.withColumn("vector", F.when(good, F.col("vector"))).join(found, ["label", "vector"], "left")
    component = F.when(F.col("found"), F.col("component")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
