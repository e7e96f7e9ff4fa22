"""Compressing vectors to one small code per part.

Vectors are cut into parts, and each part is replaced by the index of the nearest
entry of its codebook.  Codebooks are learned over all vectors in a fixed number of
rounds of exact integer arithmetic.

The distances of every part to a few fixed pivots are computed once.  In a round only
the distances between pivots and the moving codebook entries are new.  For a part x, an
entry c and a pivot p, ``|d(x, p) - d(c, p)|`` is never above ``d(x, c)``.  These lower
bounds give the order in which entries are tried, and end the search as soon as no
remaining entry can be as near as the best one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holofoil.llm.common import stored

# Relative rounding error allowed for in pivot distances, which are kept in single precision.
SLACK = 1e-6
ENDLESS = np.iinfo(np.int64).max


def part_edges(size: int, parts: int) -> list[tuple[int, int]]:
    """Limits of ``parts`` consecutive parts, equal if ``size`` is a multiple of ``parts``."""
    return [(size * i // parts, size * (i + 1) // parts) for i in range(parts)]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distance of every point to every pivot."""
    return np.sqrt(((points[:, None].astype(float) - pivots[None].astype(float)) ** 2).sum(axis=2))


def spread_out(entries: np.ndarray, pivots: int) -> np.ndarray:
    """``pivots`` of the entries, each as far as possible from those taken before."""
    chosen = [0]
    far = distances(entries, entries)
    while len(chosen) < min(pivots, len(entries)):
        chosen.append(int(far[chosen].min(axis=0).argmax()))
    return entries[chosen]


def nearest_entry(points: np.ndarray, reach: np.ndarray, entries: np.ndarray, gates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry for every point, ties to the lower index.

    ``reach`` and ``gates`` hold the distances of points and entries to the pivots.
    """
    gap = np.abs(reach[:, None] - gates[None]) - SLACK * (reach[:, None] + gates[None])
    bounds = np.maximum(gap.max(axis=2), 0) ** 2 * (1 - SLACK)
    order = np.argsort(bounds, axis=1, kind="stable")
    index, best = np.zeros(len(points), np.int64), np.full(len(points), ENDLESS)
    rows = np.arange(len(points))
    for turn in range(len(entries)):
        tried = order[rows, turn]
        # Bounds ascend along a row, so a row that is settled once stays settled.
        waiting = bounds[rows, tried] <= best[rows]
        rows, tried = rows[waiting], tried[waiting]
        if not len(rows):
            break
        found = ((points[rows] - entries[tried]) ** 2).sum(axis=1)
        better = (found < best[rows]) | (found == best[rows]) & (tried < index[rows])
        index[rows[better]], best[rows[better]] = tried[better], found[better]
    return index, best


def _whole_numbers(embeddings: DataFrame, id_column: str, vector_column: str, label_column: str, scale: int) -> DataFrame:
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                             F.col(vector_column).alias("vector"))
    return rows.filter(whole).withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column whose rows have equal lengths, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _with_reach(vectors: DataFrame, pivots: list[np.ndarray], edges: list[tuple[int, int]]) -> DataFrame:
    """Add ``reach``: the distances of all parts to their pivots, part after part."""
    def run(batches):
        for batch in filter(len, batches):
            points = _matrix(batch.column("vector"))
            reach = np.hstack([distances(points[:, low:high], p) for (low, high), p in zip(edges, pivots, strict=True)])
            column = pa.array(list(reach.astype(np.float32)), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "reach"])

    kind = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(run, f"id long, label {kind}, vector array<long>, reach array<float>")


def _assigned(batch: pa.RecordBatch, books: list[np.ndarray], pivots: list[np.ndarray], edges: list[tuple[int, int]]):
    """Yield (part, its points, entry index and squared distance of each) for a batch."""
    points, reach = _matrix(batch.column("vector")), _matrix(batch.column("reach")).astype(float)
    at = 0
    for part, ((low, high), book, fixed) in enumerate(zip(edges, books, pivots, strict=True)):
        gates = distances(book, fixed)
        yield part, points[:, low:high], *nearest_entry(points[:, low:high], reach[:, at:at + len(fixed)], book, gates)
        at += len(fixed)


def _next_books(vectors: DataFrame, books: list[np.ndarray], pivots: list[np.ndarray], edges) -> list[np.ndarray]:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay.

    Each task adds up its own parts, so Spark shuffles and the driver receives sums of codebook size only.
    """
    def run(batches):
        sums: dict[tuple[int, int], list] = {}
        for batch in filter(len, batches):
            for part, points, index, _ in _assigned(batch, books, pivots, edges):
                for entry in np.unique(index).tolist():
                    members = points[index == entry]
                    before = sums.get((part, entry), [0, 0])
                    sums[part, entry] = [before[0] + len(members), before[1] + members.sum(axis=0)]
        if sums:
            columns = ([p for p, _ in sums], [e for _, e in sums], [n for n, _ in sums.values()], [s for _, s in sums.values()])
            types = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["part", "entry", "n", "total"])

    each = vectors.mapInArrow(run, "part int, entry int, n long, total array<long>")
    added = (each.select("part", "entry", "n", F.posexplode("total").alias("at", "value")).groupBy("part", "entry", "at")
             .agg(F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("value")))
    moved = [book.copy() for book in books]
    for row in added.collect():
        moved[row["part"]][row["entry"], row["at"]] = int(row["value"]) // row["n"]
    return moved


def compress_vectors(embeddings: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                     pivots: int = 4, id_column: str = "vec_id", vector_column: str = "embedding",
                     label_column: str = "label") -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebook of each part.

    Components become ``floor(scale * x)``.  A codebook starts as that part of the
    vectors with the ``entries`` smallest ids (all, if there are fewer; repeated ids
    in order of their vectors).  Each round assigns all parts and moves the entries
    to the mean of their parts, rounded down.

    Vectors that are null or hold null or non-finite components are left out.  All
    others must have the length of the one with the smallest id to be compared with
    the codebook; those of another length, and empty ones, get a null code and error.
    Squared distances must fit 64 bits.  Returns ``id_column``, label, ``code`` (array
    of entry indexes) and ``error`` (squared distances, summed over the parts); for a
    table without usable vectors no rows and no codebooks.
    """
    numbers = _whole_numbers(embeddings, id_column, vector_column, label_column, scale)
    filled = numbers.filter(F.size("vector") > 0).orderBy("id", "vector")
    first = filled.first()
    kind = numbers.schema["label"].dataType.simpleString()
    schema = f"id long, label {kind}, code array<int>, error long"
    if first is None:
        return _named(numbers.select("id", "label", F.lit(None).cast("array<int>").alias("code"),
                                     F.lit(None).cast("long").alias("error")), id_column), []
    size = len(first["vector"])
    edges = part_edges(size, parts)
    start = np.array([r["vector"] for r in filled.filter(F.size("vector") == size).limit(entries).collect()], np.int64)
    books = [start[:, low:high] for low, high in edges]
    fixed = [spread_out(book, pivots) for book in books]
    vectors = stored(_with_reach(numbers.filter(F.size("vector") == size), fixed, edges), "vector-parts")
    for _ in range(rounds):
        books = _next_books(vectors, books, fixed, edges)

    def run(batches):
        for batch in filter(len, batches):
            found = list(_assigned(batch, books, fixed, edges))
            codes = np.stack([index for _, _, index, _ in found], axis=1).astype(np.int32)
            error = sum(best for *_, best in found)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(list(codes), pa.list_(pa.int32())),
                                              pa.array(error, pa.int64())], ["id", "label", "code", "error"])

    others = numbers.filter(F.size("vector") != size).select(
        "id", "label", F.lit(None).cast("array<int>").alias("code"), F.lit(None).cast("long").alias("error"))
    return _named(vectors.mapInArrow(run, schema).unionByName(others), id_column), books


def _named(found: DataFrame, id_column: str) -> DataFrame:
    return found.withColumnRenamed("id", id_column)


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all rows of the same label; null is a label too.

    Sums are made before any row is moved, so a label may hold most of the table.
    """
    sums = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    return codes.join(sums, F.col("label").eqNullSafe(F.col("same")), "left").drop("same")


def codebook_text(books: list[np.ndarray]) -> str:
    """All components of all entries as decimal numbers joined by commas: by part, entry and position."""
    return ",".join(str(x) for book in books for entry in book.tolist() for x in entry)
