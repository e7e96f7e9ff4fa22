"""Exact top-k search by inner product over quantised vectors.

Candidates are laid out column by column.  For each query the scores are
accumulated over blocks of dimensions, largest query components first.  After
every block a candidate can gain at most the product of the lengths of the
remaining parts of both vectors, so those that cannot reach the k best lower
bounds any more are dropped and the rest is compacted.  No bound is estimated,
so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holofoil.llm.common import materialize

# Queries sent to the executors at once; with vectors of 1,000 dimensions this is 32 MB.
QUERY_BLOCK = 4096
DIMENSION_BLOCK = 16


def quantised(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """(id, vector) with components floor(scale * x); unusable vectors are left out."""
    whole = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(whole & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def best_in_block(query: np.ndarray, ids: np.ndarray, columns: np.ndarray, k: int, own: int,
                  least: float = -np.inf) -> list[tuple[int, int]]:
    """The k best (score, id) of the candidates, ties to smaller ids.

    ``columns`` holds the candidates' vectors, one row per dimension; ``own`` is
    the query's id, which takes no part.  Scores below ``least`` may be left out.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    alive = np.flatnonzero(ids != own)
    scores = np.zeros(len(alive), columns.dtype)
    rest = np.einsum("ij,ij->j", columns, columns, dtype=float)[alive]
    for start in range(0, len(order), DIMENSION_BLOCK):
        block = order[start:start + DIMENSION_BLOCK]
        part = columns[block][:, alive]
        scores = scores + query[block] @ part
        rest = np.maximum(rest - np.einsum("ij,ij->j", part, part, dtype=float), 0)
        left = order[start + DIMENSION_BLOCK:]
        if len(left) and len(alive) and (len(alive) > k or least > -np.inf):
            # One unit of slack covers the rounding of the square roots.
            gain = np.sqrt(rest * float((query[left].astype(float) ** 2).sum())) * (1 + 1e-9) + 1
            floor = np.partition(scores - gain, len(alive) - k)[len(alive) - k] if len(alive) > k else least
            keep = scores + gain >= max(floor, least)
            alive, scores, rest = alive[keep], scores[keep], rest[keep]
    best = np.lexsort((ids[alive], -scores))[:k]
    return [(int(scores[i]), int(ids[alive[i]])) for i in best]


def _columns(vectors: list) -> np.ndarray:
    """Vectors as one row per dimension; as doubles while all scores fit them exactly."""
    columns = np.ascontiguousarray(np.array(vectors, np.int64).T)
    largest = float(np.abs(columns.astype(float)).max(initial=0))
    return columns.astype(float) if largest ** 2 * len(columns) < 2 ** 52 else columns


def _search_block(candidates: DataFrame, queries: list, k: int) -> DataFrame:
    """The k best candidates in each task for every query of one block."""
    by_length: dict[int, list] = {}
    for row in queries:
        by_length.setdefault(len(row["vector"]), []).append(row)
    packed = {n: (np.array([r["id"] for r in rows]), _columns([r["vector"] for r in rows]).T)
              for n, rows in by_length.items()}
    shared = candidates.sparkSession.sparkContext.broadcast(packed)

    def run(batches):
        best: dict[int, list] = {}
        for batch in batches:
            frame = batch.to_pandas()
            for n, part in frame.groupby(frame["vector"].map(len)):
                if n not in shared.value:
                    continue
                ids, columns = part["id"].to_numpy(), _columns(part["vector"].to_list())
                for own, query in zip(*shared.value[n], strict=True):
                    same = query if query.dtype == columns.dtype else query.astype(np.int64)
                    grid = columns if same.dtype == columns.dtype else columns.astype(np.int64)
                    known = best.get(int(own), [])
                    # The worst of k scores found so far prunes the next batch from its first dimensions on.
                    least = known[-1][0] if len(known) == k else -np.inf
                    found = known + best_in_block(same, ids, grid, k, own, least)
                    best[int(own)] = sorted(found, key=lambda pair: (-pair[0], pair[1]))[:k]
        rows = [(own, vec, score) for own, found in best.items() for score, vec in found]
        columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return candidates.mapInArrow(run, "query_id long, vec_id long, score long")


def top_inner_products(embeddings: DataFrame, is_query, k: int = 5, scale: int = 256, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products of every query with all other vectors.

    ``is_query`` is a condition on the table that picks the queries; every
    other row is a candidate, and so are the queries of each other.  Vectors
    that are null or hold null or non-finite components take no part, and
    vectors of different lengths are not compared.  Rows without id take no part
    either; of several queries with one id the greatest vector is used, and a
    candidate given twice is listed twice.  Ties go to the smaller id;
    a query with fewer than ``k`` candidates gets them all.  Scores must fit 64
    bits.  Returns query_id, rank, vec_id and score.

    Queries are sent out in blocks of QUERY_BLOCK rows, and each block is
    compared with all candidates in one pass over the table.
    """
    candidates = quantised(embeddings, id_column, vector_column, scale)
    waiting = materialize(quantised(embeddings.filter(is_query), id_column, vector_column, scale)
                          .groupBy("id").agg(F.max("vector").alias("vector")))
    parts, last = [], None
    while block := (waiting if last is None else waiting.filter(F.col("id") > last)).orderBy("id").limit(QUERY_BLOCK).collect():
        parts.append(materialize(_search_block(candidates, block, k)))
        last = block[-1]["id"]
    found = parts[0] if parts else candidates.limit(0).selectExpr("id AS query_id", "id AS vec_id", "id AS score")
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
