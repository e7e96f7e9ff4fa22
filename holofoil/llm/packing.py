"""Packing tokenised documents into sequences of fixed capacity.

A packing depends only on how many pieces there are of each length, so the plan
is made from that histogram, whose size is bounded by the capacity.  Bin after
bin, a subset-sum search over the lengths still available finds the fullest
combination, which is removed as often as the counts allow.  The pieces are then
numbered within their length, and each number has its place in the plan.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, ShortType, StructField, StructType

from holofoil.llm.common import materialize, releasing, small_batches, stored
from holofoil.llm.word_tokens import WordEncoder, vocabulary_size


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece of each document's token sequence.

    A document's tokens are the ids of its whole text (null: none) and then
    ``end_id``.  Sequences above ``capacity`` are cut into pieces of
    ``capacity`` tokens and a rest.  ``part`` and ``nth`` number the pieces of
    one length within each task; ``ids`` holds the tokens if asked for, as 16-bit
    numbers if the vocabulary allows it (see ``whole_ids``).
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
    small = with_ids and max(vocabulary_size(tokenizer), end_id + 1) <= 1 << 16

    def run(batches):
        encoder, seen, part = WordEncoder(tokenizer), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in small_batches(batches, "text", 1_000_000 if with_ids else 32_000_000):
            rows = []
            tokens = encoder.encode(pc.fill_null(batch.column(1), ""))
            for doc, found in zip(batch.column(0).to_pylist(), tokens, strict=True):
                whole = np.append(found, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(whole), capacity)):
                    ids = whole[start:start + capacity]
                    row = (doc, piece, start, len(ids), zlib.crc32(ids.tobytes()), part, seen[len(ids)])
                    rows.append((*row, ids.astype(np.uint16).view(np.int16) if small else ids.astype(np.int32)) if with_ids else row)
                    seen[len(ids)] += 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(),
                     pa.list_(pa.int16() if small else pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth", "ids"][:7 + with_ids]
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=False)]
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(releasing(run), schema + f", ids array<{'smallint' if small else 'int'}>" * with_ids)


def whole_ids(pieces: DataFrame) -> DataFrame:
    """Pieces whose ``ids`` are integers again; 16-bit numbers hold those from 32,768 on as negative ones."""
    return pieces.withColumn("ids", F.transform("ids", lambda x: x.cast("int").bitwiseAND(0xFFFF))
                             if pieces.schema["ids"].dataType.elementType == ShortType() else F.col("ids"))


def with_token_counts(docs: DataFrame, tokenizer: str, text_column: str = "text") -> DataFrame:
    """Add ``n_tokens``: how many tokens packing makes of each text, the end token included."""
    rows = docs.drop("n_tokens")
    names = [*rows.columns, "n_tokens"]

    def run(batches):
        encoder = WordEncoder(tokenizer)
        for batch in small_batches(batches, text_column, 1_000_000):
            found = encoder.encode(pc.fill_null(batch.column(names.index(text_column)), ""))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([len(ids) + 1 for ids in found], pa.int64())], names)

    return rows.mapInArrow(releasing(run), StructType([*rows.schema, StructField("n_tokens", LongType())]))


def fullest(room: int, counts: np.ndarray) -> dict[int, int]:
    """How many of each length fill ``room`` best: bit n of ``reach`` is set if the sum n can be made.

    Longer pieces come first and the search ends at a perfect fit, which keeps short pieces for later gaps.
    """
    reach, steps, mask = 1, [], (1 << room + 1) - 1
    for length in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        left, take = min(int(counts[length]), room // length), 1
        while left and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & mask
            left -= take
            take *= 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + take
            total -= length * take
    return used


def plan_bins(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, from the number of pieces per length.

    Rows say that the pieces numbered from ``first`` on fill sequences from
    ``sequence`` on, ``each`` per sequence, starting at ``offset`` in it.
    """
    counts, given = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    rows, sequence, longest = [], 0, capacity
    while True:
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            break
        counts[longest] -= 1
        used = fullest(capacity - longest, counts)
        counts[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        copies, offset = min(int(counts[n]) // k for n, k in used.items()), 0
        for length, each in used.items():
            rows.append((length, given[length], sequence, each, offset))
            given[length] += each * copies
            counts[length] -= each * copies
            offset += length * each
        sequence += copies
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "each", "offset"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to materialised pieces with ``length``, ``part`` and ``nth``."""
    sizes = materialize(pieces.groupBy("length", "part").count())
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("skipped"))
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_bins(histogram, capacity)
    keys = plan["length"].to_numpy(np.int64) << 48 | plan["first"].to_numpy(np.int64)
    shared = pieces.sparkSession.sparkContext.broadcast((keys, plan[["first", "sequence", "each", "offset"]].to_numpy(np.int64)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        known, rows = shared.value
        at = np.searchsorted(known, length.to_numpy(np.int64) << 48 | number.to_numpy(np.int64), side="right") - 1
        first, sequence, each, offset = rows[at].T
        turn, slot = np.divmod(number.to_numpy(np.int64) - first, each)
        return pd.DataFrame({"sequence_id": sequence + turn, "offset": offset + slot * length.to_numpy(np.int64)})

    placed = pieces.join(starts, ["length", "part"]).withColumn("place", place("length", F.col("nth") + F.col("skipped")))
    return placed.select(*[c for c in pieces.columns if c not in ("part", "nth")], "place.*")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, **columns) -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as the search finds.

    Returns one row per piece: doc_id, piece, start (its document's tokens
    before it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit
    numbers), sequence_id and offset (its place there, without gaps).  Only
    documents longer than a sequence are cut.  Repeated rows are packed as
    often as they occur; an empty table gives no rows.  ``columns`` are passed
    to ``token_pieces``; ``with_ids=True`` adds the tokens themselves as ``ids``.
    """
    pieces = token_pieces(docs, tokenizer, capacity, end_id, **columns)
    if "ids" not in pieces.columns:
        return pack(materialize(pieces), capacity)
    # The tokens stay small until the last shuffle is behind them.
    return whole_ids(pack(stored(pieces, "tokens"), capacity))
