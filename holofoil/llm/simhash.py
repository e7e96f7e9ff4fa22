"""Near-duplicate texts by SimHash fingerprints of word shingles.

Two fingerprints that differ in at most ``max_bits`` bits agree in one of
``segments`` segments up to a single bit, as long as
``segments = max_bits // 2 + 1``.  Every fingerprint therefore emits, for each
segment, the segment with one bit deleted, for every bit.  An equality join on
these variants finds all candidate pairs, and the exact distance decides.
"""

from __future__ import annotations

import re
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holofoil.llm.common import connected_components, materialize, releasing, small_batches

SEED = 42
# Texts are hashed in pieces of about this many bytes, which bounds memory for very long ones.
PIECE_BYTES = 1 << 20
# Variants shared by more distinct fingerprints than this are resolved through neighbouring values instead of pair by pair.
CROWDED = 64
_SPACE = re.compile(rb"[\x20\x09-\x0d]")


def _pieces(data: bytes):
    """Cut at white space into pieces of about PIECE_BYTES."""
    start = 0
    while len(data) - start > PIECE_BYTES:
        cut = _SPACE.search(data, start + PIECE_BYTES)
        if not cut:
            break
        yield data[start:cut.start()]
        start = cut.end()
    yield data[start:]


def _bit_counts(shingles: list[bytes]) -> np.ndarray:
    """How many of the shingles' hashes have each of the 64 bits set, highest bit first."""
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))
    return np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a whole text's word shingles, repeats included; 0 for a text without words."""
    counts, total, carry = np.zeros(64, np.int64), 0, []
    for piece in _pieces((text or "").encode("utf-8", "surrogatepass").lower()):
        found = carry + piece.split()
        if len(found) >= words:
            shingles = [b" ".join(s) for s in zip(*(found[i:] for i in range(words)), strict=False)]
            counts += _bit_counts(shingles)
            total += len(shingles)
            carry = found[len(found) - words + 1:]
        else:
            carry = found
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(carry), SEED) if carry else 0
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str, text_column: str, words: int) -> DataFrame:
    """One row (id, fp) per document; ``fp`` holds the 64 bits as a signed long."""
    def run(batches):
        for batch in small_batches(batches, "text", 1_000_000):
            prints = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(releasing(run), "id long, fp long")


def _masks(max_bits: int) -> list[int]:
    """The bits kept, for every segment and every deleted bit of it."""
    segments = max_bits // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    return [sum(1 << b for b in range(low, high) if b != gone)
            for low, high in zip(edges, edges[1:], strict=False) for gone in range(low, high)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _variants(prints: DataFrame, masks: list[int]) -> DataFrame:
    """Rows (part, fp): a key for the fingerprint under each mask."""
    table = F.array(*[F.lit(_signed(m)) for m in masks])
    slots = prints.select("fp", F.explode(table).alias("mask"))
    return slots.select(F.xxhash64("mask", F.col("fp").bitwiseAND(F.col("mask"))).alias("part"), "fp")


def _neighbours(prints: DataFrame, radius: int) -> DataFrame:
    """Rows (part, fp): every 64-bit value at most ``radius`` bits away from the fingerprint."""
    flips = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    table = F.array(*[F.lit(_signed(f)) for f in flips])
    return prints.select("fp", F.explode(table).alias("flip")).select(F.col("fp").bitwiseXOR(F.col("flip")).alias("part"), "fp")


def _close(max_bits: int) -> Column:
    return F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_bits


def _pairs(variants: DataFrame, max_bits: int) -> DataFrame:
    """Close pairs that share a key.

    Size estimates ignore how many rows an exploded array makes, so a side that looks small
    could be broadcast whole.  The hint keeps both sides distributed.
    """
    on = (F.col("x.part") == F.col("y.part")) & (F.col("x.fp") < F.col("y.fp"))
    return (variants.alias("x").join(variants.alias("y").hint("merge"), on & _close(max_bits))
            .select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b")))


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints at most ``max_bits`` bits apart.

    ``prints`` holds distinct values in column ``fp``.  A variant shared by two
    fingerprints is settled from its smallest and largest member alone.  One
    shared by up to CROWDED joins its members.  The members of a more crowded
    one emit every value within half of ``max_bits`` bits: two fingerprints are
    close when such a value lies between them, and few distinct ones surround
    the same value (65 for two bits), so no group is large.
    """
    # Fingerprints are small and may lie in a few partitions, but each makes dozens of variants.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = _variants(prints.select("fp").repartition(parts, "fp"), _masks(max_bits))
    shared = materialize(variants.groupBy("part")
                         .agg(F.count("*").alias("n"), F.min("fp").alias("low"), F.max("fp").alias("high"))
                         .filter("n > 1"))
    apart = F.bit_count(F.col("low").bitwiseXOR(F.col("high")))
    links = shared.filter("n = 2").filter(apart <= max_bits).select(F.col("low").alias("a"), F.col("high").alias("b"))
    largest = shared.agg(F.max("n")).first()[0] or 0
    if largest > 2:
        members = materialize(variants.join(shared.filter("n > 2").select("part", "n").hint("merge"), "part"))
        links = links.unionByName(_pairs(members.filter(F.col("n") <= CROWDED), max_bits))
    if largest > CROWDED:
        crowd = members.filter(F.col("n") > CROWDED).select("fp").distinct()
        links = links.unionByName(_pairs(_neighbours(crowd, (max_bits + 1) // 2), max_bits))
    return links.distinct()


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 3,
                   max_bits: int = 2) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Words are split at ASCII white space after lower-casing A-Z.  A text with
    fewer than ``words`` words is one shingle; one without words (or null) has
    fingerprint zero and links like any other.  Equal fingerprints are grouped
    before linking, so copies cost nothing.  Returns ``id_column``,
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id
    reachable by links.
    """
    rows = materialize(fingerprints(docs, id_column, text_column, words))
    groups = materialize(rows.groupBy("fp").agg(F.min("id").alias("value")).withColumnRenamed("fp", "node"))
    links = link_fingerprints(groups.select(F.col("node").alias("fp")), max_bits)
    owners = materialize(connected_components(groups, links))
    return rows.join(owners, rows["fp"] == owners["node"]).select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
