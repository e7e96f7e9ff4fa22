"""Removing passages that earlier documents already hold.

A passage counts as repeated if it has at least ``words`` words, and every such
stretch of exactly ``words`` words is called a window.

* **Seeds.**  Each window is represented by the smallest hash among its runs of
  ``seed_words`` words (winnowing).  Equal windows have equal seeds wherever they
  stand, and neighbouring windows mostly share one, so a document needs about one seed
  for every fifteen words.  Documents are joined on seeds.
* **Extension.**  A seed reaches to both sides as far as the windows it represents.  If
  the whole reach is the same as in an earlier document, all of it is repeated.
  Otherwise the documents differ somewhere near the seed, and the windows around it are
  compared one by one.
* **Maximal repeats.**  Overlapping repeated windows unite to the longest repeated
  passages, which are removed.

Only aggregated rows meet in joins, so a passage that a third of all documents share
costs no pairs of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holofoil.llm.common import materialize, small_batches, stored

# Odd, so that its powers can be inverted modulo 2 ** 64; congruent to 5 modulo 8, so that they have the longest period.
BASE = 0x9E3779B97F4A7C15
MOST_KNOWN_WORDS = 1 << 20
BATCH_BYTES = 8_000_000


class WordHashes(dict):
    """64-bit hashes of words, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_KNOWN_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


class Hasher:
    """Hashes of any stretch of a text's words, from sums over its beginning."""

    def __init__(self):
        self.known = WordHashes()
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = max(size, 2 * len(self.powers))
            steps = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
            for step in steps:
                step[0] = 1
            self.powers, self.inverses = map(np.cumprod, steps)

    def sums(self, words: list[bytes]) -> np.ndarray:
        """Running sums that ``stretch`` needs, one more than there are words."""
        self._grow(len(words) + 1)
        hashes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.powers[:len(words)])])

    def stretch(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from ``start`` up to ``end``, the same wherever they stand."""
        return (sums[end] - sums[start]) * self.inverses[start]


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, unchanged."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def seeds_of(hasher: Hasher, words: list[bytes], window: int, seed_words: int):
    """(seed, reach, start, windows) of a text, as arrays with an element for each seed.

    ``windows`` neighbouring windows from ``start`` on have the same seed, and
    ``reach`` is the hash of all their words.
    """
    sums, width = hasher.sums(words), window - seed_words + 1
    at = np.arange(len(words) - seed_words + 1)
    seeds = _smallest(hasher.stretch(sums, at, at + seed_words), width)
    at = at[:len(seeds)]
    new = np.concatenate([[True], seeds[1:] != seeds[:-1]])
    # Text that repeats itself can have one seed throughout; it is cut so that a reach stays short.
    begins = np.flatnonzero((at - np.maximum.accumulate(np.where(new, at, 0))) % width == 0)
    windows = np.diff(begins, append=len(seeds))
    return seeds[begins], hasher.stretch(sums, begins, begins + windows + window - 1), begins, windows


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _find_seeds(docs: DataFrame, window: int, seed_words: int) -> DataFrame:
    """One row per seed of every text, in rows (seed, reach, doc, body, start, windows)."""
    def run(batches):
        hasher = Hasher()
        for batch in small_batches(batches, "whole_text", BATCH_BYTES):
            owners, found = [], []
            for i, text in enumerate(batch.column("whole_text").to_pylist()):
                words = split_words(text)
                if len(words) >= window:
                    found.append(seeds_of(hasher, words, window, seed_words))
                    owners.append(np.full(len(found[-1][0]), i))
            if found:
                seeds, reach, start, windows = map(np.concatenate, zip(*found, strict=True))
                owner = pa.array(np.concatenate(owners))
                yield pa.RecordBatch.from_arrays(
                    [_signed(seeds), _signed(reach), batch.column("doc").take(owner), batch.column("body").take(owner),
                     pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))],
                    ["seed", "reach", "doc", "body", "start", "windows"])

    return docs.mapInArrow(run, "seed long, reach long, doc long, body long, start int, windows int")


def _windows_around(docs: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """The windows at ``places`` (doc, body, seed, start, windows) as rows (seed, content, doc, body, start)."""
    def run(batches):
        hasher = Hasher()
        for batch in small_batches(batches, "whole_text", BATCH_BYTES):
            rows = []
            for text, doc, body, spots in zip(*(batch.column(c).to_pylist() for c in ("whole_text", "doc", "body", "spots")), strict=True):
                sums = hasher.sums(split_words(text))
                counts = np.array([s["windows"] for s in spots])
                ends = np.cumsum(counts)
                start = np.arange(ends[-1]) + np.repeat(np.array([s["start"] for s in spots]) - ends + counts, counts)
                seeds = np.repeat(np.array([s["seed"] for s in spots], np.int64), counts)
                rows.append((seeds, hasher.stretch(sums, start, start + window).view(np.int64), np.full(len(start), doc),
                             np.full(len(start), body), start.astype(np.int32)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)],
                                                 ["seed", "content", "doc", "body", "start"])

    spots = places.groupBy("doc", "body").agg(F.collect_set(F.struct("seed", "start", "windows")).alias("spots"))
    return (docs.join(spots, ["doc", "body"]).select("whole_text", "doc", "body", "spots")
            .mapInArrow(run, "seed long, content long, doc long, body long, start int"))


def repeated_windows(docs: DataFrame, window: int, seed_words: int) -> DataFrame:
    """Runs of windows that also start in a document with a smaller id, as rows (doc, body, start, windows).

    ``docs`` holds doc (not null), body (a hash of the text) and whole_text.  Rows can occur more than once.
    """
    places = stored(_find_seeds(docs, window, seed_words), "seeds")
    shared = places.groupBy("seed").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).filter("low < high")
    joined = materialize(places.join(shared.select("seed"), "seed"))
    first = joined.groupBy("seed", "reach").agg(F.min("doc").alias("first"))
    known = materialize(joined.join(first, ["seed", "reach"]))
    copies = known.filter("doc > first").select("doc", "body", "start", "windows")
    # A seed whose reach is the same everywhere needs no closer look.
    varied = known.groupBy("seed").agg(F.min("reach").alias("low"), F.max("reach").alias("high")).filter("low < high")
    unsettled = known.filter("doc = first").join(varied.select("seed"), "seed")
    around = _windows_around(docs, unsettled, window)
    again = around.groupBy("seed", "content").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
    partial = around.join(again.drop("last"), ["seed", "content"]).filter("doc > first")
    return copies.unionByName(partial.select("doc", "body", "start", F.lit(1).alias("windows")))


def remove_repeats(docs: DataFrame, words: int = 50, seed_words: int = 20, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Remove every passage of ``words`` words or more that a document with a smaller id also holds.

    Words are separated by ASCII white space and compared unchanged.  All documents
    are judged on their original text, so a passage stays in exactly the first document
    that has it.  A null text has no words.  Documents that share an id are not compared
    with each other, only with smaller ids; those without an id are left as they are.

    Returns ``id_column``, ``text_column`` (the words kept, joined by single spaces),
    ``n_words`` and ``n_removed``, and ``removed``, the removed stretches as (start, end)
    in words.  ``seed_words`` must be below ``words``; it changes the cost only.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.xxhash64(text_column).alias("body"),
                       F.col(text_column).alias("whole_text"))
    known = rows.filter("doc IS NOT NULL")
    # Texts are shuffled once: this plan joins them three times by the same keys, and Spark reuses the exchange.
    runs = repeated_windows(known, words, seed_words)
    spans = runs.groupBy("doc", "body").agg(F.collect_set(F.struct("start", "windows")).alias("spans"))

    def run(batches):
        for batch in small_batches(batches, "whole_text", BATCH_BYTES):
            texts, sizes, gone, removed = [], [], [], []
            for text, spans in zip(batch.column("whole_text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                found = split_words(text)
                keep = np.ones(len(found), bool)
                for span in spans or []:
                    keep[span["start"]:span["start"] + span["windows"] + words - 1] = False
                edges = np.flatnonzero(np.diff(~keep, prepend=False, append=False)).reshape(-1, 2)
                kept = [w for w, k in zip(found, keep.tolist(), strict=True) if k] if len(edges) else found
                texts.append(b" ".join(kept))
                sizes.append(len(found))
                gone.append(len(found) - len(kept))
                removed.append([{"start": a, "end": b} for a, b in edges.tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(gone, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["doc", "text", "n_words", "n_removed", "removed"])

    unknown = rows.filter("doc IS NULL").select("doc", "whole_text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    found = (known.join(spans, ["doc", "body"], "left").select("doc", "whole_text", "spans").unionByName(unknown)
             .mapInArrow(run, "doc long, text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"))
    return found.withColumnsRenamed({"doc": id_column, "text": text_column})
