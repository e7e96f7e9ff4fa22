"""Aligning the tokens of two tokenizers over a whole corpus.

Documents are shuffled by their full text, so every distinct text is tokenised and
aligned once, however many copies it has.  Tokens of both tokenizers are placed by the
bytes they cover.  Where tokens of both end together, a group ends, and tokens whose
bytes overlap are linked.  How often two token ids are linked in the corpus, copies
included, says how strongly they correspond.

Pair counts are measured in the corpus and looked up again for every text.  The commonest
pairs, at most ``COMMON_PAIRS``, are sent to all tasks.  The many rare ones, which make up
few of the links, are looked up by a join.
"""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holofoil.llm.common import materialize, small_batches, stored
from holofoil.llm.word_tokens import byte_of_char

COMMON_PAIRS = 1 << 20
BATCH_BYTES = 2_000_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Letters, digits and signs of Latin text. All Unicode versions agree on their classes, so that both libraries split alike.
LAST_PLAIN, PLAIN_SIGNS = "ɏ", "‐-‧‰-⁞€"


class ByteTokenizer:
    """A byte-level BPE tokenizer file; texts of Latin letters take a faster library with the same merges."""

    def __init__(self, path: str):
        import re

        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        settings = json.loads(self.whole.to_str())
        chars, vocabulary = byte_of_char(), self.whole.get_vocab(with_added_tokens=True)
        special = {t["content"] for t in settings["added_tokens"]}
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.bytes[number] = token.encode() if token in special else bytes(chars[c] for c in token)
        ranks = {self.bytes[number]: number for token, number in vocabulary.items() if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.unusual = re.compile(f"[^\0-{LAST_PLAIN}{PLAIN_SIGNS}]")

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.whole.encode(t, add_special_tokens=False).ids if self.unusual.search(t) else self.fast.encode_ordinary(t)
                for t in texts]


class PieceTokenizer:
    """A SentencePiece model with byte fallback, which puts a blank before each text."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
                      else self.model.id_to_piece(i).replace("▁", " ").encode() for i in range(self.model.get_piece_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Aligner:
    """Aligns texts with both tokenizers."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a, self.b = ByteTokenizer(byte_path), PieceTokenizer(piece_path)
        self.lengths = [np.array([len(t) for t in side.bytes]) for side in (self.a, self.b)]
        size = max(map(len, self.lengths))
        # A token id with the sign that follows it: "," within a side, "|" between the sides, ";" between groups.
        self.names = [f"{i}{sign}".encode() for sign in ",|;" for i in range(size)]
        self.size = size

    @property
    def pieces(self) -> int:
        """Ids of the second tokenizer: a pair of ids is numbered ``a * pieces + b``."""
        return len(self.b.bytes)

    def align(self, texts: list[str]) -> list[tuple]:
        """(n_a, n_b, n_groups, groups, linked pairs with repeats) of each text.

        ``groups`` is written as ``a1,a2|b1;a3|b2,b3``.  A text that either tokenizer does not give back whole has no tokens.
        """
        whole = [f" {t}".encode() for t in texts]
        found = [side.encode(given) for side, given in ((self.a, [f" {t}" for t in texts]), (self.b, texts))]
        good = [i for i, data in enumerate(whole) if len(data) > 1 and all(
            b"".join(map(side.bytes.__getitem__, ids[i])) == data for side, ids in zip((self.a, self.b), found, strict=True))]
        out = [(0, 0, 0, b"", np.zeros(0, np.int64))] * len(texts)
        if not good:
            return out
        counts = [np.array([len(side[i]) for i in good]) for side in found]
        a, b = (np.concatenate([np.array(side[i], np.int64) for i in good]) for side in found)
        ends_a, ends_b = (np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, (a, b), strict=True))
        # Bit 1 marks the ends of the first tokenizer's tokens, bit 2 those of the second's.
        marks = np.zeros(ends_a[-1] + 1, np.uint8)
        marks[ends_a] = 1
        marks[ends_b] |= 2
        limits = np.flatnonzero(marks)
        kinds = marks[limits]
        is_a, is_b = kinds & 1, kinds >> 1
        pairs = a[np.cumsum(is_a) - is_a] * self.pieces + b[np.cumsum(is_b) - is_b]
        line, both_a = self._in_groups(a, b, marks[ends_a] == 3, marks[ends_b] == 3)
        stops = [np.concatenate([[0], np.cumsum(c)]) for c in counts]
        groups = np.concatenate([[0], np.cumsum(both_a)])[stops[0]]
        links = np.searchsorted(limits, np.concatenate([[0], ends_a[stops[0][1:] - 1]]), side="right")
        names = self.names.__getitem__
        for k, i in enumerate(good):
            low, high = stops[0][k] + stops[1][k], stops[0][k + 1] + stops[1][k + 1]
            text = b"".join(map(names, line[low:high].tolist()))[:-1]
            out[i] = (int(counts[0][k]), int(counts[1][k]), int(groups[k + 1] - groups[k]), text, pairs[links[k]:links[k + 1]])
        return out

    def _in_groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``names`` of all tokens, group after group; ``last_`` marks the last token of a group on each side."""
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        done_a, done_b = np.flatnonzero(last_a) + 1, np.concatenate([[0], np.flatnonzero(last_b) + 1])
        line = np.empty(len(a) + len(b), np.int64)
        line[np.arange(len(a)) + done_b[group_a]] = a + np.where(last_a, self.size, 0)
        line[np.arange(len(b)) + done_a[group_b]] = b + np.where(last_b, 2 * self.size, 0)
        return line, last_a


def _aligned(texts: DataFrame, byte_path: str, piece_path: str, digest: bool) -> DataFrame:
    """Align distinct texts; ``pairs`` holds each linked pair of ids once, and ``times`` how often it occurs in the text."""
    def run(batches):
        aligner = Aligner(byte_path, piece_path)
        for batch in small_batches(batches, "text", BATCH_BYTES):
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                n_a, n_b, n_groups, groups, links = zip(*aligner.align(part.column("text").to_pylist()), strict=True)
                found = [np.unique(pairs, return_counts=True) for pairs in links]
                shown = [hashlib.sha256(g).hexdigest() if digest and g else g.decode() for g in groups]
                ends = pa.array(np.concatenate([[0], np.cumsum([len(p) for p, _ in found])]), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c), kind))
                         for c, kind in zip(zip(*found, strict=True), (pa.int64(), pa.int32()), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("body"), part.column("copies"), *(pa.array(c, pa.int64()) for c in (n_a, n_b, n_groups)),
                     pa.array([len(pairs) for pairs in links], pa.int64()), pa.array(shown), *lists],
                    ["body", "copies", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return texts.mapInArrow(run, "body binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                 "pairs array<long>, times array<int>")


def _pair_counts(aligned: DataFrame, pieces: int) -> DataFrame:
    """(pair, n, best): how often two ids are linked in all documents, and whether no pair of the second id is linked more."""
    def run(batches):
        for batch in filter(len, batches):
            pairs = batch.column("pairs").flatten().to_numpy()
            sizes = np.diff(batch.column("pairs").offsets.to_numpy())
            weight = np.repeat(batch.column("copies").to_numpy(), sizes) * batch.column("times").flatten().to_numpy()
            distinct, place = np.unique(pairs, return_inverse=True)
            total = np.zeros(len(distinct), np.int64)
            np.add.at(total, place, weight)
            yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(total)], ["pair", "n"])

    counts = materialize(aligned.select("copies", "pairs", "times").mapInArrow(run, "pair long, n long")
                         .groupBy("pair").agg(F.sum("n").alias("n")).withColumn("piece", F.col("pair") % pieces))
    most = counts.groupBy("piece").agg(F.max("n").alias("most"))
    return materialize(counts.join(most, "piece").select("pair", "n", (F.col("n") == F.col("most")).alias("best")))


def _least_common(counts: DataFrame, limit: int) -> tuple[int, bool]:
    """The smallest power of two such that at most ``limit`` pairs have that count or more, and whether rarer ones exist."""
    sizes = {r["power"]: r["pairs"] for r in
             counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count("*").alias("pairs")).collect()}
    total, least = 0, max(sizes, default=0) + 1
    for power in sorted(sizes, reverse=True):
        total += sizes[power]
        if total > limit:
            return 1 << least, True
        least = power
    return 1 << least, False


def _with_counts(aligned: DataFrame, counts: DataFrame, common_pairs: int) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to every aligned text."""
    least, has_rare = _least_common(counts, common_pairs)
    known = counts.filter(F.col("n") >= least).toArrow().sort_by("pair")
    # The last entry stands for pairs that are not here.
    table = tuple(np.append(known.column(c).to_numpy(), end) for c, end in (("pair", np.iinfo(np.int64).max), ("n", 0), ("best", False)))
    shared = aligned.sparkSession.sparkContext.broadcast(table)
    kept = ["body", "n_a", "n_b", "n_groups", "n_links", "groups"]

    def run(batches):
        known, count, best = shared.value
        for batch in filter(len, batches):
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            at = np.searchsorted(known, pairs)
            at[known[at] != pairs] = len(known) - 1
            offsets = batch.column("pairs").offsets.to_numpy()
            offsets = offsets - offsets[0]
            columns = [np.diff(np.concatenate([[0], np.cumsum(times * values[at])])[offsets]) for values in (best, count)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(c, pa.int64()) for c in columns)],
                                             [*kept, "n_best", "count_sum"])

    found = aligned.mapInArrow(run, "body binary, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                    "n_best long, count_sum long")
    if not has_rare:
        return found
    rare = counts.filter(F.col("n") < least)
    links = aligned.select("body", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("body", "link.pairs", "link.times")
    more = links.join(rare, F.col("pairs") == F.col("pair")).groupBy("body").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    return found.join(more, "body", "left").select(
        *kept, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"))


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id", text_column: str = "text",
                 digest: bool = False, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Align the tokens of a byte-level BPE file and a SentencePiece model over all documents.

    A text is tokenised with a blank before it, which the second model adds by itself;
    names of special tokens inside a text are plain text.  Returns one row per document:
    ``id_column``, ``n_a`` and ``n_b`` (tokens of each), ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair count is the highest of their second id, ties included),
    ``count_sum`` (pair counts summed over the links) and ``groups``, written as
    ``a1,a2|b1;a3|b2,b3``, or its SHA-256 with ``digest``, which keeps stored rows small.

    A text that is null, empty, or changed by either tokenizer has no tokens: zeros and an
    empty string.  Repeated rows and ids are all returned, and each copy adds to the counts.
    """
    body = F.unhex(F.sha2(text_column, 256))
    texts = (docs.filter(F.col(text_column) != "").groupBy(F.col(text_column).alias("text")).agg(F.count("*").alias("copies"))
             .select("text", F.unhex(F.sha2("text", 256)).alias("body"), "copies"))
    aligned = stored(_aligned(texts, byte_path, piece_path, digest), "aligned")
    counts = _pair_counts(aligned, Aligner(byte_path, piece_path).pieces)
    found = _with_counts(aligned, counts, common_pairs)
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return docs.select(F.col(id_column), body.alias("body")).join(found, "body", "left").select(
        id_column, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers], F.coalesce("groups", F.lit("")).alias("groups"))
