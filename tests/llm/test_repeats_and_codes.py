"""Repeated passages, aligned tokens and vector codes against plain computations over small tables."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from holofoil.llm.substring_dedup import remove_repeats
from holofoil.llm.token_alignment import Aligner, align_tokens
from holofoil.llm.vector_codes import codebook_text, compress_vectors, nearest_entry, with_label_errors


def plain_removal(rows, window):
    """(id, text) rows -> sorted (id, words, removed, kept text), by looking every window up."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (doc, _), found in zip(rows, words, strict=True):
        if doc is not None:
            for i in range(len(found) - window + 1):
                key = tuple(found[i:i + window])
                first[key] = min(doc, first.get(key, doc))
    out = []
    for (doc, _), found in zip(rows, words, strict=True):
        keep = [True] * len(found)
        for i in range(len(found) - window + 1):
            if doc is not None and first[tuple(found[i:i + window])] < doc:
                keep[i:i + window] = [False] * window
        kept = " ".join(w for w, k in zip(found, keep, strict=True) if k)
        out.append((doc, len(found), len(found) - sum(keep), kept))
    return sorted(out, key=repr)


@pytest.mark.parametrize(("window", "seed_words"), [(8, 3), (12, 5), (12, 12)])
def test_repeated_passages(spark, window, seed_words):
    draw = random.Random(window)
    passages = [[f"{draw.choice('abcdef')}{draw.randrange(30)}" for _ in range(draw.choice([window - 1, window, 3 * window]))]
                for _ in range(6)]
    rows = [(None, " ".join(passages[5])), (3, None), (4, ""), (5, " \n\t "), (6, "x " * 200), (7, "x " * 90 + "y")]
    for doc in range(60):
        found = []
        for _ in range(draw.randrange(6)):
            passage = draw.choice(passages)
            found += [f"n{draw.randrange(9)}" for _ in range(draw.randrange(5))] + passage[draw.randrange(3):]
            if draw.random() < 0.3:
                found[draw.randrange(len(found))] = "Changed"
        rows.append((draw.randrange(40), draw.choice([" ", "\n", "  "]).join(found)))
    rows += rows[-5:]
    docs = spark.createDataFrame([(d, t, 1, "s") for d, t in rows], "doc_id long, text string, seed int, start string")
    found = remove_repeats(docs, window, seed_words)
    assert sorted([(r["doc_id"], r["n_words"], r["n_removed"], r["text"]) for r in found.collect()], key=repr) == plain_removal(rows, window)
    spans = found.select("n_removed", F.aggregate("removed", F.lit(0), lambda n, s: n + s["end"] - s["start"]).alias("n"))
    assert spans.filter("n_removed <> n").isEmpty()
    assert remove_repeats(docs.limit(0)).isEmpty()


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(text, aligner):
    """Groups as text and all links of one text, by comparing every pair of tokens."""
    ids = [side.encode([given])[0] for side, given in ((aligner.a, f" {text}"), (aligner.b, text or ""))]
    spans = []
    for side, found in zip((aligner.a, aligner.b), ids, strict=True):
        at, places = 0, []
        for i in found:
            places.append((at, at + len(side.bytes[i]), i))
            at += len(side.bytes[i])
        spans.append(places)
    joined = [b"".join(side.bytes[i] for i in found) for side, found in zip((aligner.a, aligner.b), ids, strict=True)]
    if not text or any(j != f" {text}".encode() for j in joined):
        return 0, 0, "", []
    links = [(a[2], b[2]) for a in spans[0] for b in spans[1] if a[0] < b[1] and b[0] < a[1]]
    groups, low = [], 0
    for end in sorted({p[1] for p in spans[0]} & {p[1] for p in spans[1]}):
        groups.append("|".join(",".join(str(p[2]) for p in side if low <= p[0] < end) for side in spans))
        low = end
    return len(ids[0]), len(ids[1]), ";".join(groups), links


@pytest.mark.parametrize("common_pairs", [1 << 20, 5])
def test_token_alignment(spark, tokenizers, common_pairs):
    aligner = Aligner(*tokenizers)
    texts = ["Aligned tokens differ.", "Aligned tokens differ.", "don't <|endoftext|> </s>", "Größe  naïve\n\n x", "日本語 и 👍🏽", None, "",
             " ", "a", "wrong ▁ sign", "trailing  ", "The tokens of the tokens. " * 50, "\u0000 odd   ​", "Aligned tokens differ."]
    docs = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    plain = [plain_alignment(t, aligner) for t in texts]
    counts = Counter(link for *_, links in plain for link in links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = [(i // 2, a, b, len(groups.split(";")) if groups else 0, len(links), sum(counts[x] == most[x[1]] for x in links),
                 sum(counts[x] for x in links), groups) for i, (a, b, groups, links) in enumerate(plain)]
    found = [tuple(r) for r in align_tokens(docs, *tokenizers, common_pairs=common_pairs).collect()]
    assert sorted(found) == sorted(expected)
    digests = {r["groups"] for r in align_tokens(docs, *tokenizers, digest=True).collect()}
    assert digests == {hashlib.sha256(e[-1].encode()).hexdigest() if e[-1] else "" for e in expected}
    assert align_tokens(docs.limit(0), *tokenizers).isEmpty()


def test_both_byte_libraries_agree_on_plain_characters(tokenizers):
    tokenizer = Aligner(*tokenizers).a
    plain = [chr(c) for c in range(0x2100) if not tokenizer.unusual.search(chr(c))]
    texts = [f"{before}{c}{after}" for c in plain for before in ("", " ", "a", "1", "'") for after in ("", " ", "b", "2", "!")]
    assert len(plain) > 600
    whole = [e.ids for e in tokenizer.whole.encode_batch(texts, add_special_tokens=False)]
    assert tokenizer.encode(texts) == whole


def plain_codes(rows, parts, entries, rounds, scale):
    """(code, error) by id and the codebooks, trying every entry."""
    kept = sorted((i, [int(np.floor(float(np.float32(x)) * scale)) for x in v]) for i, v in rows)
    size = len(kept[0][1]) // parts
    cut = [[v[p * size:(p + 1) * size] for _, v in kept] for p in range(parts)]
    books = [points[:entries] for points in cut]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for points, book in zip(cut, books, strict=True):
            used = defaultdict(list)
            for point in points:
                used[nearest(point, book)[1]].append(point)
            book[:] = [[sum(c) // len(used[i]) for c in zip(*used[i], strict=True)] if i in used else e for i, e in enumerate(book)]
    best = [[nearest(points[n], book) for points, book in zip(cut, books, strict=True)] for n in range(len(kept))]
    return {i: ([e for _, e in b], sum(d for d, _ in b)) for (i, _), b in zip(kept, best, strict=True)}, books


def test_vector_codes(spark):
    draw = random.Random(4)
    rows = [(i, [draw.gauss(0, 1) for _ in range(8)], draw.choice([None, 1, 1, 2])) for i in range(5, 200)]
    rows += [(i, [float(i % 3)] * 8, 1) for i in range(200, 230)]
    odd = [(1, None, 1), (2, [None] * 8, 1), (3, [float("nan")] * 8, 1), (4, [float("inf")] * 8, 1), (400, [1.0, 2.0], None), (401, [], 3)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumn("error", F.lit("x"))
    codes, books = compress_vectors(table, parts=4, entries=6, rounds=3, scale=64)
    expected, plain_books = plain_codes([r[:2] for r in rows], 4, 6, 3, 64)
    found = {r["vec_id"]: r for r in with_label_errors(codes).collect()}
    assert codebook_text(books) == ",".join(str(x) for book in plain_books for entry in book for x in entry)
    assert {i: (r["code"], r["error"]) for i, r in found.items() if i < 400} == expected
    assert (found[400]["code"], found[401]["error"]) == (None, None)
    for label in (None, 1, 2):
        members = [i for i, _, own in rows if own == label]
        assert {found[i]["label_error"] for i in members} == {sum(expected[i][1] for i in members)}
    few, small_books = compress_vectors(table.filter("vec_id IN (5, 6)"))
    assert few.agg(F.sum("error")).first()[0] == 0 and len(small_books[0]) == 2
    nothing, no_books = compress_vectors(table.filter("vec_id < 5"))
    assert nothing.isEmpty() and no_books == []


def test_pivot_bounds_never_change_the_nearest_entry():
    draw = np.random.default_rng(1)
    points, entries = draw.integers(-5, 5, (500, 3)), draw.integers(-5, 5, (16, 3))
    pivots = entries[:2]
    reach, gates = (np.sqrt(((p[:, None] - pivots[None]) ** 2.0).sum(axis=2)) for p in (points, entries))
    index, best = nearest_entry(points, reach.astype(np.float32).astype(float), entries, gates)
    exact = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (index == exact.argmin(axis=1)).all() and (best == exact.min(axis=1)).all()
