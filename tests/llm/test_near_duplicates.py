"""SimHash and embedding groups against brute force over small tables."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from holofoil.llm import embedding_dedup, simhash
from holofoil.llm.topk_search import top_inner_products


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: find(i) for i in ids}


def plain_fingerprint(text, words=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(found[i:i + words]) for i in range(len(found) - words + 1)] or [" ".join(found)] * bool(found)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_count(monkeypatch):
    monkeypatch.setattr(simhash, "PIECE_BYTES", 40)
    texts = [None, "", " \n ", "One", "one TWO", "É a b c Straße", "w " * 300, " ".join(f"w{i % 37}" for i in range(500))]
    assert [simhash.fingerprint(t, 3) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_simhash_groups(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words), " ".join(words), " ".join([*words[:299], "x"]), None, "", "a b", "A  B", "other words here"]
    rows = [(i + 5, t, "fp", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string, value int")
    got = {r["doc_id"]: r for r in simhash.simhash_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    want = components(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert simhash.simhash_groups(docs.limit(0)).collect() == []


@pytest.mark.parametrize("crowded", [1, 64])
def test_links_in_crowded_variants_are_complete(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(3)
    base = [rng.getrandbits(63) for _ in range(3)]
    prints = sorted({b ^ sum(1 << rng.randrange(63) for _ in range(rng.randrange(4))) & (1 << 63) - 1 for b in base for _ in range(40)})
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long"), 2)
    want = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}
    assert {tuple(r) for r in links.collect()} == want and want


def vectors(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(150):
        v = rng.normal(size=8)
        rows += [(3 * i + 1, v.tolist(), i % 2), (3 * i + 2, (v + rng.normal(size=8) * 0.02).tolist(), i % 2)]
    odd = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], rows[0][1], rows[0][1]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


@pytest.mark.parametrize("crowded", [1, 32])
def test_embedding_groups(spark, monkeypatch, crowded):
    monkeypatch.setattr(embedding_dedup, "CROWDED", crowded)
    rows, table = vectors(spark)
    usable = [(i, np.array(v, float), g) for i, v, g in rows if g is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    linked = [(a, b) for a, u, g in usable for b, v, h in usable if a < b and g == h and len(u) == len(v)
              and u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.98]
    want = components([r[0] for r in rows], linked)
    got = {r["vec_id"]: r for r in embedding_dedup.embedding_groups(table).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert {i: r["n_links"] for i, r in got.items()} == {i: sum(i in pair for pair in linked) for i in want}
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())
    assert embedding_dedup.embedding_groups(table.limit(0)).collect() == []


def test_a_large_group_of_near_copies_makes_few_pairs(spark):
    rng = np.random.default_rng(5)
    center = rng.normal(size=16)
    # Copies at many distances: some pairs lie beyond the threshold.
    points = np.vstack([center + rng.normal(size=(500, 16)) * rng.uniform(0, 0.12, size=(500, 1)), rng.normal(size=(100, 16))])
    table = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(points)], "vec_id long, embedding array<double>, label int")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    got = {r["vec_id"]: r["n_links"] for r in embedding_dedup.embedding_groups(table).collect()}
    assert sum(got.values()) >= 0.99 * (near.sum() - len(points)) and all(n <= near[i].sum() - 1 for i, n in got.items())


def test_repeated_and_missing_vector_ids(spark):
    a, b = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [(1, a, 1), (1, b, 1), (2, a, 1), (1, a, 1), (None, b, 1), (None, [0.0, 0.0, 1.0], 1), (None, None, 1)]
    found = embedding_dedup.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    want = [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (1, 1, 1, True), (None, 1, 1, False), (None, 0, None, True), (None, 0, None, True)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_exact_top_products(spark):
    rows, table = vectors(spark)
    usable = {i: np.floor(np.array(v, float) * 256).astype(int) for i, v, _ in rows
              if v is not None and None not in v and np.isfinite(v).all()}
    got = {}
    for r in top_inner_products(table, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    for query in (i for i in usable if i % 50 == 0):
        scores = sorted((-int(usable[query] @ v), i) for i, v in usable.items() if i != query and len(v) == len(usable[query]))[:5]
        assert sorted(got.get(query, [])) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert top_inner_products(table.limit(0), F.col("vec_id") == 0).collect() == []


def test_links_of_a_crowd_stay_distributed(spark, monkeypatch, capsys):
    monkeypatch.setattr(simhash, "CROWDED", 4)
    prints = spark.createDataFrame([(1 << b,) for b in range(40)], "fp long")
    links = simhash.link_fingerprints(prints, 2)
    assert len(links.collect()) == 40 * 39 // 2
    links.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_links_of_a_crowd_at_an_odd_distance(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 2)
    prints = [(1 << n) - 1 for n in range(12)]
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long"), 3)
    assert {tuple(r) for r in links.collect()} == {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3}
