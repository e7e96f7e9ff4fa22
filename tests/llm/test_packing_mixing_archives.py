"""Packing, mixing and archives: whole results, and equality with plain computations."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holofoil.llm.mixing import entropy, find_exponent, mix_sources, tempered
from holofoil.llm.packing import fullest, pack_documents, plan_bins, with_token_counts
from holofoil.llm.queries import mixed_sources
from holofoil.llm.warc import captures, page_of, read_records, write_warc
from holofoil.llm.word_tokens import WordEncoder


def test_packed_tokens_are_those_of_the_tokenizer(spark, tokenizer):
    texts = [None, "", "It's A test, isn't it?!", "x <|endoftext|> y", "ÉTÉ İstanbul 漢字 12 ß", "éa .. a.b",
             "word " * 500, " \n "]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)] + [(2, texts[2], 9)], "doc_id long, text string, length int")
    got = sorted(map(tuple, pack_documents(docs, tokenizer, 64, 1).collect()))
    plain, want = Tokenizer.from_file(tokenizer), []
    for doc, text, _ in docs.collect():
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(doc, n, s, len(ids[s:s + 64]), zlib.crc32(ids[s:s + 64].tobytes())) for n, s in enumerate(range(0, len(ids), 64))]
    assert [g[:5] for g in got] == sorted(want)
    bins = {}
    for row in got:
        bins.setdefault(row[5], []).append((row[6], row[3]))
    for places in bins.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(bins) == -(-sum(g[3] for g in got) // 64)
    assert pack_documents(docs.limit(0), tokenizer).collect() == []


def test_fullest_combination():
    rng = np.random.default_rng(2)
    for _ in range(50):
        counts = np.zeros(41, np.int64)
        counts[rng.integers(1, 41, 5)] = rng.integers(1, 4, 5)
        sums = {0}
        for length in np.repeat(np.arange(41), counts):
            sums |= {s + int(length) for s in sums if s + length <= 40}
        used = fullest(40, counts)
        assert sum(n * k for n, k in used.items()) == max(sums) and all(counts[n] >= k for n, k in used.items())


def test_plan_places_every_piece():
    plan = plan_bins({3: 1000, 5: 700, 10: 20}, 10)
    assert plan["sequence"].max() < 700 + 20 and len(plan) < 20


def test_exponents_meet_their_targets():
    shares = {"a": 0.7, "b": 0.2, "c": 0.1}
    low = find_exponent(shares, max_repeats=2.0)
    weights = tempered(shares, low)
    assert max(weights[s] / shares[s] for s in shares) / min(weights[s] / shares[s] for s in shares) == pytest.approx(2.0)
    assert entropy(tempered(shares, find_exponent(shares, target_entropy=1.0))) == pytest.approx(1.0)


def test_mix_keeps_rows_and_budget(spark):
    rows = [(i, "x" * 10, "big" if i % 10 < 7 else None if i % 10 == 7 else "small") for i in range(2000)]
    docs = spark.createDataFrame([*rows, (5, None, "empty")], "doc_id long, text string, source string")
    once = mix_sources(docs).groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()
    found = {r["source"]: (r["n"], r["ids"]) for r in once}
    assert {s: ids for s, (_, ids) in found.items()} == {"big": 1400, None: 200, "small": 400, "empty": 1}
    assert found["big"][0] == 1400 and 200 < found[None][0] <= 400 and 400 < found["small"][0] <= 800
    thin = mix_sources(docs.filter("source IS NOT NULL"), budget=6000)
    assert 5900 <= thin.agg(F.sum(F.length("text"))).first()[0] <= 6000
    assert mix_sources(docs.limit(0)).collect() == []


def test_every_pass_has_its_own_order(spark):
    docs = spark.createDataFrame([(i, "x" * 10, "one") for i in range(400)], "doc_id long, text string, source string")
    rows = mix_sources(docs, budget=10_000).orderBy("pass", "block", "block_key").collect()
    first, second, last = ([r["doc_id"] for r in rows if r["pass"] == n] for n in range(3))
    assert sorted(first) == sorted(second) == list(range(400)) and first != second and len(last) == 200
    # The last pass is the start of what would be a whole one.
    whole = mix_sources(docs, budget=12_000).filter("pass = 2").orderBy("block", "block_key").collect()
    assert [r["doc_id"] for r in whole][:200] == last


def test_mix_weighs_tokens(spark, scratch_dir, tokenizer):
    # As many tokens in both sources, but over three times the bytes in one: neither needs repeating.
    rows = [(i, "the " * 50 if i % 2 else "international " * 50, "short" if i % 2 else "long") for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    assert {r["n_tokens"] for r in with_token_counts(spark.read.parquet(f"{scratch_dir}/documents.parquet"), tokenizer).collect()} == {51}
    assert sorted(r["doc_id"] for r in mixed_sources(spark, scratch_dir).collect()) == list(range(400))


def test_archives_round_trip(spark, scratch_dir):
    same = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 9
    pages = [(3, "http://a/ b", same), (1, None, same), (2, "u", None), (4, "u", "short"), (5, "u", "short"), (-6, "u", "z" * 99_999)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_warc(table, f"{scratch_dir}/warc", records_per_file=4)
    found = captures(read_records(spark, f"{scratch_dir}/warc")).withColumn("page", page_of("record_id"))
    got = {r["page"]: r for r in found.withColumn("to", page_of("refers_to")).collect()}
    for page, _, html in pages:
        data, row = (html or "").encode(), got[page]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row["record_type"], row["to"]) == (("revisit", 1) if page == 3 else ("response", None))
        assert row["request"] and row["metadata"]
        if page != 3:
            assert bytes(row["block"]).endswith(b"\r\n\r\n" + data)
    write_warc(table.limit(0), f"{scratch_dir}/none")
    assert captures(read_records(spark, f"{scratch_dir}/none")).collect() == []


def test_ids_next_to_every_letter(tokenizer):
    letters = [chr(i) for i in range(0x80, 0x2FFFF) if chr(i).isalpha() and not 0x3400 <= i < 0xD800 and i < 0x20000]
    texts = [f"{c}. a{c}! {c}a, .{c}a? ({c})" for c in letters]
    plain = [e.ids for e in Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)]
    found = WordEncoder(tokenizer).encode(pa.array(texts))
    assert [c for c, a, b in zip(letters, plain, found, strict=True) if a != b.tolist()] == []
