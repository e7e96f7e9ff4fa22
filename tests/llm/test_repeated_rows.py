"""Repeated and missing ids, and very long conversations."""

import numpy as np
from pyspark.sql import functions as F

from holofoil.llm.chat_format import format_chats, learned_text, read_turns, text_part
from holofoil.llm.quality import _sampled
from holofoil.llm.topk_search import top_inner_products
from holofoil.llm.warc import captures, page_of, read_records, write_warc


def test_repeated_pages_give_as_many_captures(spark, scratch_dir):
    long, other = "<p>a</p>" * 20, "<p>b</p>" * 20
    rows = [(1, "u", long), (1, "u", long), (2, "v", long), (2, "v", long), (3, "w", "short"), (3, "w", other), (None, None, long),
            (None, "x", None)]
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/repeated")
    found = captures(read_records(spark, f"{scratch_dir}/repeated", with_payloads=False))
    got = found.select(page_of("record_id"), "payload_bytes", "record_type", page_of("refers_to"), "block",
                       F.col("request.block").cast("string").startswith("GET "), F.col("metadata").isNotNull()).collect()
    want = [(1, 160, "response", None), (1, 160, "response", None), (2, 160, "revisit", 1), (2, 160, "revisit", 1), (3, 5, "response", None),
            (3, 160, "response", None), (None, 160, "response", None), (None, 0, "response", None)]
    assert sorted((str(r[0]), *r[1:3], str(r[3])) for r in got) == sorted((str(a), b, c, str(d)) for a, b, c, d in want)
    assert all(r[4] is None and r[5] and r[6] for r in got)


def test_every_record_has_a_date(spark, scratch_dir):
    write_warc(spark.createDataFrame([(1, "u", "a")], "page_id long, url string, html string"), f"{scratch_dir}/dated")
    lines = spark.read.text(f"{scratch_dir}/dated")
    assert lines.filter(F.col("value").rlike(r"^WARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r?$")).count() == 3


def test_repeated_queries_and_rows_without_id(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in rng.normal(size=20)] for _ in range(300)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(0, vectors[0]), (None, vectors[1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in top_inner_products(table, F.col("vec_id") % 50 == 0, k=5).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = np.floor(np.array(vectors) * 256).astype(int)
    for query in range(0, 300, 50):
        scores = sorted((-int(whole[query] @ whole[i]), i) for i, _ in rows if i is not None and i != query)[:5]
        assert sorted(got[query]) == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]


def test_documents_without_id_are_sampled(spark):
    docs = spark.range(4000).select(F.lit(None).cast("long").alias("id"), F.col("id").cast("string").alias("text"))
    assert 100 < _sampled(docs, 200).count() < 300


def test_long_conversations_read_back(spark):
    # Made-up turns with characters of several sizes, some longer than a block.
    texts = [("é<🂡&" * (i % 700) + str(i)) for i in range(1500)]
    turns = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)],
                                  "conv_id long, turn int, role string, text string")
    chats = format_chats(turns.withColumn("parts", text_part(F.col("text"))))
    row = chats.select(learned_text(F.col("text"), F.col("loss")).alias("learned"), read_turns(F.col("text")).alias("turns")).first()
    assert row["learned"] == "".join(texts[1::2]) and [t["text"] for t in row["turns"]] == texts
