"""Stages of the corpus pipeline over small tables."""

import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in rows], SCHEMA)


def test_one_document_of_each_group_stays(spark):
    one, two, three = ("alpha beta gamma delta " * 5, "one two three four five " * 5, "red green blue white black " * 5)
    rows = [(7, one), (7, one), (3, one), (None, one), (None, two), (None, two), (None, three), (7, "a text of its own")]
    got = corpus_pipeline.without_near_duplicates(spark, documents(spark, rows), "").select("doc_id", "text").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(3, one), (None, two), (None, three), (7, "a text of its own")], key=str)


def test_sequences_hold_their_tokens(spark, tokenizer):
    texts = {1: "It's a test, isn't it?", 2: None, 3: "word " * 5000}
    got = corpus_pipeline.in_sequences(spark, documents(spark, texts.items()), "").orderBy("doc_id", "piece").collect()
    plain = Tokenizer.from_file(tokenizer)
    for doc, text in texts.items():
        pieces = [r for r in got if r["doc_id"] == doc]
        assert sum((r["ids"] for r in pieces), []) == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r["length"] == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in pieces)


def test_all_stages_run_one_after_another(spark, scratch_dir, tokenizer):
    # The address, the copies and the text in an unlearned script are made up for this test.
    english = "the quick brown fox jumps over the lazy dog while {} other animals sleep in the {} grass near ann.b7@mail.example.com today "
    rows = [(i, english.format(f"number{i} of{i * 7}", f"tall{i * 3} green{i}") + f"{i * 13} " * 9) for i in range(40)]
    rows += [(100, rows[0][1]), (101, None), (102, "".join(chr(0xAC00 + i * 53 % 9000) for i in range(300))), (103, "")]
    docs = documents(spark, rows).withColumn("lang", F.when(F.col("doc_id") < 100, "en"))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir, key="secret")
    assert {r["doc_id"] for r in packed.collect()} == set(range(40))
    for stage in (corpus_pipeline.known_languages, corpus_pipeline.without_near_duplicates, corpus_pipeline.with_pseudonyms,
                  corpus_pipeline.in_target_mix, corpus_pipeline.in_sequences):
        assert stage(spark, docs.limit(0), scratch_dir).count() == 0
