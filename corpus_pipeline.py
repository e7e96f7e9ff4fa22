"""From raw documents to packed training sequences.

Every stage is a function of (spark, docs, root) that returns a DataFrame.  Each
result is written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holofoil.llm.common import materialize
from holofoil.llm.language_id import UNKNOWN, identify_languages, learn_languages
from holofoil.llm.mixing import mix_sources
from holofoil.llm.packing import pack_documents, with_token_counts
from holofoil.llm.pii import pseudonymise
from holofoil.llm.queries import DEMO_KEY, word_tokenizer
from holofoil.llm.simhash import simhash_groups
from holofoil.session import fresh_work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# A phrase of a learned language covers four to five letters on average, one of an unknown script about one.
LEAST_PHRASE = 1.5


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents in a language that labelled ones teach; ``lang`` becomes the predicted one."""
    found = identify_languages(docs.select(*COLUMNS), learn_languages(docs))
    kept = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("phrase_letters") >= LEAST_PHRASE))
    return kept.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, or any if no id is known.

    Documents can share an id or have none, so the rows are numbered in a checkpointed copy.
    """
    rows = materialize(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row_id")))
    groups = simhash_groups(rows, "row_id", words=3, max_bits=2).join(rows.select("row_id", "doc_id"), "row_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_id"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row_id")
    return rows.join(kept, "row_id", "left_semi").select(*COLUMNS)


def with_pseudonyms(spark: SparkSession, docs: DataFrame, root: str, key: str = DEMO_KEY) -> DataFrame:
    """Replace personal values by others of the same format, and count the characters anew.

    Whoever knows ``key`` can undo this, so anything but a trial needs a secret one.
    """
    return pseudonymise(docs.select(*COLUMNS), key).withColumn("n_chars", F.length("text").cast("long"))


def in_target_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of small sources until they weigh up to twice their share of the tokens."""
    counted = materialize(with_token_counts(docs.select(*COLUMNS), word_tokenizer()))
    return mix_sources(counted, max_repeats=2.0, size_column="n_tokens").select(*COLUMNS)


def in_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the tokens of every document in training sequences of 4096."""
    return pack_documents(docs, word_tokenizer(), 4096, 1, with_ids=True)


STAGES = [
    ("language", known_languages),
    ("near-duplicates", without_near_duplicates),
    ("pseudonyms", with_pseudonyms),
    ("mix", in_target_mix),
    ("packing", in_sequences),
]


def run(spark: SparkSession, root: str, key: str = DEMO_KEY) -> DataFrame:
    """Apply all stages to the documents below ``root`` and return the packed pieces with their tokens.

    ``key`` is the secret of the pseudonyms.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = fresh_work_dir(spark, "pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        options = {"key": key} if stage is with_pseudonyms else {}
        stage(spark, docs, root, **options).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
