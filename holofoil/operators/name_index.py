"""Literal name search for many terms at once, through an index of short pieces.

Every name is listed under each distinct piece of one to three characters in it.
A name that contains a term also contains the pieces of the term.  So each term is
looked up under its rarest piece, by an equality join, and what that finds is verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 3


def _pieces(text: Column, length: int) -> Column:
    """All pieces of ``length`` characters in ``text``; none if it is shorter."""
    starts = F.when(F.length(text) >= length, F.sequence(F.lit(1), F.length(text) - length + 1))
    found = F.transform(starts, lambda at: F.substr(text, at, F.lit(length)))
    return F.coalesce(found, F.array().cast("array<string>"))


def name_pieces(names: DataFrame, key: str = "product_id", name: str = "name") -> DataFrame:
    """The index: rows (piece, ``key``) for the distinct pieces of each lower-cased name."""
    every = F.concat(*[_pieces(F.col("text"), n) for n in range(1, PIECE_CHARS + 1)])
    return names.select(key, F.lower(name).alias("text")).select(F.explode(F.array_distinct(every)).alias("piece"), key)


def find_terms(terms: DataFrame, names: DataFrame, index: DataFrame, key: str = "product_id",
               name: str = "name") -> DataFrame:
    """Pairs (term, ``key``) of every distinct term and every name that contains it, ignoring case.

    ``terms`` has a column ``term``; terms come back in lower case, and null and
    empty ones find nothing.  ``index`` holds the ``name_pieces`` of ``names``,
    whose keys must be unique.
    """
    wanted = terms.select(F.lower("term").alias("term")).filter("term <> ''").distinct()
    own = F.when(F.length("term") < PIECE_CHARS, F.array("term")).otherwise(_pieces(F.col("term"), PIECE_CHARS))
    keys = wanted.select("term", F.explode(F.array_distinct(own)).alias("piece"))
    sizes = (index.join(keys.select("piece").distinct(), "piece", "left_semi")
             .groupBy("piece").agg(F.count(F.lit(1)).alias("size")))
    # A piece that no name has comes first, and then the term finds nothing.
    rarest = keys.join(sizes, "piece", "left").groupBy("term").agg(
        F.min(F.struct(F.coalesce("size", F.lit(0)).alias("size"), "piece")).alias("best"))
    found = index.join(rarest.select("term", F.col("best.piece").alias("piece")), "piece")
    return (found.join(names.select(key, F.lower(name).alias("text")), key)
            .filter(F.contains("text", "term")).select("term", key))
