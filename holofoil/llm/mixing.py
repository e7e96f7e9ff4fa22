"""Mixing sources to target weights by temperature.

Each source's share of the tokens is raised to one exponent and the results are
scaled to sum to one.  An exponent of one keeps the shares, zero makes all
sources equal.  The exponent is found by bisection, either for a wanted entropy
of the weights or for the most that any source may be repeated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from holofoil.llm.common import materialize


# Columns that order the rows of a mixed source.
ORDER = {"pass": "int", "block": "long", "block_key": "long"}


def tempered(shares: dict, exponent: float) -> dict:
    """Weights in proportion to ``share ** exponent``."""
    top = max(shares.values())
    raised = {s: (v / top) ** exponent for s, v in shares.items()}
    total = sum(raised.values())
    return {s: v / total for s, v in raised.items()}


def entropy(weights: dict) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def repeats(shares: dict, weights: dict) -> float:
    """Passes over the most repeated source while the least repeated one is read once."""
    ratios = [weights[s] / shares[s] for s in shares]
    return max(ratios) / min(ratios)


def find_exponent(shares: dict, target_entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The smallest exponent in [0, 1] whose weights keep the limits given.

    Both the entropy of the weights and the repetition fall as the exponent
    rises, so each limit is met by halving the range: the entropy comes down to
    ``target_entropy``, and no source is read more than ``max_repeats`` times.
    """
    def within(exponent):
        weights = tempered(shares, exponent)
        return ((target_entropy is None or entropy(weights) <= target_entropy)
                and (max_repeats is None or repeats(shares, weights) <= max_repeats))

    low, high = 0.0, 1.0
    if within(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if within(middle) else (middle, high)
    return high


def source_plan(sizes: dict, budget: int | None = None, target_entropy: float | None = None,
                max_repeats: float | None = 2.0) -> dict:
    """Tokens to draw from each source, from its size in tokens.

    Without a ``budget`` the mix is as small as it can be while every source is
    read in full at least once.
    """
    sizes = {s: n for s, n in sizes.items() if n > 0}
    if not sizes:
        return {}
    total = sum(sizes.values())
    shares = {s: n / total for s, n in sizes.items()}
    weights = tempered(shares, find_exponent(shares, target_entropy, max_repeats))
    if budget is None:
        budget = max(sizes[s] / weights[s] for s in sizes)
        return {s: max(sizes[s], round(weights[s] * budget)) for s in sizes}
    return {s: round(weights[s] * budget) for s in sizes}


def mix_sources(docs: DataFrame, source_column: str = "source", id_column: str = "doc_id", text_column: str = "text",
                seed: int = 0, budget: int | None = None, target_entropy: float | None = None,
                max_repeats: float | None = 2.0, size_column: str | None = None) -> DataFrame:
    """Repeat or thin out documents so that the sources have tempered weights.

    A document's size is the value of ``size_column``, such as its number of
    tokens, or else its length in UTF-8 bytes; one at least.  Every pass
    over a source takes its documents in a new order: keyed hashes deal them
    into blocks, and order them within a block.  Whole passes take all rows; the
    last one stops at the first document that would exceed the source's share of
    the budget.  A null source is a source of its own.  The columns are those of
    ``docs`` and ``pass`` (0, 1, ...), ``block`` and ``block_key``: sorted by
    these three, a source's rows are in the order of its passes.  Repeated rows
    count as often as they occur.

    A source of n documents has about sqrt(n) blocks of sqrt(n) documents.  Only
    the block in which the last pass stops is sorted as one group, so no source,
    however large, meets in one task.
    """
    size = F.greatest(F.coalesce(F.col(size_column) if size_column else F.octet_length(text_column), F.lit(0)), F.lit(1)).cast("long")
    rows = docs.drop(*ORDER).select("*", size.alias("__size"))
    stats = {r[0]: (r[1], r[2]) for r in rows.groupBy(source_column).agg(F.sum("__size"), F.count("*")).collect()}
    plan = source_plan({s: n for s, (n, _) in stats.items()}, budget, target_entropy, max_repeats)
    if not plan:
        return rows.select(*docs.drop(*ORDER).columns, *[F.lit(0).cast(t).alias(c) for c, t in ORDER.items()])
    # One row for each source; their number is bounded by what the driver plans above.
    targets = docs.sparkSession.createDataFrame(
        [(s, plan[s] // n, plan[s] % n, math.isqrt(count)) for s, (n, count) in stats.items()],
        StructType([StructField("__source", docs.schema[source_column].dataType), StructField("__full", LongType()),
                    StructField("__rest", LongType()), StructField("__blocks", LongType())]))

    def key(number: str) -> Column:
        """Deals and orders the documents of one pass; the last pass has the number ``__full``."""
        return F.xxhash64(id_column, F.col(number).cast("long"), F.lit(seed))

    keyed = (rows.join(F.broadcast(targets), F.col(source_column).eqNullSafe(F.col("__source"))).drop("__source")
             .withColumn("__key", key("__full")).withColumn("__block", F.pmod("__key", "__blocks")))
    sums = keyed.groupBy(F.col(source_column).alias("__source"), "__block", "__rest").agg(F.sum("__size").alias("__sum"))
    earlier = Window.partitionBy("__source").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    # The last pass takes whole blocks up to the one that its end falls into: one per source.
    ends = (sums.withColumn("__before", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)))
            .filter("__before <= __rest AND __before + __sum > __rest")
            .select("__source", F.col("__block").alias("__cut"), "__before"))
    dealt = keyed.join(F.broadcast(materialize(ends)), F.col(source_column).eqNullSafe(F.col("__source")))
    order = Window.partitionBy("__source").orderBy("__key", id_column).rowsBetween(Window.unboundedPreceding, 0)
    last = dealt.filter("__block = __cut").withColumn("__fits", F.col("__before") + F.sum("__size").over(order) <= F.col("__rest"))
    whole = dealt.filter("__block <> __cut").withColumn("__fits", F.col("__block") < F.col("__cut"))
    passes = F.col("__full") + F.col("__fits").cast("int")
    return (whole.unionByName(last).withColumn("__passes", passes).filter("__passes > 0")
            .withColumn("pass", F.explode(F.sequence(F.lit(0), (F.col("__passes") - 1).cast("int"))))
            .withColumn("block_key", key("pass")).withColumn("block", F.pmod("block_key", "__blocks"))
            .select(*rows.drop("__size").columns, *ORDER))
