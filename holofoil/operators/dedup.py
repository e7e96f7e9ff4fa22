"""Picking one row per key by an ordering.

``latest_per_key`` and ``earliest_per_key`` are aggregations over a struct
whose leading fields are the ordering columns.  Unlike a window, an
aggregation combines map-side: each task reduces its share of a key to a
single row before the shuffle, so a key holding a large share of all rows
(repeated copies of one document, say) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "__pick"


def pick_struct(order: Sequence[str], payload: Sequence[str]) -> Column:
    """Struct of the ordering columns followed by the payload columns."""
    ordering = [F.col(c).alias(f"__order{i}") for i, c in enumerate(order)]
    return F.struct(*ordering, *[F.col(c).alias(c) for c in payload])


def _per_key(df, keys, order, payload, extra, fn) -> DataFrame:
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    extra = dict(extra or {})
    grouped = df.groupBy(*keys).agg(
        fn(pick_struct(order, payload)).alias(_PICK), *[c.alias(n) for n, c in extra.items()]
    )
    return grouped.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in payload], *extra.keys())


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] | None = None,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per key: the one with the largest ``order`` tuple supplies ``payload``.

    ``extra`` adds further aggregates over each key's rows (counts, say).
    Rows equal in every ordering column are expected to be copies.
    """
    return _per_key(df, keys, order, payload, extra, F.max)


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] | None = None,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per key: the one with the smallest ``order`` tuple supplies ``payload``."""
    return _per_key(df, keys, order, payload, extra, F.min)
