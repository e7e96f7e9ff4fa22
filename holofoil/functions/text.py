"""Text helpers: attribute lookup, product keys and literal substring search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = " | "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def attribute(attributes, key: str) -> Column:
    """Value of the first ``{name, value}`` element whose name equals ``key`` exactly.

    Gives ``''`` when the list is null or empty, when no element has that
    name, or when the first such element's value is null.  ``get`` is used
    instead of ``[0]`` because it returns null past the end under ANSI mode.
    """
    first = F.get(F.filter(_col(attributes), lambda e: e["name"] == F.lit(key)), 0)
    return F.coalesce(first["value"], F.lit(""))


def product_key(name, set_name, number, finish) -> Column:
    """The list key: name, set, number and finish joined by ``' | '``, nulls as ``''``.

    Each part is coalesced first because ``concat_ws`` would drop a null slot
    and shift the remaining parts.
    """
    parts = [F.coalesce(_col(c), F.lit("")) for c in (name, set_name, number, finish)]
    return F.concat_ws(KEY_SEPARATOR, *parts)


def contains_ignore_case(text, term: str) -> Column:
    """Literal (not pattern) substring test after lower-casing both sides."""
    return F.lower(_col(text)).contains(F.lower(F.lit(term)))
