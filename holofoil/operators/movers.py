"""Movers: products whose price changed between two stored dates.

Comparison dates are global and measured from the latest stored date: the
old date is the latest stored date on or before ``latest - days``, else the
earliest stored date.  The dates are resolved first, in one small pass, and
reach the scan as literals (or prune date partitions of a stored history).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holofoil.functions.classify import DEFAULT_ERAS, DEFAULT_TYPES, era, product_type
from holofoil.operators.ranking import row_number_by

# Look-back choices: label and days; "All Time" compares with the earliest date.
TIMEFRAMES = [
    ("1 Day", 1),
    ("7 Days", 7),
    ("30 Days", 30),
    ("90 Days", 90),
    ("1 Year", 365),
    ("All Time", None),
]

# Price sources: label and the history column it compares.
SOURCES = [
    ("market", "market_price"),
    ("low", "low_price"),
    ("direct_low", "direct_low_price"),
]

# Sort modes: label, the change column, and whether larger comes first.
SORT_MODES = [
    ("dollar_gain", "dollar_change", True),
    ("percent_gain", "percent_change", True),
    ("dollar_drop", "dollar_change", False),
    ("percent_drop", "percent_change", False),
]


@dataclass(frozen=True)
class MoverParams:
    """Thresholds and segments of a movers query; defaults are the dashboard's."""

    days: int | None = 30
    price_column: str = "market_price"
    min_current: float = 10.0
    max_previous: float = 0.0
    min_percent: float = 10.0
    types: list = field(default_factory=lambda: list(DEFAULT_TYPES))
    eras: list = field(default_factory=lambda: list(DEFAULT_ERAS))


class ComparisonDates:
    """The latest stored date, look-back dates and the date count, as literal columns.

    ``dated`` is any table with one or more rows per stored ``date``.  Its
    distinct dates, one per calendar day, are read once; later scans then
    filter by literals, which prune files and date partitions.
    """

    def __init__(self, dated: DataFrame):
        self.stored = sorted(r["date"] for r in dated.select("date").distinct().collect())
        self.latest = self._lit(self.stored[-1] if self.stored else None)
        self.count = F.lit(len(self.stored))

    @staticmethod
    def _lit(day) -> Column:
        return F.lit(day).cast("date")

    def old_date(self, days: int | None) -> Column:
        """The latest date at least ``days`` before the latest one, else the earliest."""
        if not self.stored:
            return self._lit(None)
        limit = self.stored[0] if days is None else self.stored[-1] - dt.timedelta(days=days)
        return self._lit(max((d for d in self.stored if d <= limit), default=self.stored[0]))

    def enough(self) -> Column:
        """True when at least two dates are stored."""
        return F.lit(len(self.stored) >= 2)


def comparison_dates(history: DataFrame) -> DataFrame:
    """One row per look-back choice: timeframe, days, new_date, old_date."""
    dates = history.select("date").distinct()
    latest = dates.select(F.max("date")).scalar()
    aggs = [F.max("date").alias("new_date"), F.min("date").alias("earliest"), F.count(F.lit(1)).alias("n")]
    for i, (_, days) in enumerate(TIMEFRAMES):
        if days is not None:
            aggs.append(F.max(F.when(F.col("date") <= F.date_sub(latest, days), F.col("date"))).alias(f"d{i}"))
    summary = dates.agg(*aggs).filter(F.col("n") >= 2)
    rows = []
    for i, (label, days) in enumerate(TIMEFRAMES):
        old = F.col("earliest") if days is None else F.coalesce(F.col(f"d{i}"), F.col("earliest"))
        rows.append(F.struct(F.lit(label).alias("timeframe"), F.lit(days).cast("int").alias("days"),
                             F.col("new_date"), old.alias("old_date")))
    return summary.select(F.explode(F.array(*rows)).alias("t")).select("t.*")


def pair_prices(history: DataFrame, old_date: Column, new_date: Column, price_column: str = "market_price",
                enough: Column | None = None) -> DataFrame:
    """Inner self-join of the two dates on (product_id, finish).

    Gives product_id, finish, old_price, current_price, dollar_change and
    percent_change, with nulls kept: the change is null when either price
    is, and the percent also when the old price is 0.
    """
    both = history.filter((F.col("date") == old_date) | (F.col("date") == new_date))
    if enough is not None:
        both = both.filter(enough)
    new_side = both.filter(F.col("date") == new_date).select(
        "product_id", "finish", F.col(price_column).alias("current_price")
    )
    old_side = both.filter(F.col("date") == old_date).select(
        "product_id", "finish", F.col(price_column).alias("old_price")
    )
    pairs = new_side.join(old_side, ["product_id", "finish"])
    return with_change(pairs, "old_price", "current_price")


def with_change(df: DataFrame, old: str, new: str) -> DataFrame:
    """Add dollar_change = new - old and percent_change = ((new - old) / old) * 100."""
    diff = F.col(new) - F.col(old)
    return df.withColumns(
        {
            "dollar_change": diff,
            "percent_change": F.try_divide(diff, F.col(old)) * F.lit(100.0),
        }
    )


def price_bounds(min_current: float, max_previous: float) -> Column:
    """Both prices present, old above 0, current at least ``min_current``;
    old at most ``max_previous`` only when that is above 0."""
    cond = (
        F.col("old_price").isNotNull()
        & F.col("current_price").isNotNull()
        & (F.col("old_price") > 0)
        & (F.col("current_price") >= F.lit(float(min_current)))
    )
    if max_previous and max_previous > 0:
        cond = cond & (F.col("old_price") <= F.lit(float(max_previous)))
    return cond


def min_move(min_percent: float) -> Column:
    """abs(percent_change) >= min_percent, rises and falls alike."""
    return F.abs(F.col("percent_change")) >= F.lit(float(min_percent))


def attach_catalog(df: DataFrame, products: DataFrame) -> DataFrame:
    """Left join catalog text by product_id and classify type and era.

    Uncatalogued products keep null text, which classifies as a Single of
    the Other/Promo era.
    """
    catalog = products.select("product_id", "name", "set_name", "number", "rarity")
    return df.join(catalog, "product_id", "left").withColumns(
        {
            "product_type": product_type("name", "number", "rarity"),
            "era": era("set_name"),
        }
    )


def in_segments(types, eras) -> Column:
    """Product type and era both chosen; an empty choice keeps nothing."""
    if not types or not eras:
        return F.lit(False)
    return F.col("product_type").isin(list(types)) & F.col("era").isin(list(eras))


def filtered_movers(history: DataFrame, products: DataFrame, params: MoverParams = MoverParams(),
                    dates: ComparisonDates | None = None) -> DataFrame:
    """Movers before ranking, with old_date and new_date attached."""
    dates = dates or ComparisonDates(history)
    old, new = dates.old_date(params.days), dates.latest
    pairs = pair_prices(history, old, new, params.price_column, enough=dates.enough())
    kept = pairs.filter(price_bounds(params.min_current, params.max_previous) & min_move(params.min_percent))
    classified = attach_catalog(kept, products).filter(in_segments(params.types, params.eras))
    return classified.withColumns({"old_date": old, "new_date": new})


def rank_movers(df: DataFrame, column: str = "dollar_change", descending: bool = True, name: str = "rank") -> DataFrame:
    """Number rows by a change column, ties broken by product_id, then finish."""
    c = F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_last()
    return row_number_by(df, [c, F.col("product_id").asc(), F.col("finish").asc()], name)


def movers(history: DataFrame, products: DataFrame, params: MoverParams = MoverParams(),
           dates: ComparisonDates | None = None) -> DataFrame:
    """Ranked movers: rank 1 is the largest dollar change."""
    return rank_movers(filtered_movers(history, products, params, dates))


MOVER_COLUMNS = [
    "rank", "product_id", "finish", "name", "set_name", "number", "rarity", "product_type", "era",
    "old_date", "new_date", "old_price", "current_price", "dollar_change", "percent_change",
]
