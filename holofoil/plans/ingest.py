"""Import jobs: loading the price archive into the warehouse and auditing the archive."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from holofoil.operators import ingest as ing
from holofoil.plans.common import (
    FIRST_ARCHIVE_DATE,
    HISTORY_SQL,
    IMPORTED_CATALOG_SQL,
    imported_catalog,
    landed_history,
)
from holofoil.schemas import HISTORY_COLUMNS, PRODUCT_COLUMNS
from holofoil.session import fresh_work_dir
from holofoil.sources import warehouse
from holofoil.sources.tables import read_table


def last_archive_date(spark: SparkSession, root: str) -> dt.date:
    """The newest landed archive date, up to which imports and audits look by default."""
    return read_table(spark, root, "price_archive").agg(F.max("archive_date")).first()[0] or FIRST_ARCHIVE_DATE



# History as staged: with the number of listings behind each row, and the publishing step.
STAGED_HISTORY = StructType([*warehouse.STORED_HISTORY, StructField("listings", LongType()), StructField("step", IntegerType())])
# Steps that an import has begun but not finished: "history" for a date that may be stored in part, "catalog" if the
# catalogs of new groups are still to be stored.
OPEN_STEPS = StructType([StructField("step", StringType()), StructField("date", DateType())])
# History is published in steps of so many calendar days.
DAYS_PER_STEP = 200


@dataclass
class ImportResult:
    """What one import run did: the dates it loaded and its per-date counts."""

    history_path: str
    products_path: str
    loaded_dates: list
    load_counts: DataFrame
    rejects: DataFrame
    stats: DataFrame


def note_open_steps(spark: SparkSession, warehouse_dir: str, dates: Iterable[dt.date], catalog: bool) -> None:
    """Store what is left to do, in place of what was noted before."""
    steps = [("history", day) for day in sorted(dates)] + [("catalog", None)] * catalog
    rows = F.array(*[F.struct(F.lit(step).alias("step"), F.lit(day).cast("date").alias("date")) for step, day in steps])
    noted = spark.range(0, 1, 1, 1).select(F.inline(rows)) if steps else spark.createDataFrame([], OPEN_STEPS)
    warehouse.write_table(noted, f"{warehouse_dir}/open-steps")


def open_steps(spark: SparkSession, warehouse_dir: str) -> tuple[set[dt.date], bool]:
    """Dates that a stopped import may have stored in part, and whether its catalog step is still due."""
    rows = warehouse.scan_table(spark, f"{warehouse_dir}/open-steps", OPEN_STEPS).collect()
    return {r["date"] for r in rows if r["step"] == "history"}, any(r["step"] == "catalog" for r in rows)


def run_import(
    spark: SparkSession,
    archive: DataFrame,
    feed: DataFrame,
    groups: DataFrame,
    warehouse_dir: str,
    as_of: dt.date,
    first_date: dt.date = FIRST_ARCHIVE_DATE,
    backfill: bool = False,
    refresh_catalog: bool = False,
    days_per_step: int = DAYS_PER_STEP,
) -> ImportResult:
    """Load pending archive dates into ``<warehouse_dir>/history`` and their catalogs into ``/products``.

    Only the pending days are read from the archive; their rows are
    de-duplicated in one shuffle, staged, and published as date partitions, oldest
    first, in steps of ``days_per_step`` days.  Then the catalog of every group seen for
    the first time is added.  A rerun with the same ``as_of`` finds nothing pending and
    writes nothing.

    Each step is noted in ``/open-steps`` before it begins.  After a stop, the next run
    loads the dates of the unfinished step again, goes on with later ones and completes the
    catalog.  Dates that were stored whole are left as they are.
    """
    history_path = f"{warehouse_dir}/history"
    products_path = f"{warehouse_dir}/products"
    unfinished, catalog_due = open_steps(spark, warehouse_dir)
    stopped = catalog_due
    stored = warehouse.dates_table(spark, [day for day in warehouse.stored_dates(spark, history_path) if day not in unfinished])
    pending = {r["date"] for r in ing.pending_dates(stored, as_of, first_date, backfill=backfill).collect()}
    days = sorted(pending | {day for day in unfinished if day <= as_of})
    # Stage the de-duplicated batch once; the publishing steps, the counts
    # and the catalog all read the staged files.
    staging = f"{warehouse_dir}/staging/{uuid.uuid4().hex[:12]}"
    step = F.floor(F.datediff("date", F.lit(days[0] if days else as_of)) / days_per_step).cast("int")
    ing.counted_history(ing.archive_rows_of(archive, days)).withColumn("step", step).write.partitionBy("step").parquet(staging)
    batch = spark.read.schema(STAGED_HISTORY).parquet(staging)
    steps: dict[int, list] = {}
    for row in batch.select("step", "date").distinct().orderBy("date").collect():
        steps.setdefault(row["step"], []).append(row["date"])
    loaded = [day for dates in steps.values() for day in dates]
    for number, dates in steps.items():
        note_open_steps(spark, warehouse_dir, unfinished | set(dates), catalog=True)
        warehouse.write_history(batch.filter(F.col("step") == number), history_path)
        unfinished -= set(dates)
    if loaded:
        note_open_steps(spark, warehouse_dir, unfinished, catalog=True)
    if loaded or stopped:
        products = warehouse.scan_products(spark, products_path)
        # After a stop, groups of dates stored by the earlier run may lack their catalog too.
        seen = warehouse.scan_history(spark, history_path) if stopped else batch
        warehouse.write_table(ing.updated_catalog(feed, groups, products, seen, refresh_catalog), products_path)
        note_open_steps(spark, warehouse_dir, unfinished, catalog=False)
    history = warehouse.scan_history(spark, history_path)
    products = warehouse.scan_products(spark, products_path)
    return ImportResult(
        history_path=history_path,
        products_path=products_path,
        loaded_dates=loaded,
        load_counts=batch.groupBy(F.col("date").alias("archive_date")).agg(
            F.sum("listings").alias("rows"), F.count(F.lit(1)).alias("keys")),
        rejects=ing.archive_rejects(archive, first_date, as_of),
        stats=warehouse_totals(history, products),
    )


def product_coverage(history: DataFrame, products: DataFrame) -> DataFrame:
    """Every catalogued product with the number of its history rows and their first and last date."""
    seen = history.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("history_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return products.join(seen, "product_id", "left").select(
        *PRODUCT_COLUMNS, F.coalesce("history_rows", F.lit(0).cast("long")).alias("history_rows"), "first_date", "last_date")


def warehouse_totals(history: DataFrame, products: DataFrame) -> DataFrame:
    """History rows, distinct dates, first and last date, and catalogued products."""
    product_count = products.select(F.count(F.lit(1))).scalar()
    return history.agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.countDistinct("date").alias("dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).select("history_rows", "dates", "first_date", "last_date", product_count.alias("products"))


def import_history(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Load every archived date into a fresh warehouse and return the stored history.

    Rows loaded per date, rejects and totals are stored beside it, below ``reports``.
    """
    folder = fresh_work_dir(spark, "import")
    result = run_import(
        spark,
        read_table(spark, root, "price_archive"),
        read_table(spark, root, "product_feed"),
        read_table(spark, root, "card_groups"),
        folder,
        as_of or last_archive_date(spark, root),
    )
    for name in ("load_counts", "rejects", "stats"):
        warehouse.write_table(getattr(result, name), f"{folder}/reports/{name}")
    return warehouse.scan_history(spark, result.history_path).select(*HISTORY_COLUMNS)


def archive_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Days without any archive, documents in non-numeric folders, rows lacking a product id."""
    return ing.archive_rejects(read_table(spark, root, "price_archive"), FIRST_ARCHIVE_DATE,
                               last_archive_date(spark, root))


def history_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys listed twice on a date with different prices, with the price the history kept."""
    return ing.history_conflicts(read_table(spark, root, "price_archive"))


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded per archive date before de-duplication."""
    return ing.load_counts(read_table(spark, root, "price_archive"))


def warehouse_stats(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Totals an import reports: history rows, dates, first and last date, catalogued products."""
    history = landed_history(spark, root, as_of)
    return warehouse_totals(history, imported_catalog(spark, root, history))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Archive documents that landed more than once for the same date and folder."""
    return ing.duplicate_documents(read_table(spark, root, "price_archive"))


def archive_lateness(spark: SparkSession, root: str) -> DataFrame:
    """How long after its date each archive date landed, flagging late ones."""
    return ing.archive_lateness(read_table(spark, root, "price_archive"))


def replay_daily_imports(spark: SparkSession, root: str, last_run: dt.date | None = None) -> DataFrame:
    """Which archive dates a daily import at 06:00 would load, by default until the day after the newest archive."""
    day = dt.timedelta(days=1)
    schedule = ing.Schedule(first_date=FIRST_ARCHIVE_DATE, first_run=FIRST_ARCHIVE_DATE + day,
                            last_run=last_run or last_archive_date(spark, root) + day)
    return ing.replay_schedule(read_table(spark, root, "price_archive"), schedule)


# Reference SQL (DuckDB) for the import and audit jobs.

_VALID_ROWS_SQL = """valid AS (
  SELECT archive_date, product_id, COALESCE(sub_type_name, '') AS finish, market_price, low_price, direct_low_price,
         landed_at, pos
  FROM price_archive WHERE product_id IS NOT NULL AND regexp_full_match(group_dir, '[0-9]+'))"""

IMPORT_HISTORY_SQL = f"WITH {HISTORY_SQL} SELECT * FROM history"

LOAD_COUNTS_SQL = f"""WITH {_VALID_ROWS_SQL}
SELECT archive_date, COUNT(*) AS rows, COUNT(DISTINCT (product_id, finish)) AS keys FROM valid GROUP BY archive_date"""

WAREHOUSE_STATS_SQL = f"""WITH {HISTORY_SQL}, {IMPORTED_CATALOG_SQL}
SELECT COUNT(*) AS history_rows, COUNT(DISTINCT date) AS dates, MIN(date) AS first_date, MAX(date) AS last_date,
       (SELECT COUNT(*) FROM catalog) AS products FROM history"""

ARCHIVE_REJECTS_SQL = """SELECT 'missing_date' AS kind, CAST(d AS DATE) AS archive_date, CAST(NULL AS VARCHAR) AS group_dir,
       CAST(0 AS BIGINT) AS rows
FROM range(DATE '2024-02-08', DATE '2025-04-01', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT archive_date FROM price_archive)
UNION ALL
SELECT 'bad_folder', archive_date, group_dir, COUNT(*) FROM price_archive
WHERE NOT COALESCE(regexp_full_match(group_dir, '[0-9]+'), false) GROUP BY archive_date, group_dir
UNION ALL
SELECT 'no_product_id', archive_date, group_dir, COUNT(*) FROM price_archive
WHERE regexp_full_match(group_dir, '[0-9]+') AND product_id IS NULL GROUP BY archive_date, group_dir"""

HISTORY_CONFLICTS_SQL = f"""WITH {_VALID_ROWS_SQL},
keyed AS (
  SELECT archive_date AS date, product_id, finish, COUNT(*) AS listed,
         COUNT(DISTINCT (market_price, low_price, direct_low_price)) AS variants,
         arg_max_null(market_price, (landed_at, pos)) AS kept_market_price
  FROM valid GROUP BY archive_date, product_id, finish)
SELECT * FROM keyed WHERE variants >= 2"""

DUPLICATE_DOCUMENTS_SQL = """SELECT archive_date, group_dir, COUNT(DISTINCT landed_at) AS copies,
       MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at, COUNT(*) AS rows
FROM price_archive GROUP BY archive_date, group_dir HAVING COUNT(DISTINCT landed_at) >= 2"""

ARCHIVE_LATENESS_SQL = """SELECT archive_date, MIN(landed_at) AS first_landed_at,
       CAST(date_diff('day', archive_date, CAST(MIN(landed_at) AS DATE)) AS INT) AS lag_days,
       date_diff('day', archive_date, CAST(MIN(landed_at) AS DATE)) > 2 AS late,
       COUNT(DISTINCT group_dir) AS folders
FROM price_archive GROUP BY archive_date"""

INGEST_STREAM_SQL = IMPORT_HISTORY_SQL

STREAM_LOAD_COUNTS_SQL = "SELECT archive_date, group_dir, COUNT(*) AS rows FROM price_archive GROUP BY ALL"
