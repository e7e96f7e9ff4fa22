"""The warehouse: the price history and the tables around it as Parquet.

Tables other than the history are small enough to be written whole, as versions
(see :mod:`holofoil.sources.versions`).  History is partitioned by date.  Writes
use dynamic partition overwrite, so a job replaces exactly the dates it produced
and leaves every other date untouched.  Rows are range-partitioned on (date,
product_id) before the write: a large date is split over several tasks and every
task writes to few date folders, so files stay few and evenly sized.

A history that is mostly read to compare dates can be laid out in buckets of product
and finish instead (see :func:`bucket_history`).  Each bucket then meets the same bucket of
another date, and joining two dates moves no rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampNTZType

from holofoil.schemas import HISTORY, PRODUCTS
from holofoil.sources.versions import exists, folders, publish, read_current, versions

# History as stored: the table columns plus the provenance of each row's
# winner, so later loads merge with the same rule.
STORED_HISTORY = StructType(
    [f for f in HISTORY.fields if f.name != "date"]
    + [StructField("landed_at", TimestampNTZType(), True), StructField("pos", IntegerType(), True),
       StructField("document_id", LongType(), True), HISTORY["date"]]
)


# What decides the bucket of a row.
BUCKET_KEY = ["product_id", "finish"]


def bucket_history(spark: SparkSession, path: str, buckets: int) -> None:
    """Have all later writes to the history at ``path`` use so many buckets a date.

    Must come before the first rows are stored.  Each date gets one file a bucket, so a
    bucket should hold at least some ten megabytes of a day.  The number is stored beside the
    history, in ``<path>-layout``, where every reader and writer finds it.
    """
    if exists(spark, path):
        raise ValueError(f"{path} already holds rows in another layout")
    publish(spark.range(0, 1, 1, 1).select(F.lit(buckets).alias("buckets")), f"{path}-layout")


def _bucketed_table(spark: SparkSession, path: str) -> str | None:
    """The catalog table over a bucketed history, or None for a history without buckets.

    Only a catalog table tells Spark of the buckets.  It holds no data of its own, so each
    session can make it anew.
    """
    if not versions(spark, f"{path}-layout"):
        return None
    name = f"history_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    if not spark.catalog.tableExists(name):
        buckets = read_current(spark, f"{path}-layout").first()["buckets"]
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORED_HISTORY.fields)
        # The option makes every overwrite replace the written dates only, whatever the session's setting.
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"""CREATE TABLE {name} ({columns}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
                      PARTITIONED BY (date) CLUSTERED BY ({", ".join(BUCKET_KEY)}) INTO {buckets} BUCKETS
                      LOCATION '{location}'""")
    return name


def stored_dates(spark: SparkSession, path: str) -> list[dt.date]:
    """The dates that the history at ``path`` has rows of, from the names of its folders alone."""
    names = (name.removeprefix("date=") for name in folders(spark, path) if name.startswith("date="))
    return sorted(dt.date.fromisoformat(name) for name in names if name[:1].isdigit())


def dates_table(spark: SparkSession, dates: list[dt.date]) -> DataFrame:
    return spark.createDataFrame([(day,) for day in dates], "date date")


def scan_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history, or an empty table when nothing is stored yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], STORED_HISTORY)
    table = _bucketed_table(spark, path)
    if table is None:
        return spark.read.schema(STORED_HISTORY).parquet(path)
    # Dates may have been stored by other sessions since.
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def deal_history(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Range-partition history rows by date and product, as they are stored."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, "date", "product_id")


def write_history(df: DataFrame, path: str, partitions: int | None = None, dealt: bool = False) -> None:
    """Replace the stored dates present in ``df``; other dates stay as they are.

    Rows that are ``dealt`` already (by :func:`deal_history`, or read from files written here)
    are written by the tasks that hold them.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [f.name for f in STORED_HISTORY.fields]
    for c in cols:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(STORED_HISTORY[c].dataType))
    table = _bucketed_table(spark, path)
    if table is not None:
        # All rows of one date and bucket meet in one task, so they make one file.
        buckets = read_current(spark, f"{path}-layout").first()["buckets"]
        bucket = F.pmod(F.hash(*BUCKET_KEY), F.lit(buckets))
        df.select(*cols).repartition(n, "date", bucket).write.insertInto(table, overwrite=True)
        return
    rows = df.select(*cols)
    (
        (rows if dealt else deal_history(rows, n))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def scan_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current version of a stored table, or an empty one with ``schema`` when nothing is stored."""
    found = read_current(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a whole table, which ``df`` may read itself, and return the stored rows."""
    return publish(df, path)


def scan_products(spark: SparkSession, path: str) -> DataFrame:
    return scan_table(spark, path, PRODUCTS)
