"""Streaming jobs run over the landed folder: each run takes what is new and stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from holofoil.schemas import HISTORY_COLUMNS, PRODUCT_COLUMNS
from holofoil.session import fresh_work_dir
from holofoil.sources import warehouse
from holofoil.sources.tables import read_table
from holofoil.streaming import ingest as streams

COUNTS = StructType([StructField("group_dir", StringType()), StructField("rows", LongType()),
                     StructField("archive_date", DateType())])


def _landing(spark: SparkSession, root: str, table: str) -> tuple[str, str]:
    """The folder and file pattern to stream a table from.

    A table is a folder of part files, streamed by its own path, or one file,
    which only its parent folder can be streamed for.
    """
    name = f"{table}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return (f"{root}/{name}", "*.parquet") if files.getFileStatus(path).isDirectory() else (root, name)


def ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed price archive into a fresh history table and return it."""
    work = fresh_work_dir(spark, "ingest-stream")
    landing, pattern = _landing(spark, root, "price_archive")
    path = streams.ingest_stream(spark, landing, f"{work}/warehouse", f"{work}/checkpoint", pattern)
    return warehouse.scan_history(spark, path).select(*HISTORY_COLUMNS)


def stream_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed catalog feed into a fresh products table and return it."""
    work = fresh_work_dir(spark, "stream-catalog")
    landing, pattern = _landing(spark, root, "product_feed")
    path = streams.stream_catalog(spark, landing, read_table(spark, root, "card_groups"), f"{work}/products",
                                  f"{work}/checkpoint", pattern)
    return spark.read.parquet(path).select(*PRODUCT_COLUMNS)


def stream_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed price archive into running per-folder row counts and return them."""
    work = fresh_work_dir(spark, "stream-counts")
    landing, pattern = _landing(spark, root, "price_archive")
    path = streams.stream_load_counts(spark, landing, f"{work}/counts", f"{work}/checkpoint", pattern)
    return spark.read.schema(COUNTS).parquet(path).select("archive_date", "group_dir", F.col("rows").cast("long"))
