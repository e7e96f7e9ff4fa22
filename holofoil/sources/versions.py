"""Stored tables that are replaced as a whole, safely.

A table is a folder.  Every write puts its files into a new folder inside, named after
a growing number, and then creates an empty file of the same name in ``_versions``.
That one step makes the version current.  A write that stops earlier leaves the table
as it was, a DataFrame may read the table that it replaces, and readers of an older
version are not disturbed, because no file is ever changed or removed.

One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

POINTERS = "_versions"


def _store(spark: SparkSession, path: str):
    """The path and its file system, as Spark itself would reach them."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    found, store = _store(spark, path)
    return store.exists(found)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``."""
    found, store = _store(spark, path)
    return [f.getPath().getName() for f in store.listStatus(found) if f.isDirectory()] if store.exists(found) else []


def versions(spark: SparkSession, path: str) -> list[str]:
    """Names of all complete versions, oldest first."""
    folder, store = _store(spark, f"{path}/{POINTERS}")
    return sorted(f.getPath().getName() for f in store.listStatus(folder)) if store.exists(folder) else []


def read_current(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The current version, or None if nothing was ever published at ``path``."""
    known, reader = versions(spark, path), spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path}/{known[-1]}") if known else None


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Store ``rows`` as the new version of the table at ``path`` and return the stored rows."""
    spark = rows.sparkSession
    known = versions(spark, path)
    number = int(known[-1].split("-")[0]) + 1 if known else 1
    name = f"{number:012d}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{path}/{name}")
    pointer, store = _store(spark, f"{path}/{POINTERS}/{name}")
    store.create(pointer, False).close()
    return spark.read.schema(rows.schema).parquet(f"{path}/{name}")
