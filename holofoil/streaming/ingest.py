"""Streaming loads: price history, the products table, and running load counts."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from holofoil.operators.catalog import lift_attributes, attach_set_name
from holofoil.operators.dedup import latest_per_key
from holofoil.operators.history import is_valid_archive_row, normalize_archive
from holofoil.operators.ingest import merge_history
from holofoil.schemas import PRICE_ARCHIVE, PRODUCT_FEED
from holofoil.sources import warehouse

# Products are stored in hash buckets of product_id, so a batch rewrites only
# the buckets it touches.
PRODUCT_BUCKETS = 16
# Log of stream runs: the mark each started with, and whether it came to its end.
RUNS = StructType([StructField("checkpoint", StringType()), StructField("mark", DateType()),
                   StructField("done", BooleanType()), StructField("logged_at", LongType())])


def file_stream(spark: SparkSession, source_dir: str, schema: StructType, file_glob: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_stream(stream: DataFrame, handler, checkpoint_dir: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def log_run(spark: SparkSession, runs_path: str, checkpoint_dir: str, mark, done: bool) -> None:
    row = spark.range(1).select(
        F.lit(checkpoint_dir).alias("checkpoint"), F.lit(mark).cast("date").alias("mark"), F.lit(done).alias("done"),
        F.lit(time.time_ns()).alias("logged_at"))
    warehouse.write_table(warehouse.scan_table(spark, runs_path, RUNS).unionByName(row).coalesce(1), runs_path)


def start_run(spark: SparkSession, runs_path: str, checkpoint_dir: str, history_path: str):
    """The high-water mark of this checkpoint's unfinished run, or of the stored history for a new run."""
    runs = warehouse.scan_table(spark, runs_path, RUNS).filter(F.col("checkpoint") == checkpoint_dir)
    last = runs.orderBy(F.col("logged_at").desc()).first()
    if last is not None and not last["done"]:
        return last["mark"]
    mark = warehouse.scan_history(spark, history_path).agg(F.max("date")).first()[0]
    log_run(spark, runs_path, checkpoint_dir, mark, done=False)
    return mark


def ingest_stream(spark: SparkSession, source_dir: str, warehouse_dir: str, checkpoint_dir: str,
                  file_glob: str = "*.parquet", max_files_per_trigger: int | None = None, backfill: bool = False) -> str:
    """Load newly landed archive files into ``<warehouse_dir>/history``; return its path.

    The high-water mark is read once when a run starts: rows of dates at
    or before it are consumed but not loaded, unless ``backfill`` is set.  It is logged in
    ``<warehouse_dir>/runs``, so a run that was stopped goes on with its own mark
    and not with one from its half-loaded history.  Each batch is validated,
    normalized and merged with the stored rows of its dates (latest
    landed_at, then highest pos, wins), staged, then published by dynamic
    partition overwrite.  Rejected rows go to ``<warehouse_dir>/rejects``,
    one folder per batch, so a replayed batch replaces its own rejects.
    """
    history_path = f"{warehouse_dir}/history"
    runs_path = f"{warehouse_dir}/runs"
    mark = None if backfill else start_run(spark, runs_path, checkpoint_dir, history_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rejects = batch.filter(~is_valid_archive_row()).withColumn("batch_id", F.lit(batch_id))
        rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch_id").parquet(f"{warehouse_dir}/rejects")
        rows = normalize_archive(batch)
        if mark is not None:
            rows = rows.filter(F.col("date") > F.lit(mark))
        merged = merge_history(warehouse.scan_history(session, history_path), rows)
        staged = f"{warehouse_dir}/staging/history-{batch_id}-{uuid.uuid4().hex[:12]}"
        warehouse.write_history(merged, staged, dealt=True)
        warehouse.write_history(warehouse.scan_history(session, staged), history_path, dealt=True)

    run_stream(file_stream(spark, source_dir, PRICE_ARCHIVE, file_glob, max_files_per_trigger), upsert, checkpoint_dir)
    if not backfill:
        log_run(spark, runs_path, checkpoint_dir, mark, done=True)
    return history_path


def stream_catalog(spark: SparkSession, source_dir: str, groups: DataFrame, table_dir: str, checkpoint_dir: str,
                   file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> str:
    """Upsert newly landed catalog rows into the products table at ``table_dir``.

    A stored product is replaced only by a listing with a later
    (fetched_at, pos), so arrival order does not change the result.
    """
    stored_cols = ["product_id", "group_id", "name", "set_name", "number", "rarity", "fetched_at", "pos", "bucket"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        newest = latest_per_key(batch, ["product_id"], ["fetched_at", "pos"],
                                ["group_id", "name", "extended_data", "fetched_at", "pos"])
        rows = attach_set_name(lift_attributes(newest), groups).withColumn(
            "bucket", F.pmod(F.xxhash64("product_id"), F.lit(PRODUCT_BUCKETS)).cast("int")).select(*stored_cols)
        try:
            stored = session.read.parquet(table_dir).select(*stored_cols)
            touched = rows.select("bucket").distinct()
            stored = stored.join(F.broadcast(touched), "bucket", "left_semi").select(*stored_cols)
            rows = stored.unionByName(rows)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
        merged = latest_per_key(rows, ["product_id"], ["fetched_at", "pos"],
                                [c for c in stored_cols if c != "product_id"]).select(*stored_cols)
        staged = f"{table_dir}.staging/{batch_id}-{uuid.uuid4().hex[:12]}"
        merged.write.mode("overwrite").partitionBy("bucket").parquet(staged)
        session.read.parquet(staged).select(*stored_cols).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table_dir)

    run_stream(file_stream(spark, source_dir, PRODUCT_FEED, file_glob, max_files_per_trigger), upsert, checkpoint_dir)
    return table_dir


def stream_load_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> str:
    """Keep a running row count per (archive_date, group_dir) as archive files land.

    The counts live in the stream's state store; every batch emits the keys
    it changed with their full counts, which replace the stored rows of
    those keys.  No row is dropped for lateness.
    """
    counts = file_stream(spark, source_dir, PRICE_ARCHIVE, file_glob, max_files_per_trigger).groupBy(
        "archive_date", "group_dir").agg(F.count(F.lit(1)).alias("rows"))
    cols = ["archive_date", "group_dir", "rows"]

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        updated = batch.select(*cols)
        try:
            stored = session.read.parquet(table_dir).select(*cols)
            touched = updated.select("archive_date").distinct()
            kept = stored.join(F.broadcast(touched), "archive_date", "left_semi").join(
                updated.select("archive_date", "group_dir"), ["archive_date", "group_dir"], "left_anti")
            updated = kept.unionByName(updated)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
        staged = f"{table_dir}.staging/{batch_id}-{uuid.uuid4().hex[:12]}"
        updated.write.mode("overwrite").partitionBy("archive_date").parquet(staged)
        session.read.parquet(staged).select(*cols).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("archive_date").parquet(table_dir)

    run_stream(counts, publish, checkpoint_dir, output_mode="update")
    return table_dir
