"""Streaming raw price documents into the history as their files land."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holofoil.operators.documents import document_rejects, history_of_documents, merge_document_history
from holofoil.sources import warehouse
from holofoil.sources.documents import ARCHIVED_PRICES, CATEGORY, read_bodies
from holofoil.streaming.ingest import log_run, run_stream, start_run

BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


def stream_documents(spark: SparkSession, folder: str, landings: DataFrame, warehouse_dir: str, checkpoint_dir: str,
                     backfill: bool = False, category: int = CATEGORY, max_files_per_trigger: int | None = None) -> str:
    """Load newly landed price documents into ``<warehouse_dir>/history`` and return its path.

    ``landings`` logs the landed files: document_id, path below ``folder`` and landed_at.
    The checkpoint remembers the files taken, so a run without new files changes nothing.
    Each batch is merged with the stored rows of its dates; the listing that landed last
    wins whatever the order of arrival, and rows that a corrected document no longer lists stay.

    With ``backfill``, documents of any date are loaded.  Without it, those of dates at or
    before the latest one stored when the run started are taken but not loaded.  Documents
    that can't be loaded in full are named in ``/skipped``, in one folder per batch; empty
    files are never seen by a file stream.
    """
    folder, history_path, runs_path = folder.rstrip("/"), f"{warehouse_dir}/history", f"{warehouse_dir}/runs"
    mark = None if backfill else start_run(spark, runs_path, checkpoint_dir, history_path)
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session, staging = batch.sparkSession, f"{warehouse_dir}/staging/{batch_id}-{uuid.uuid4().hex[:12]}"
        read_bodies(batch, folder).join(landings.select("document_id", "path", "landed_at"), "path").write.parquet(f"{staging}-read")
        documents = session.read.parquet(f"{staging}-read")
        document_rejects(documents).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{warehouse_dir}/skipped")
        rows = history_of_documents(documents)
        if mark is not None:
            rows = rows.filter(F.col("date") > F.lit(mark))
        warehouse.write_history(merge_document_history(warehouse.scan_history(session, history_path), rows), staging)
        warehouse.write_history(warehouse.scan_history(session, staging), history_path, dealt=True)

    run_stream(reader.load(f"{folder}/{ARCHIVED_PRICES[0]}/{category}/{ARCHIVED_PRICES[1]}"), upsert, checkpoint_dir)
    if not backfill:
        log_run(spark, runs_path, checkpoint_dir, mark, done=True)
    return history_path
