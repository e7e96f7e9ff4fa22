"""Session settings and the shared work folder.

Jobs that must persist intermediate state (stream checkpoints, staged
tables) write below the folder the cluster names in ``spark.checkpoint.dir``.
The library never picks a machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in the library assumes.  Adaptive execution re-plans
# joins at runtime: a join side that measures below the broadcast threshold
# is broadcast, larger sides use a sort-merge join whose skewed partitions
# are split, and small shuffle outputs are coalesced.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "holofoil", conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is absent, because a job that silently fell back
    to a local folder would lose its state when an executor is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/holofoil-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut a DataFrame's lineage by a reliable checkpoint below ``spark.checkpoint.dir``.

    Used where several passes must see exactly the same rows: the
    checkpoint is written once and every later pass reads it back.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
