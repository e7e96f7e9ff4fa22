"""CSV lists: written with a header, read back exactly with an explicit schema.

Spark's CSV defaults lose information on a round trip: both ``''`` and null
read back as null, and leading or trailing spaces are trimmed on write.
The options below keep every text value: ``''`` is written as ``""`` and
read back as ``''``, a null is written as an empty field and read back as
null, spaces, quotes, commas and line breaks survive.  The reader treats
only a NUL character as the null marker, which list text never contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_WRITE_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "emptyValue": "",
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with the rows of ``df`` as CSV with a header row.

    The whole folder is replaced, partitions that ``df`` lacks included.
    """
    writer = df.write.mode("overwrite").options(**_WRITE_OPTIONS).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV written by :func:`write_csv`; an absent path gives an empty table."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
