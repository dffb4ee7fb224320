"""Loading the input tables and choosing where jobs write.

Every table is one Parquet file or folder named ``<name>.parquet`` under a data
folder the caller passes in.  Jobs that write (store rewrites, streams) put
their output in a fresh folder under the session's ``spark.checkpoint.dir``:
that setting names storage every executor can reach.  Only a local session
without that setting gets a temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ITEM_FIELDS = ("obj_type", "catalog", "namespace", "table_name", "column_name",
               "data_type", "description", "source_ref")
HIT_FIELDS = ITEM_FIELDS[:-1]

ITEM_SCHEMA = ", ".join(f"{f} string" for f in ITEM_FIELDS)
TEXTS_SCHEMA = "text_id bigint, " + ITEM_SCHEMA
VECTORS_SCHEMA = "text_id bigint, model string, dims int, embedding array<float>"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table by name from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def at_or_after(table: DataFrame, column: str, moment: str) -> Column:
    """Whether the times in ``column`` are at or after ``moment``, given in UTC whatever the session's time zone."""
    return F.col(column) >= F.lit(f"{moment}+00:00").cast(table.schema[column].dataType)


def utc_month(table: DataFrame, column: str) -> Column:
    """The first day of the month of each time in ``column``, in UTC whatever the session's time zone."""
    time = F.col(column)
    if table.schema[column].dataType.typeName() == "timestamp":
        time = F.to_utc_timestamp(time, F.current_timezone())
    return F.trunc(time.cast("date"), "month")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir`` of the session.

    The session's checkpoint folder (set with ``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``) is used.  A local session without one
    gets a temporary folder, registered as its checkpoint folder.  A cluster
    session without one is an error, since a machine-local folder is
    invisible to other executors.
    """
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None)
    jdir = sc._jsc.sc().getCheckpointDir()
    current = jdir.get() if jdir.isDefined() else None
    if current:
        return current
    if not conf:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        conf = tempfile.mkdtemp(prefix="catalog-search-")
    sc.setCheckpointDir(conf)
    jdir = sc._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else conf


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path`` (local path or any Hadoop URI), and the path on it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` (local path or any Hadoop URI) exists."""
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` (local path or any Hadoop URI) is a folder."""
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write was completed, not stopped halfway."""
    fs, hpath = hadoop_path(spark, os.path.join(pattern, "_SUCCESS"))
    return [str(s.getPath().getParent().toString()) for s in fs.globStatus(hpath) or []]


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, for one run of one job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Unlike a checkpoint, the result has no partitioning of its own, so a later
    join shuffles it and Spark can split a key that many rows share.
    """
    path = new_output_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
