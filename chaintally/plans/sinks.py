"""Writing keyed tables.

Plain Parquet has no ``MERGE``, so keyed writes are expressed as anti-joins:
a replayed hour finds its key already present and adds nothing. Every write
goes to a path the caller names; nothing here deletes a path it did not make.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``target`` plus the rows whose key it does not hold yet.

    The row written first for a key always stays; appending the same rows
    again, or in another order, changes nothing.
    """
    fresh = rows.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_absent(spark: SparkSession, path: str, rows: DataFrame, keys: list[str], among=None) -> int:
    """Append to the table at ``path`` only the rows whose key is absent.

    ``among`` is a condition that all ``rows`` meet; rows of the table that do
    not meet it cannot hold their keys and are not read.

    The new rows are computed against the current table and written with a
    plain append, so a retried batch (the same rows again) writes nothing.
    Returns the number of rows appended.
    """
    if table_exists(spark, path):
        current = spark.read.parquet(path)
        current = current if among is None else current.where(among)
        fresh = rows.join(current.select(*keys), keys, "left_anti")
    else:
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path).count()
    # Kept for the count and the write, so the plan above runs once.
    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
    n = fresh.count()
    if n:
        fresh.write.mode("append").parquet(path)
    fresh.unpersist()
    return n


def keep_report(spark: SparkSession, rows: DataFrame, keys: list[str], name: str, out_dir: str | None = None) -> DataFrame:
    """Add the rows of a report whose key is new to the table ``name`` under ``out_dir``, and return the table.

    Without ``out_dir`` the report gets a fresh folder under the session's checkpoint folder.
    """
    path = os.path.join(out_dir or scratch_path(spark, "reports", uuid.uuid4().hex), name)
    append_absent(spark, path, rows, keys)
    return read_or_empty(spark, path, rows.schema)


def write_if_empty(spark: SparkSession, path: str, rows: DataFrame) -> bool:
    """Create the table at ``path`` from ``rows`` only when it has no row yet."""
    if table_exists(spark, path) and spark.read.parquet(path).limit(1).count() > 0:
        return False
    rows.write.mode("append").parquet(path)
    return True


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the session's checkpoint folder, shared by all executors."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return os.path.join(base, *parts)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a checkpoint folder (``spark.checkpoint.dir``, shared by the cluster)
    the rows are written there as Parquet, which survives lost executors, is compressed
    and lets later steps read only their columns. Without one
    the rows are persisted (memory, then disk), and a lost block is recomputed
    from its lineage.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        path = scratch_path(spark, "tables", uuid.uuid4().hex)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def write_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append to (``append``) or replace (``overwrite``) the Parquet table at ``path``."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be append or overwrite, not {mode!r}")
    df.write.mode(mode).parquet(path)


def high_water_mark(spark: SparkSession, path: str, column: str, default=None, schema: str | None = None):
    """The greatest ``column`` of the table at ``path``, or ``default`` when it has no row.

    A job resumes from here: an empty or missing table gives the caller's
    fixed starting point.
    """
    if not table_exists(spark, path):
        return default
    reader = spark.read.schema(schema) if schema else spark.read
    value = reader.parquet(path).agg(F.max(column)).first()[0]
    return default if value is None else value
