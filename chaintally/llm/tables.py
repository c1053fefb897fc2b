"""Reading inputs and keeping intermediate tables where every executor sees them."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from chaintally.plans.sinks import scratch_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under ``spark.checkpoint.dir`` that no other run uses."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later reads come from the files, so a lost executor costs no earlier work.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
