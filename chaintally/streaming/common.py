"""Sources and sink helpers shared by the streaming jobs.

Streams read folders of Parquet files in the order the files arrive (their
modification time), each file once, with progress kept in the query's
checkpoint. Sinks run inside ``foreachBatch`` and write each micro-batch to a
folder named by its batch id with ``overwrite``: when a batch is replayed after
a failure, its folder is rewritten, never appended to twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chaintally import schemas


def file_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def ledger_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The raw transaction log arriving as Parquet files under ``folder``."""
    return file_stream(spark, folder, schemas.LEDGER_TXNS, files_per_trigger)


def price_page_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Saved candle-service pages arriving as Parquet files under ``folder``."""
    return file_stream(spark, folder, schemas.PRICE_PAGES, files_per_trigger)


def current(table: DataFrame | Callable[[], DataFrame]) -> DataFrame:
    """A lookup table as it stands now.

    The files of a DataFrame are listed once, when it is made. A long-running stream is
    given a function that reads the table instead, and each batch then sees its new rows.
    """
    return table() if callable(table) else table


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to ``root/batch_id=<id>``, replacing an earlier attempt."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(os.path.join(root, f"batch_id={batch_id}"))


def start(stream: DataFrame, name: str, checkpoint: str, handler=None, output_mode: str = "append",
          trigger: dict | None = None) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` handler and a checkpoint.

    ``trigger`` takes the keyword of ``DataStreamWriter.trigger``; by default
    the query runs every minute.
    """
    w = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(output_mode)
    w = w.trigger(**(trigger or {"processingTime": "1 minute"}))
    if handler is not None:
        w = w.foreachBatch(handler)
    return w.start()
