"""Hourly throughput and per-asset metrics of the ledger read as a stream.

Hour label ``t`` covers ``[t - 3600, t)``. It closes once a row with ``timestamp >= t +
delay`` has arrived; it is then emitted once and never updated, and its rows arriving
later are not counted. Whether an hour is open is decided by the rows of earlier
triggers, so all rows that share a trigger with the first one closing their hour count.

A transaction counts in the hour of its kept copy (`ledger.keep_copies`), even where its
other copies carry other times and arrive long after that hour closed: a watermark would
have forgotten the transaction by then. What is open is therefore kept in small tables: every
batch writes the partial sums of the hours still open after it and the newest time seen,
and starts from those of the batch before. A batch run again writes its own folders anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally import schemas
from chaintally.config import DEFAULT, HOUR, ChainConfig
from chaintally.functions.columns import hour_label
from chaintally.operators.hours import label_range
from chaintally.plans.sinks import read_or_empty
from chaintally.streaming.common import start, write_batch
from chaintally.streaming.ledger import keep_copies

_SUMS = "asset_id long, timestamp long, count long, amount decimal(38,0), close_amount decimal(38,0)"


def _of_batch(spark: SparkSession, out_dir: str, name: str, batch_id: int, schema: str) -> DataFrame:
    return read_or_empty(spark, os.path.join(out_dir, name, f"batch_id={batch_id}"), schema)


def hourly_batch(batch: DataFrame, batch_id: int, out_dir: str, delay: int = 0, cfg: ChainConfig = DEFAULT) -> None:
    """Count one micro-batch and emit the hours that it closes."""
    spark, t = batch.sparkSession, F.col("timestamp")
    before = _of_batch(spark, out_dir, "newest", batch_id - 1, "newest long").first()
    before = before[0] if before else 0
    # A copy that replaces another was counted when that one arrived.
    rows = keep_copies(batch, batch_id, os.path.join(out_dir, "kept"), cfg)
    kept = rows.where("not replaces")
    newest = max(before, kept.agg(F.max(t)).first()[0] or 0)

    new = kept.where(t >= cfg.first_label - HOUR).withColumn("timestamp", hour_label(t)).where(t > before - delay)
    new = new.select("asset_id", t, F.lit(1).cast("long").alias("count"), F.col("amount").cast("decimal(38,0)"), F.col("close_amount").cast("decimal(38,0)"))
    sums = _of_batch(spark, out_dir, "open", batch_id - 1, _SUMS).unionByName(new).groupBy("asset_id", "timestamp").agg(
        *(F.sum(c).alias(c) for c in ("count", "amount", "close_amount")))
    write_batch(sums.where(t > newest - delay), os.path.join(out_dir, "open"), batch_id)
    write_batch(sums.where(t <= newest - delay), os.path.join(out_dir, "hours"), batch_id)
    write_batch(spark.range(1).select(F.lit(newest).cast("long").alias("newest")), os.path.join(out_dir, "newest"), batch_id)
    batch.unpersist()


def start_hourly_metrics(stream: DataFrame, out_dir: str, checkpoint: str, delay: int = 0, now: int | None = None,
                         cfg: ChainConfig = DEFAULT, trigger: dict | None = None):
    """Add every closed hour's counts and volumes under ``out_dir`` once."""
    cfg = cfg.with_now(now)
    return start(stream, "hourly_metrics", checkpoint, lambda df, bid: hourly_batch(df, bid, out_dir, delay, cfg), trigger=trigger)


def read_hourly_throughput(spark: SparkSession, out_dir: str, delay: int = 0, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Transactions of every closed hour, 0 where it had none; ``delay`` as the stream was started with."""
    newest = read_or_empty(spark, os.path.join(out_dir, "newest"), "newest long").agg(F.max("newest").alias("newest"))
    closed = newest.select(F.explode(label_range(F.lit(cfg.first_label), F.col("newest") - delay)).alias("timestamp"))
    counts = read_or_empty(spark, os.path.join(out_dir, "hours"), _SUMS).groupBy("timestamp").agg(F.sum("count").alias("tph"))
    return closed.join(counts, "timestamp", "left").select("timestamp", F.coalesce("tph", F.lit(0)).cast("long").alias("tph"))


def read_asset_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """Transactions and volume per asset and closed hour."""
    return read_or_empty(spark, os.path.join(out_dir, "hours"), _SUMS).select(
        "asset_id", "timestamp", "count", (F.col("amount") + F.col("close_amount")).cast(schemas.ASSET_VOLUME).alias("volume"))
