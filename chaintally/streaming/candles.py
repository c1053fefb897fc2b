"""The candle table kept current from saved price pages read as a stream.

Pages overlap and some are fetched more than once; a candle is kept once, from
the page fetched last, as in the batch price job. Each micro-batch parses its
pages (failed pages and empty histories give nothing, bodies that do not parse
go to the quarantine) and stores its candles with their ``fetched_at``; the
table is the latest fetch per ``(pair, timestamp)`` over the stored batches,
so page order does not matter and a replayed page adds no second candle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.plans.sinks import table_exists
from chaintally.sources.prices import candle_rows, parse_price_pages
from chaintally.streaming.common import start, write_batch

CANDLE = ("low", "high", "open", "close", "volume")


def candles_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    parsed = parse_price_pages(batch)
    write_batch(parsed.quarantine, os.path.join(out_dir, "quarantine"), batch_id)
    latest = candle_rows(batch).groupBy("pair", "timestamp").agg(
        F.max(F.struct("fetched_at", *CANDLE)).alias("c")
    ).select("pair", "timestamp", "c.*")
    write_batch(latest, os.path.join(out_dir, "candles"), batch_id)


def start_price_candles(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    return start(stream, "price_candles", checkpoint, lambda df, bid: candles_batch(df, bid, out_dir),
                 trigger=trigger)


def read_candles(spark: SparkSession, out_dir: str) -> DataFrame:
    """One candle per ``(pair, timestamp)``: the one fetched last."""
    path = os.path.join(out_dir, "candles")
    if not table_exists(spark, path):
        return spark.createDataFrame(
            [], "pair string, timestamp long, low decimal(12,6), high decimal(12,6), open decimal(12,6), "
                "close decimal(12,6), volume decimal(28,6)")
    rows = spark.read.parquet(path)
    return rows.groupBy("pair", "timestamp").agg(
        F.max(F.struct("fetched_at", *CANDLE)).alias("c")
    ).select("pair", "timestamp", *[F.col(f"c.{c}").alias(c) for c in CANDLE])


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "quarantine"))
