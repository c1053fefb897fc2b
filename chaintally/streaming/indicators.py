"""The hourly indicator tables kept current from the ledger read as a stream.

Each micro-batch first goes through the streaming clean-ledger sink; then the
hourly job runs over the clean table and appends every hour that has closed
since its last run (an hour closes once the ledger holds a row at or after its
end, and needs a price). The job's keyed appends and its progress record (the
balance metrics table) make each hour written once across batches and
restarts: a batch replayed after a failure rewrites nothing already written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chaintally.config import DEFAULT, ChainConfig
from chaintally.plans.hourly_job import read_output, run_hourly_job
from chaintally.streaming.common import start
from chaintally.streaming.ledger import clean_ledger_batch, read_clean_ledger


def indicators_batch(batch: DataFrame, batch_id: int, base_dir: str, out_dir: str, cfg: ChainConfig) -> None:
    spark = batch.sparkSession
    clean_dir = os.path.join(out_dir, "clean")
    clean_ledger_batch(batch, batch_id, clean_dir, cfg)
    run_hourly_job(spark, base_dir, os.path.join(out_dir, "tables"), cfg=cfg,
                   clean_ledger=read_clean_ledger(spark, clean_dir))


def start_indicator_stream(stream: DataFrame, base_dir: str, out_dir: str, checkpoint: str, now: int | None = None,
                           cfg: ChainConfig = DEFAULT, trigger: dict | None = None):
    """Keep the clean ledger and every hourly table under ``out_dir`` current.

    ``base_dir`` holds the side inputs (accounts, blocks, genesis balances,
    address lists, prices); the ledger comes from ``stream`` only.
    """
    cfg = cfg.with_now(now)
    return start(stream, "hourly_indicators", checkpoint,
                 lambda df, bid: indicators_batch(df, bid, base_dir, out_dir, cfg), trigger=trigger)


def read_indicator_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return read_output(spark, os.path.join(out_dir, "tables"), name)
