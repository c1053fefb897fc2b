"""Each address's latest payment balance, kept current from the ledger stream.

The balance state starts from the genesis balances and is upserted by
address: an address takes its latest payment leg by ledger ``index`` (close
beats receiver beats sender within one payment). Because "latest by index"
is an associative, idempotent reduction, the sink stores, per micro-batch,
only the batch's latest leg per address (reduced map-side before the
shuffle, so the hot wallet is one row per partition), and the state is the
reduction of the genesis rows and those per-batch rows. A late row with a
greater index wins whenever it arrives; one with a smaller index never does.
Only the kept copy of a payment has legs (`ledger.keep_copies`). A replayed batch rewrites its own folder, so nothing counts twice, and the
state never expires.

``compact_balances`` folds everything written so far into a snapshot tagged
with the last batch it covers; readers then start from the newest snapshot
and reduce only the batches after it, so reads stay proportional to the
number of addresses plus the recent batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally import schemas
from chaintally.config import DEFAULT, ChainConfig
from chaintally.operators.legs import latest_balances
from chaintally.plans.sinks import table_exists
from chaintally.streaming.common import current, start, write_batch
from chaintally.streaming.ledger import keep_copies

COLUMNS = ("address", "index", "timestamp", "txid", "balance")


def batch_latest(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Latest leg per address among ledger rows, with its within-payment rank."""
    latest = latest_balances(rows, accounts)
    rank = F.when(F.col("role") == "close", 3).when(F.col("role") == "receiver", 2).otherwise(1)
    return latest.select(*COLUMNS, rank.alias("rank"))


def balances_batch(batch: DataFrame, batch_id: int, accounts: DataFrame, out_dir: str, cfg: ChainConfig) -> None:
    """Write the latest legs of the kept copies in one micro-batch."""
    kept = keep_copies(batch, batch_id, os.path.join(out_dir, "kept"), cfg)
    write_batch(batch_latest(kept, accounts), os.path.join(out_dir, "changes"), batch_id)
    batch.unpersist()


def start_balances(stream: DataFrame, accounts: DataFrame | Callable[[], DataFrame], out_dir: str, checkpoint: str,
                   now: int | None = None, cfg: ChainConfig = DEFAULT, trigger: dict | None = None):
    """Write each micro-batch's latest legs under ``out_dir/changes``.

    Give ``accounts`` as a function that reads the table, so that accounts opened while
    the stream runs are known; an account must be stored before its first payment.
    """
    cfg = cfg.with_now(now)
    return start(stream, "balances", checkpoint,
                 lambda df, bid: balances_batch(df, bid, current(accounts), out_dir, cfg), trigger=trigger)


def _newest_snapshot(spark: SparkSession, out_dir: str):
    path = os.path.join(out_dir, "snapshots")
    if not table_exists(spark, path):
        return None, None
    snaps = spark.read.parquet(path)
    through = snaps.agg(F.max("through")).first()[0]
    if through is None:
        return None, None
    return snaps.where(F.col("through") == through).drop("through"), through


def _fold(spark: SparkSession, out_dir: str, genesis: DataFrame, upto: int | None = None) -> DataFrame:
    """Newest snapshot (or genesis) plus the batches after it, up to ``upto``, reduced per address."""
    snap, through = _newest_snapshot(spark, out_dir)
    rows = genesis.select(*COLUMNS, F.lit(0).alias("rank")) if snap is None else snap.select(*COLUMNS, "rank")
    changes = os.path.join(out_dir, "changes")
    if table_exists(spark, changes):
        recent = spark.read.parquet(changes)
        if through is not None:
            recent = recent.where(F.col("batch_id") > through)
        if upto is not None:
            recent = recent.where(F.col("batch_id") <= upto)
        rows = rows.unionByName(recent.select(*COLUMNS, "rank"))
    v = F.struct("index", "rank", "timestamp", "txid", "balance")
    return rows.groupBy("address").agg(F.max(v).alias("v")).select("address", "v.*")


def read_balances(spark: SparkSession, out_dir: str, genesis: DataFrame) -> DataFrame:
    """The balance state: genesis rows (or the newest snapshot) upserted with the legs written since."""
    return _fold(spark, out_dir, genesis).select(
        "address", F.col("index").cast("long"), F.col("timestamp").cast("long"), "txid",
        F.col("balance").cast(schemas.BASE), "rank",
    )


def compact_balances(spark: SparkSession, out_dir: str, genesis: DataFrame) -> int | None:
    """Write the current state as a snapshot covering every batch so far; returns that batch id.

    Safe to run while the stream runs: batches written after the snapshot's
    last batch are still read on top of it. Older snapshots and batches are
    left in place for the caller to expire.
    """
    changes = os.path.join(out_dir, "changes")
    if not table_exists(spark, changes):
        return None
    through = spark.read.parquet(changes).agg(F.max("batch_id")).first()[0]
    if through is None:
        return None
    state = _fold(spark, out_dir, genesis, upto=through)
    state.write.mode("overwrite").parquet(os.path.join(out_dir, "snapshots", f"through={through}"))
    return through
