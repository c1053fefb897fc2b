"""Flow monitors over the ledger read as a stream.

Every micro-batch is reduced to the kept copies of its transactions (`ledger.keep_copies`),
so a payment delivered again, alike or changed, raises nothing new. Where a batch brings
a copy that was ingested before the one kept so far, whatever came of the other is left
out by the readers.

Exchange inflows: the rows are filtered to large payments (a filter that keeps a tiny
fraction of them) and matched to the exchange list.

Watch-list alerts are defined by ledger order, not arrival order: a late close-out can
make an address tracked before transfers that already arrived. The stream therefore keeps
two small tables, the close-out edges and the transfers above the threshold, and after
each batch that changes the edges derives the tracked set anew (the same semi-naive
fixpoint as the batch job). Both hold a tiny fraction of the ledger, so the work per
batch does not grow with the ledger.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.config import DEFAULT, LARGE_OUTFLOW_COINS, ChainConfig
from chaintally.operators.flows import close_edges, exchange_inflows, inflow_filter, propagate_tracked, tracked_at
from chaintally.operators.legs import accounts_of, native_transfer_filter, native_transfers
from chaintally.plans.sinks import table_exists
from chaintally.streaming.common import current, start, write_batch
from chaintally.streaming.ledger import keep_copies, read_kept, without_replaced

INFLOW_SCHEMA = ("index long, timestamp long, txid string, sender string, receiver string, close string, "
                 "amount decimal(30,6), close_amount decimal(30,6), owner string")


def inflows_batch(batch: DataFrame, batch_id: int, accounts: DataFrame, exchanges: DataFrame, out_dir: str,
                  min_coins: int | None, cfg: ChainConfig) -> None:
    kept = keep_copies(batch, batch_id, os.path.join(out_dir, "kept"), cfg)
    large = kept.where(inflow_filter(0, min_coins, cfg))
    write_batch(exchange_inflows(large, accounts_of(large, accounts), exchanges, 0, min_coins, cfg), os.path.join(out_dir, "alerts"), batch_id)
    batch.unpersist()


def start_exchange_inflows(stream: DataFrame, accounts: DataFrame | Callable[[], DataFrame], exchanges: DataFrame,
                           out_dir: str, checkpoint: str, min_coins: int | None = None, now: int | None = None,
                           cfg: ChainConfig = DEFAULT, trigger: dict | None = None):
    """Keep the alerts current under ``out_dir``; a function as ``accounts`` is read anew for each batch."""
    cfg = cfg.with_now(now)
    return start(stream, "exchange_inflows", checkpoint,
                 lambda df, bid: inflows_batch(df, bid, current(accounts), exchanges, out_dir, min_coins, cfg),
                 trigger=trigger)


def read_inflows(spark: SparkSession, out_dir: str) -> DataFrame:
    table = os.path.join(out_dir, "alerts")
    if not table_exists(spark, table):
        return spark.createDataFrame([], INFLOW_SCHEMA)
    alerts = without_replaced(spark.read.parquet(table), read_kept(spark, os.path.join(out_dir, "kept"), ()))
    return alerts.select(*[f.split()[0] for f in INFLOW_SCHEMA.split(", ")])


def _current(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One of the stream's tables, without what came of replaced copies."""
    return without_replaced(spark.read.parquet(os.path.join(out_dir, name)), read_kept(spark, os.path.join(out_dir, "kept"), ()))


def watchlist_batch(batch: DataFrame, batch_id: int, accounts: DataFrame, seeds: DataFrame, out_dir: str,
                    min_coins: int, until: int | None, cfg: ChainConfig) -> None:
    spark = batch.sparkSession
    rows = keep_copies(batch, batch_id, os.path.join(out_dir, "kept"), cfg)
    large = F.col("amount") > F.lit(min_coins * cfg.unit).cast("decimal(38,0)")
    wanted = rows.where(native_transfer_filter(0, until, cfg) & (F.col("close_address_index").isNotNull() | large))
    transfers = native_transfers(wanted, accounts_of(wanted, accounts), 0, until, cfg).persist()
    edges = close_edges(transfers)
    big = transfers.where((F.col("amount") > F.lit(min_coins)) & F.col("receiver").isNotNull()).select(
        "index", "txid", "sender", "receiver", "amount"
    )
    write_batch(edges, os.path.join(out_dir, "edges"), batch_id)
    write_batch(big, os.path.join(out_dir, "large"), batch_id)
    # The tracked set changes only with new close-outs, or when one is replaced.
    changed = not edges.isEmpty() or not rows.where("replaces").isEmpty()
    transfers.unpersist()
    batch.unpersist()
    if changed or not table_exists(spark, os.path.join(out_dir, "tracked")):
        all_edges = _current(spark, out_dir, "edges").select("sender", "close", "index")
        tracked = propagate_tracked(all_edges.dropDuplicates(), seeds)
        write_batch(tracked, os.path.join(out_dir, "tracked"), batch_id)


def start_watchlist_alerts(stream: DataFrame, accounts: DataFrame | Callable[[], DataFrame], seeds: DataFrame,
                           out_dir: str, checkpoint: str, min_coins: int | None = None, until: int | None = None,
                           now: int | None = None, cfg: ChainConfig = DEFAULT, trigger: dict | None = None):
    """Keep the close-out edges, large transfers and tracked set current under ``out_dir``.

    A function as ``accounts`` is read anew for each batch.
    """
    cfg = cfg.with_now(now)
    min_coins = LARGE_OUTFLOW_COINS if min_coins is None else min_coins
    return start(stream, "watchlist_alerts", checkpoint,
                 lambda df, bid: watchlist_batch(df, bid, current(accounts), seeds, out_dir, min_coins, until, cfg),
                 trigger=trigger)


def read_tracked(spark: SparkSession, out_dir: str) -> DataFrame:
    """The tracked set written by the newest batch."""
    t = spark.read.parquet(os.path.join(out_dir, "tracked"))
    last = t.agg(F.max("batch_id")).first()[0]
    return t.where(F.col("batch_id") == last).drop("batch_id")


def read_watchlist_alerts(spark: SparkSession, out_dir: str, min_coins: int | None = None) -> DataFrame:
    """Transfers above ``min_coins`` from a sender tracked at that index to a receiver untracked at it."""
    min_coins = LARGE_OUTFLOW_COINS if min_coins is None else min_coins
    big = _current(spark, out_dir, "large").drop("batch_id")
    return tracked_at(big, read_tracked(spark, out_dir), min_coins)
