"""The watch-list alerts as a daily job that continues from what earlier runs saved.

A close-out may be stored days after it happened. It can then show that the sender of an
old transfer was tracked already, which raises an alert late, or that its receiver was,
which disproves one. So the watch list is kept as facts: an address is tracked from ledger
position ``tracked_since`` on, and the run at ``known_at`` was the first to know. Facts are only
ever added: the list as any run saw it are those known by then, and every alert follows
from the earliest facts about its two parties.

A run reads the rows stored since the last one. It follows only the close-outs that
these touch and judges only the transfers whose parties have new facts. One call may
also catch up on many midnights at once, with the same result.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chaintally.config import DAY, DEFAULT, LARGE_OUTFLOW_COINS, ChainConfig
from chaintally.operators.legs import accounts_of, native_transfer_filter, native_transfers
from chaintally.plans.sinks import high_water_mark, materialize, read_or_empty, write_if_empty
from chaintally.sources.ledger import clean_where
from chaintally.sources.tables import Tables

TRANSFERS = "index long, txid string, sender string, receiver string, close string, large boolean, run_at long"
FACTS = "address string, tracked_since long, known_at long"
ALERTS = "index long, txid string, receiver string, raised_at long, withdrawn_at long"


def next_midnight(stored) -> F.Column:
    """The first midnight run that knows a row stored at ``stored``."""
    return ((F.floor(F.unix_seconds(stored) / DAY) + 1) * DAY).cast("long")


def stored_transfers(tables: Tables, since: int, until: int, min_coins: int = LARGE_OUTFLOW_COINS, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Close-outs and transfers above ``min_coins`` whose kept copy was stored in ``[since, until)``."""
    stored = F.col("ingested_at")
    large = F.col("amount") > F.lit(min_coins * cfg.unit).cast("decimal(38,0)")
    wanted = (native_transfer_filter(cfg=cfg) & (F.col("close_address_index").isNotNull() | large)
              & (stored >= F.timestamp_seconds(F.lit(since))) & (stored < F.timestamp_seconds(F.lit(until))))
    rows = materialize(clean_where(tables.ledger_txns, wanted, cfg=cfg, keep_ingested=True))
    runs = rows.select("index", F.coalesce(large, F.lit(False)).alias("large"), next_midnight("ingested_at").alias("run_at"))
    return native_transfers(rows, accounts_of(rows, tables.accounts), cfg=cfg).join(runs, "index").select("index", "txid", "sender", "receiver", "close", "large", "run_at")


def new_facts(facts: DataFrame, edges: DataFrame, new_edges: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """What ``new_edges`` add to the ``facts`` of the watch list.

    ``edges`` are all close-outs so far (``sender``, ``close``, ``index``, ``run_at``), the new ones
    included; ``seeds`` are addresses tracked from the start, given to the first run only.
    The new edges first meet all facts about their senders. Then every round follows the
    edges of the addresses with new facts, until none is left: one round per link of the
    longest chain. Each round is checkpointed.
    """
    def reached(known: DataFrame, by: DataFrame) -> DataFrame:
        heads = known.select(F.col("address").alias("sender"), "tracked_since", "known_at")
        return (by.where("close is not null").join(heads, "sender").where(F.col("index") > F.col("tracked_since"))
                .groupBy(F.col("close").alias("address"), F.greatest("run_at", "known_at").alias("known_at"))
                .agg(F.min("index").alias("tracked_since")).select("address", "tracked_since", "known_at"))

    def news(found: DataFrame, known: DataFrame) -> DataFrame:
        """Facts of ``found`` that hold earlier in the ledger than all that was known by then: one per address and run at most are compared."""
        both = found.withColumn("new", F.lit(True)).unionByName(known.join(found.select("address").distinct(), "address", "left_semi").withColumn("new", F.lit(False)))
        before = Window.partitionBy("address").orderBy("known_at", "tracked_since", "new").rowsBetween(Window.unboundedPreceding, -1)
        earliest = F.min("tracked_since").over(before)
        return both.withColumn("earliest", earliest).where("new and (earliest is null or tracked_since < earliest)").select("address", "tracked_since", "known_at")

    added = []
    if seeds is not None:
        start = seeds.where("address is not null").select("address").distinct()
        added.append(materialize(start.select("address", F.lit(0).cast("long").alias("tracked_since"), F.lit(0).cast("long").alias("known_at"))))
    known = reduce(DataFrame.unionByName, added, facts)
    latest = materialize(news(reached(known, new_edges), known))
    while not latest.isEmpty():
        added.append(latest)
        known = known.unionByName(latest)
        latest = materialize(news(reached(latest, edges), known))
    return reduce(DataFrame.unionByName, added, facts.limit(0))


def judged(transfers: DataFrame, facts: DataFrame) -> DataFrame:
    """The large ``transfers`` that are an alert in some run, with the first run that has each and the first later one that has not.

    A run has the alert when it knows the transfer, knows that its sender was tracked
    before it, and does not know so of its receiver.
    """
    rows = transfers.where("large and receiver is not null")
    for party in ("sender", "receiver"):
        about = rows.select("index", party).join(facts.withColumnRenamed("address", party), party).where(F.col("tracked_since") < F.col("index"))
        rows = rows.join(about.groupBy("index").agg(F.min("known_at").alias(f"{party}_known")), "index", "inner" if party == "sender" else "left")
    raised = F.greatest("run_at", "sender_known")
    return rows.where(F.col("receiver_known").isNull() | (F.col("receiver_known") > raised)).select(
        "index", "txid", "receiver", raised.alias("raised_at"), F.col("receiver_known").alias("withdrawn_at"))


def run_watchlist(spark: SparkSession, base_dir: str, out_dir: str, run_at: int | None = None, min_coins: int = LARGE_OUTFLOW_COINS,
                  cfg: ChainConfig = DEFAULT) -> None:
    """Take in the rows stored since the last run and before the midnight ``run_at`` (default: the first after all rows).

    ``out_dir`` holds the ``transfers`` read, the ``watch_list`` as facts, the ``alerts`` and the ``runs`` made,
    with a folder for every call. ``runs`` is written last, so a call that was cut short is simply repeated: it
    keeps the tables that it had finished and adds the rest. A repeated call changes nothing.
    """
    tables = Tables(spark, base_dir)
    last = high_water_mark(spark, os.path.join(out_dir, "runs"), "run_at", 0)
    if run_at is None:
        run_at = tables.ledger_txns.agg(F.max(next_midnight("ingested_at"))).first()[0] or 0
    if run_at <= last:
        return

    def saved(name: str, schema: str) -> DataFrame:
        return read_or_empty(spark, os.path.join(out_dir, name), f"{schema}, call long").where(F.col("call") < run_at).drop("call")

    def save(name: str, rows: DataFrame) -> DataFrame:
        path = os.path.join(out_dir, name, f"call={run_at}")
        write_if_empty(spark, path, rows)
        return spark.read.schema(rows.schema).parquet(path)

    before, facts = saved("transfers", TRANSFERS), saved("watch_list", FACTS)
    fresh = save("transfers", stored_transfers(tables, last, run_at, min_coins, cfg))
    transfers = before.unionByName(fresh)
    added = save("watch_list", new_facts(facts, transfers, fresh, None if last else tables.exceptional_list))
    touched = added.select("address").distinct()
    again = [before.join(touched.withColumnRenamed("address", party), party, "left_semi") for party in ("sender", "receiver")]
    save("alerts", judged(reduce(DataFrame.unionByName, again, fresh).distinct(), facts.unionByName(added)))
    save("runs", spark.range(1).select(F.lit(run_at).cast("long").alias("run_at")))


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert ever raised, with the runs that raised and withdrew it; ``withdrawn_at`` is null while it stands.

    A later call repeats an alert when it has news of it, so the first time of each kind counts.
    """
    times = [F.timestamp_seconds(F.min(c)).alias(c) for c in ("raised_at", "withdrawn_at")]
    return read_or_empty(spark, os.path.join(out_dir, "alerts"), ALERTS).groupBy("index", "txid", "receiver").agg(*times)
