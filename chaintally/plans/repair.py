"""Repairing the hourly tables after late deliveries.

The hourly job writes an hour once the ledger has gone past it, and rows stored later
are missing from it. `add_late_rows` works out what these rows change and no more: the
hours they belong to, the balance versions of their parties, and, as totals over the
balance state carry on from hour to hour, the difference that those versions make to
later totals. `repair_late_hours` trusts nothing written since the first late hour and runs
the job again from there, for tables that are damaged in other ways too.

Both write to a new folder: readers of the old one are not disturbed, and the job goes
on in the new one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chaintally.config import DEFAULT, HOUR, ChainConfig
from chaintally.functions.columns import hour_label
from chaintally.operators import activity as A
from chaintally.operators import distribution as D
from chaintally.operators import economics as E
from chaintally.operators import state as S
from chaintally.operators.activity import closing_times, late_asset_metrics
from chaintally.plans.context import LedgerContext
from chaintally.plans.hourly_job import OUTPUTS, read_output, read_state, run_hourly_job, write_state
from chaintally.plans.joins import grid_side, with_key_in
from chaintally.plans.sinks import materialize, table_exists
from chaintally.schemas import LEDGER_COLUMNS
from chaintally.sources.ledger import clean_ledger, clean_where


def late_hours(spark: SparkSession, base_dir: str, now: int | None = None, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Hours and assets that a live run wrote before all their rows had arrived."""
    ctx = LedgerContext(spark, base_dir, now, cfg)
    ledger = clean_ledger(ctx.raw_ledger, cfg=ctx.cfg, last_column="close_amount", keep_ingested=True, repeated=ctx.repeated).ledger
    return late_asset_metrics(ledger, ctx.processed, ctx.cfg)


def _with_closing_times(ctx: LedgerContext) -> DataFrame:
    """The clean ledger with ``ingested_at`` and the time when each row's hour was written (NULL for hours that are not)."""
    ledger = clean_ledger(ctx.raw_ledger, cfg=ctx.cfg, keep_ingested=True, repeated=ctx.repeated).ledger
    closing = materialize(closing_times(ledger, ctx.processed))
    return ledger.withColumn("label", hour_label("timestamp")).join(grid_side(closing, ctx.cfg), "label", "left")


def rows_in_time(spark: SparkSession, base_dir: str, now: int | None = None, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """The clean ledger as a live run sees it: without the rows stored after their hour had closed."""
    rows = _with_closing_times(LedgerContext(spark, base_dir, now, cfg))
    return rows.where(F.col("closed_at").isNull() | (F.col("ingested_at") <= F.col("closed_at"))).select(*LEDGER_COLUMNS)


def _system_history(ctx: LedgerContext, processed: DataFrame) -> DataFrame:
    """All versions of the system accounts, whose rows name their latest payment up to every hour."""
    own = F.col("address").isin(ctx.cfg.rewards_pool, ctx.cfg.fee_sink)
    ids = [r[0] for r in ctx.accounts.where(own).select("index").collect()]
    parties = [F.col(f"{party}_address_index").isin(ids) for party in ("sender", "receiver", "close")]
    rows = ctx.clean_where((F.col("type") == "pay") & (parties[0] | parties[1] | parties[2]))
    legs = S.hourly_leg_versions(rows, ctx.accounts, processed, ctx.cfg).where(own)
    return S.balance_history(legs, ctx.tables.genesis_balances.where(own), ctx.system, processed, ctx.cfg)


def add_late_rows(spark: SparkSession, base_dir: str, out_dir: str, repaired_dir: str, now: int | None = None,
                  cfg: ChainConfig = DEFAULT) -> int:
    """Write the job's tables of ``out_dir`` to the new folder ``repaired_dir``, with the rows that came too late for it.

    ``out_dir`` holds what live runs wrote. Afterwards the tables equal those of one run
    over the whole ledger. Returns how many rows were late; if none, nothing is written.
    """
    if table_exists(spark, repaired_dir):
        raise ValueError(f"{repaired_dir} exists already; a repair needs a new folder")
    ctx, t = LedgerContext(spark, base_dir, now, cfg), F.col("timestamp")
    cfg, last = ctx.cfg, read_output(spark, out_dir, "balance_metrics").agg(F.max("timestamp")).first()[0]
    late = materialize(_with_closing_times(ctx).where((F.col("ingested_at") > F.col("closed_at")) & (F.col("label") <= last)))
    count, first = late.agg(F.count(F.lit(1)), F.min("label")).first()
    if not count:
        return 0

    def write(name: str, rows: DataFrame) -> DataFrame:
        path = os.path.join(repaired_dir, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    processed = ctx.processed.where(t <= last)
    hours = materialize(processed.join(late.select(F.col("label").alias("timestamp")).distinct(), "timestamp", "left_semi"))
    for name, metrics, column in (("misc_metrics", A.misc_metrics, "timestamp"), ("asset_metrics", A.asset_metrics, "close_amount"),
                                  ("transaction_metrics", A.transaction_metrics, "close_amount")):
        rows = clean_where(ctx.raw_ledger, t >= first - HOUR, cfg=cfg, last_column=column).withColumn("label", hour_label(t))
        rows = rows.join(grid_side(hours.select(t.alias("label")), cfg), "label", "left_semi")
        others = read_output(spark, out_dir, name).join(grid_side(hours.select(t), cfg), "timestamp", "left_anti")
        write(name, others.unionByName(metrics(rows, hours, cfg)))

    # A late payment gives its parties a new version of that hour, unless a later one did already.
    system = F.col("address").isin(cfg.rewards_pool, cfg.fee_sink)
    before = read_output(spark, out_dir, "balance_history")
    legs = S.hourly_leg_versions(late, ctx.accounts, processed, cfg).where(~system)
    versions = materialize(S.balance_history(legs, ctx.tables.genesis_balances.limit(0), ctx.system.limit(0), processed, cfg))
    same_hour, others = with_key_in(before, versions, "address", "hour")
    same_hour = materialize(same_hour)
    versions = versions.join(same_hour.select("address", "hour", F.col("index").alias("had")), ["address", "hour"], "left")
    versions = materialize(versions.where(F.col("had").isNull() | (F.col("index") > F.col("had"))).drop("had").unionByName(_system_history(ctx, processed)))
    kept = others.unionByName(same_hour.join(versions.select("address", "hour"), ["address", "hour"], "left_anti")).where(~system)
    history = write("balance_history", kept.unionByName(versions))

    # An address that did not move is the same before and after, so it does no harm among the moved ones.
    (moved_before, _), (moved_after, _) = (with_key_in(rows, versions, "address") for rows in (before, history))
    was, now_is = (D.hourly_state_sums(rows, ctx.tables.exceptional_list, processed, cfg) for rows in (moved_before, moved_after))
    totals = read_output(spark, out_dir, "state_totals")
    terms = [c for c in totals.columns if c != "timestamp"]
    changed = now_is.select(t, *(F.col(c).alias(f"new_{c}") for c in terms)).join(was.select(t, *(F.col(c).alias(f"old_{c}") for c in terms)), "timestamp")
    totals = write("state_totals", totals.join(changed, "timestamp").select(
        t, *((F.col(c) + F.col(f"new_{c}") - F.col(f"old_{c}")).cast(totals.schema[c].dataType).alias(c) for c in terms)))

    volume = A.trailing_volume(A.native_volume(spark.read.parquet(os.path.join(repaired_dir, "asset_metrics")), processed, cfg), cfg=cfg)
    write("economics", E.economics(totals, processed, volume, cfg))
    _, state = with_key_in(read_state(spark, out_dir, last), versions, "address")
    write_state(repaired_dir, state.unionByName(S.state_at(moved_after)), last, cfg)
    write("balance_metrics", D.balance_metrics(totals, cfg))
    return count


def repair_late_hours(spark: SparkSession, base_dir: str, out_dir: str, repaired_dir: str, now: int | None = None,
                      cfg: ChainConfig = DEFAULT) -> int | None:
    """Write the job's tables of ``out_dir`` to the new folder ``repaired_dir``, with complete hours.

    Afterwards they equal those of one run over the whole ledger. Returns the first hour
    that was written anew, or None when no row was late; then nothing is written.
    """
    first = late_hours(spark, base_dir, now, cfg).agg(F.min("timestamp")).first()[0]
    if first is None:
        return None
    if table_exists(spark, repaired_dir):
        raise ValueError(f"{repaired_dir} exists already; a repair needs a new folder")
    for name, hour, _ in OUTPUTS:
        read_output(spark, out_dir, name).where(F.col(hour) < first).write.parquet(os.path.join(repaired_dir, name))
    history = read_output(spark, repaired_dir, "balance_history")
    write_state(repaired_dir, S.state_at(history), first - HOUR, cfg)
    run_hourly_job(spark, base_dir, repaired_dir, now, cfg)
    return first


def restated_hours(spark: SparkSession, live_dir: str, repaired_dir: str) -> DataFrame:
    """For every hour the indicators that live runs wrote beside the repaired ones, and how many addresses differ.

    An address differs from the hour in which one of its versions does until a later version
    is the same again, so the count is a running sum over the hours where that changes.
    """
    version = F.struct(*(c for c in S.STATE_COLUMNS if c != "address"))
    tables = [read_output(spark, folder, "balance_history").select("address", "hour", version.alias("version"), F.lit(side).alias("side"))
              for side, folder in enumerate((live_dir, repaired_dir))]
    both = tables[0].union(tables[1]).groupBy("address", "hour").agg(
        *(F.max(F.when(F.col("side") == side, F.col("version"))).alias(name) for side, name in enumerate(("live", "whole"))))
    order = Window.partitionBy("address").orderBy("hour")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    live, whole = (F.last(c, ignorenulls=True).over(upto) for c in ("live", "whole"))
    differs = both.select("address", "hour", (~live.eqNullSafe(whole)).cast("long").alias("differs"))
    changes = differs.select("hour", (F.col("differs") - F.lag("differs", 1, 0).over(order)).alias("change")).groupBy("hour").agg(F.sum("change").alias("change"))

    def indicators(folder: str, prefix: str) -> DataFrame:
        counts = read_output(spark, folder, "balance_metrics").select("timestamp", F.col("addresses_count").alias(f"{prefix}addresses_count"))
        values = read_output(spark, folder, "economics").select("timestamp", *(F.col(c).alias(prefix + c) for c in ("tradeable_supply", "realized_cap", "market_cap")))
        return counts.join(values, "timestamp")

    hours = indicators(repaired_dir, "").join(indicators(live_dir, "written_"), "timestamp", "left").join(changes.withColumnRenamed("hour", "timestamp"), "timestamp", "left")
    running = Window.orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)  # one row per hour
    names = ("addresses_count", "tradeable_supply", "realized_cap", "market_cap")
    return hours.select("timestamp", F.sum(F.coalesce("change", F.lit(0))).over(running).alias("changed_addresses"),
                        *(c for name in names for c in (f"written_{name}", name)))
