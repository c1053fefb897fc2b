"""Ready-to-run queries over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input
Parquet tables (``ledger_txns``, ``accounts``, ``blocks``,
``genesis_balances``, ``exceptional_list``, ``exchange_list``,
``daily_prices``, ``price_pages``, ``account_snapshots``), plus keyword
parameters with the defaults of the hourly job, and returns a lazy DataFrame.
"""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally import schemas
from chaintally.config import COHORT_DAILY_FIRST, DEFAULT, FEE_SINK, GENESIS_TIME, REWARDS_POOL
from chaintally.functions import columns as C
from chaintally.operators import activity as A
from chaintally.operators import cohorts as CO
from chaintally.operators import distribution as D
from chaintally.operators import economics as E
from chaintally.operators import flows as FL
from chaintally.operators import holders as HO
from chaintally.operators import hours as H
from chaintally.operators import legs as L
from chaintally.operators import reports as RP
from chaintally.operators import state as S
from chaintally.plans.context import LedgerContext
from chaintally.plans.inflow_runs import reporting_runs, save_cursors
from chaintally.plans.sinks import keep_report, materialize, scratch_path
from chaintally.plans.watchlist_runs import read_alerts, run_watchlist
from chaintally.sources import ledger as LG
from chaintally.sources import prices as P
from chaintally.sources import registry as R
from chaintally.sources.tables import Tables

# ----------------------------------------------------------------------------
# Sources


def ledger_load_validate(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    """The clean ledger: one row per index, impossible timestamps set aside."""
    return LedgerContext(spark, base_dir, now).ledger


def ledger_quarantine(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    """Raw ledger rows with impossible timestamps, with their reason."""
    return LedgerContext(spark, base_dir, now).cleaned.quarantine


def daily_price_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return LedgerContext(spark, base_dir).daily.rows


def price_candle_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return LedgerContext(spark, base_dir).candles.rows


def price_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price rows and candle pages set aside, with the reason, to explain a missing price."""
    ctx = LedgerContext(spark, base_dir)
    return P.price_quarantine(ctx.daily, ctx.candles)


def price_job_resume(spark: SparkSession, base_dir: str, saved: DataFrame | None = None) -> DataFrame:
    """Next page request of every pair, from the ``saved`` candle table (default: all pages parsed again)."""
    return P.price_job_cursor(LedgerContext(spark, base_dir).candles.rows if saved is None else saved)


def account_snapshot_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.account_snapshots(Tables(spark, base_dir).account_snapshots)


def load_address_registry(spark: SparkSession, base_dir: str, list_name: str = "exceptional") -> DataFrame:
    t = Tables(spark, base_dir)
    listing = t.exceptional_list if list_name == "exceptional" else t.exchange_list
    return R.load_address_registry(listing)


def seed_state_tables(spark: SparkSession, base_dir: str, existing: DataFrame | None = None) -> DataFrame:
    """The balance state seeded from genesis when ``existing`` is empty."""
    t = Tables(spark, base_dir)
    if existing is None:
        existing = spark.createDataFrame([], schemas.BALANCE_STATE)
    return R.seed_balance_state(existing, t.genesis_balances)


# ----------------------------------------------------------------------------
# Ledger views


def scan_ledger_range(spark: SparkSession, base_dir: str, since: int = GENESIS_TIME, until: int = DEFAULT.now,
                      type: str | None = None, asset_id: int | None = None) -> DataFrame:
    """Clean-ledger rows with ``since <= timestamp < until``, optionally filtered."""
    ctx = LedgerContext(spark, base_dir)
    ts = F.col("timestamp")
    wanted = (ts >= since) & (ts < until)
    if type is not None:
        wanted &= F.col("type") == type
    if asset_id is not None:
        wanted &= F.col("asset_id") == asset_id
    everything = since <= GENESIS_TIME and until >= DEFAULT.now and asset_id is None
    return ctx.ledger.where(wanted) if everything else ctx.clean_where(wanted)


def ledger_high_water_marks(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    return LG.high_water_marks(Tables(spark, base_dir).ledger_txns, now)


def ledger_time_columns(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    led = LedgerContext(spark, base_dir, now).ledger_upto("timestamp")
    ts = F.col("timestamp")
    return led.select(
        "index", "timestamp", C.ts_text(ts).alias("ts_text"), C.day_text(ts).alias("day_text"),
        C.day_us(ts).alias("day_us"), C.day_start(ts).cast("long").alias("day_start"),
    )


def resolve_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = LedgerContext(spark, base_dir)
    return L.resolve_addresses(ctx.ledger, ctx.accounts)


def balance_legs(spark: SparkSession, base_dir: str, since: int = GENESIS_TIME, until: int = DEFAULT.now) -> DataFrame:
    return L.balance_legs(scan_ledger_range(spark, base_dir, since, until, "pay"), Tables(spark, base_dir).accounts)


def latest_balances(spark: SparkSession, base_dir: str, since: int = GENESIS_TIME, until: int = DEFAULT.now) -> DataFrame:
    return L.latest_balances(scan_ledger_range(spark, base_dir, since, until, "pay"), Tables(spark, base_dir).accounts)


def native_transfers_since(spark: SparkSession, base_dir: str, since_index: int = 0, until: int | None = None) -> DataFrame:
    out = LedgerContext(spark, base_dir).transfers(since_index, until)
    return out.drop("sender_index")


# ----------------------------------------------------------------------------
# Hour grid and prices


def processed_hours(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    return LedgerContext(spark, base_dir, now).processed.select("timestamp", "since")


def hourly_price(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    return LedgerContext(spark, base_dir, now).prices


def system_balances_hourly(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    return LedgerContext(spark, base_dir, now).system


def resume_after_stop(spark: SparkSession, base_dir: str, written: DataFrame | None = None,
                      now: int | None = None) -> DataFrame:
    """Labels to process next, after the last label of ``written`` (balance metrics)."""
    ctx = LedgerContext(spark, base_dir, now)
    if written is None:
        written = spark.createDataFrame([], "timestamp long")
    return H.resume_labels(ctx.valid, written, ctx.cfg)


# ----------------------------------------------------------------------------
# Activity


def misc_metrics_table(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    ctx = LedgerContext(spark, base_dir, now)
    return A.misc_metrics(ctx.ledger_upto("timestamp"), ctx.processed, ctx.cfg)


def asset_metrics_table(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    return LedgerContext(spark, base_dir, now).asset_rows


def transaction_metrics_table(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    ctx = LedgerContext(spark, base_dir, now)
    return A.transaction_metrics(ctx.ledger_upto("close_amount"), ctx.processed, ctx.cfg)


def native_volume_at(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    return LedgerContext(spark, base_dir, now).native


def trailing_native_volume(spark: SparkSession, base_dir: str, seconds: int | None = None,
                           now: int | None = None) -> DataFrame:
    return LedgerContext(spark, base_dir, now).trailing(seconds)


def insert_if_absent(spark: SparkSession, base_dir: str, target: DataFrame, now: int | None = None) -> DataFrame:
    """Append this run's throughput rows to ``target``, keeping rows already there."""
    from chaintally.plans.sinks import insert_if_absent as merge
    rows = misc_metrics_table(spark, base_dir, now)
    return merge(target, rows, ["timestamp"])


# ----------------------------------------------------------------------------
# Balance state


def balance_history(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    return LedgerContext(spark, base_dir, now).history


def balance_state_table(spark: SparkSession, base_dir: str, at: int | None = None, now: int | None = None) -> DataFrame:
    return LedgerContext(spark, base_dir, now).state(at)


def mark_to_price(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    ctx = LedgerContext(spark, base_dir, now)
    return S.mark_to_price(ctx.leg_versions, ctx.processed, ctx.cfg)


def upsert_balances(spark: SparkSession, base_dir: str, since: int = GENESIS_TIME, until: int = DEFAULT.now,
                    price: Decimal = Decimal("0.25")) -> DataFrame:
    """Genesis state merged with the latest legs of ``[since, until)`` valued at ``price``."""
    ctx = LedgerContext(spark, base_dir)
    latest = L.latest_balances(ctx.ledger, ctx.accounts, since, until)
    p = F.lit(price).cast(schemas.PRICE)
    updates = latest.select("address", "index", "timestamp", "txid", "balance", *S.priced(F.col("balance"), p))
    return S.upsert_balances(ctx.tables.genesis_balances, updates)


def apply_system_balances(spark: SparkSession, base_dir: str, t: int = DEFAULT.now,
                          price: Decimal = Decimal("0.25")) -> DataFrame:
    """Genesis state with the system accounts set from the latest block before ``t``."""
    ctx = LedgerContext(spark, base_dir)
    grid = spark.range(1).select(F.lit(t).cast("long").alias("timestamp"))
    at_t = H.system_balances(grid, ctx.tables.blocks, ctx.cfg)
    return S.apply_system_balances(ctx.tables.genesis_balances, at_t, price, ctx.cfg)


def balance_metrics_table(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    ctx = LedgerContext(spark, base_dir, now)
    return D.balance_metrics(ctx.state_sums, ctx.cfg)


def exceptional_balances(spark: SparkSession, base_dir: str, at: int | None = None, now: int | None = None) -> DataFrame:
    ctx = LedgerContext(spark, base_dir, now)
    return D.exceptional_balances(ctx.state(at), ctx.tables.exceptional_list)


def circulating_supply(spark: SparkSession, base_dir: str, at: int | None = None, now: int | None = None) -> DataFrame:
    ctx = LedgerContext(spark, base_dir, now)
    state = ctx.state(at)
    if at is not None:
        return D.circulating_supply(state, at, ctx.cfg)
    # One aggregate over both inputs gives the last label and the total together.
    both = ctx.processed.select(
        F.col("timestamp").cast("long").alias("t"), F.lit(None).cast("decimal(38,0)").alias("b")
    ).unionByName(state.select(F.lit(None).cast("long").alias("t"), F.col("balance").cast("decimal(38,0)").alias("b")))
    return both.agg(F.max("t").alias("timestamp"), F.sum("b").alias("s")).select(
        "timestamp",
        (F.coalesce("s", F.lit(0)).cast("decimal(38,0)") / F.lit(ctx.cfg.unit)).cast("decimal(38,6)").alias(
            "circulating_supply"
        ),
    )


# ----------------------------------------------------------------------------
# Economics


def economics_table(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    ctx = LedgerContext(spark, base_dir, now)
    return E.economics(ctx.state_sums, ctx.processed, ctx.trailing(), ctx.cfg)


def market_cap_expanding_stddev(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    ctx = LedgerContext(spark, base_dir, now)
    return E.market_cap_stddev(E.supply_and_caps(ctx.state_sums, ctx.processed, ctx.cfg))


def supply_age_table(spark: SparkSession, base_dir: str, now: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Supply that last moved under 30, 30 to 60 or over 60 days ago, for every processed hour; kept as a table."""
    ctx = LedgerContext(spark, base_dir, now)
    return keep_report(spark, RP.supply_by_age(ctx.history, ctx.processed, ctx.cfg), ["timestamp", "band"], "supply_age", out_dir)


def daily_network_report(spark: SparkSession, base_dir: str, now: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Transactions, active and new addresses, volume, price and market cap of every day; kept as a table."""
    ctx = LedgerContext(spark, base_dir, now)
    economics = E.economics(ctx.state_sums, ctx.processed, ctx.trailing(), ctx.cfg)
    throughput = A.misc_metrics(ctx.ledger_upto("timestamp"), ctx.processed, ctx.cfg)
    days = RP.daily_network(ctx.processed, throughput, ctx.native, economics, ctx.leg_versions, ctx.history, ctx.cfg)
    return keep_report(spark, days, ["date"], "daily_network", out_dir)


def realized_profit_table(spark: SparkSession, base_dir: str, now: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Profit, loss and age of the coins spent in every processed hour; kept as a table."""
    ctx = LedgerContext(spark, base_dir, now)
    return keep_report(spark, HO.realized_profit(ctx.history, ctx.tables.exceptional_list, ctx.processed, ctx.cfg), ["timestamp"], "realized_profit", out_dir)


def exchange_reserves_table(spark: SparkSession, base_dir: str, now: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Native coins held by every exchange after each processed hour; kept as a table, to which an hour is added whole."""
    ctx = LedgerContext(spark, base_dir, now)
    return keep_report(spark, HO.exchange_reserves(ctx.history, ctx.tables.exchange_list, ctx.processed, ctx.cfg), ["timestamp"], "exchange_reserves", out_dir)


def address_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly cohorts of new addresses, with those still active in every later week."""
    ctx = LedgerContext(spark, base_dir)
    return HO.address_retention(ctx.ledger, ctx.accounts, ctx.tables.genesis_balances)


def exchange_deposit_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unlisted addresses that only pass coins on to one exchange, to complete the exchange list."""
    ctx = LedgerContext(spark, base_dir)
    return HO.deposit_addresses(ctx.transfers(), ctx.tables.exchange_list, ctx.tables.exceptional_list)


def balance_audit(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    """The computed balance state beside every valid account lookup."""
    ctx = LedgerContext(spark, base_dir, now)
    return HO.balance_audit(R.valid_lookups(ctx.tables.account_snapshots), ctx.history, ctx.ledger, ctx.accounts, ctx.processed, ctx.cfg)


# ----------------------------------------------------------------------------
# Flow monitors


def exchange_inflow_monitor(spark: SparkSession, base_dir: str, since_index: int = 0,
                            min_coins: int | None = None) -> DataFrame:
    ctx = LedgerContext(spark, base_dir)
    rows = materialize(ctx.clean_where(FL.inflow_filter(since_index, min_coins, ctx.cfg)))
    return FL.exchange_inflows(rows, L.accounts_of(rows, ctx.accounts), ctx.tables.exchange_list, since_index, min_coins, ctx.cfg)


def exchange_monitor_runs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily monitor run that reports each large exchange inflow, if any does.

    Every run saves its cursor under ``out_dir`` (default: a fresh folder under the
    session's checkpoint folder), and the next one starts from there.
    """
    valid = LedgerContext(spark, base_dir).valid
    cursors = save_cursors(valid, out_dir or scratch_path(spark, "monitor-runs", uuid.uuid4().hex))
    return reporting_runs(exchange_inflow_monitor(spark, base_dir), valid, cursors)


def exchange_flow_table(spark: SparkSession, base_dir: str, now: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Native coins into and out of exchanges in every processed hour; kept as a table."""
    ctx = LedgerContext(spark, base_dir, now)
    flows = RP.exchange_flows(ctx.ledger_upto("close_amount"), ctx.accounts, ctx.tables.exchange_list, ctx.processed, ctx.cfg)
    return keep_report(spark, flows, ["timestamp"], "exchange_flows", out_dir)


def large_outflows(spark: SparkSession, base_dir: str, min_coins: int | None = None,
                   until: int | None = None) -> DataFrame:
    ctx = LedgerContext(spark, base_dir)
    return FL.outflows_to_untracked(ctx.monitored_transfers(until, min_coins), ctx.tables.exceptional_list, min_coins)


def propagate_tracked(spark: SparkSession, base_dir: str, until: int | None = None) -> DataFrame:
    """The watch list grown along close-outs (runs the fixpoint eagerly)."""
    ctx = LedgerContext(spark, base_dir)
    return FL.propagate_tracked(FL.close_edges(ctx.monitored_transfers(until)), ctx.tables.exceptional_list)


def watchlist_alert_job(spark: SparkSession, base_dir: str, min_coins: int | None = None,
                        until: int | None = None) -> DataFrame:
    """Propagate the watch list, then report large transfers to untracked addresses."""
    ctx = LedgerContext(spark, base_dir)
    transfers = ctx.monitored_transfers(until, min_coins)
    tracked = FL.propagate_tracked(FL.close_edges(transfers), ctx.tables.exceptional_list)
    return FL.outflows_to_untracked(transfers, tracked, min_coins)


def watchlist_alerts_in_order(spark: SparkSession, base_dir: str, min_coins: int | None = None,
                              until: int | None = None) -> DataFrame:
    """Large transfers from addresses tracked at that moment to addresses untracked at that moment."""
    ctx = LedgerContext(spark, base_dir)
    transfers = ctx.monitored_transfers(until, min_coins)
    tracked = FL.propagate_tracked(FL.close_edges(transfers), ctx.tables.exceptional_list)
    return FL.tracked_at(transfers, tracked, min_coins)


def watchlist_alert_revisions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The watch-list alerts of daily runs, with the run that raised each and the one that withdrew it.

    Continues from the runs saved under ``out_dir`` (default: a fresh folder under the
    session's checkpoint folder) and catches up to the first midnight after all rows are stored.
    """
    out_dir = out_dir or scratch_path(spark, "watchlist-runs", uuid.uuid4().hex)
    run_watchlist(spark, base_dir, out_dir)
    return read_alerts(spark, out_dir)


def tracked_registry_report(spark: SparkSession, base_dir: str, until: int | None = None) -> DataFrame:
    """Owner, status, latest balance, account index and last txid of every tracked address."""
    ctx = LedgerContext(spark, base_dir)
    tracked = FL.propagate_tracked(FL.close_edges(ctx.monitored_transfers(until)), ctx.tables.exceptional_list)
    registry = R.load_address_registry(ctx.tables.exceptional_list)
    snaps = R.account_snapshots(ctx.tables.account_snapshots)
    latest = L.latest_legs(ctx.native_legs(until), ctx.accounts, [], []).withColumn("balance", C.to_coins("balance"))
    j = (
        tracked.join(registry, "address", "left")
        .join(snaps.select("address", "status", F.col("balance").alias("snap_balance")), "address", "left")
        .join(latest.select("address", F.col("balance").alias("leg_balance"), "address_index",
                            F.col("txid").alias("leg_txid")), "address", "left")
    )
    has_leg = F.col("leg_balance").isNotNull()
    return j.select(
        "address",
        F.when(F.col("seed"), F.col("owner")).otherwise(F.lit("tracked")).alias("owner"),
        F.when(F.col("seed"), F.col("url")).alias("url"),
        "status",
        F.when(has_leg, F.col("leg_balance")).otherwise(F.col("snap_balance")).cast(schemas.COINS).alias("balance"),
        F.when(has_leg, F.col("address_index")).otherwise(F.lit(0)).cast("long").alias("account_index"),
        F.when(has_leg, F.col("leg_txid")).alias("txid"),
    )


# ----------------------------------------------------------------------------
# Valuation cohorts


def _day_prices(ctx: LedgerContext) -> DataFrame:
    return CO.day_prices(ctx.daily.rows, ctx.candles.rows, ctx.cfg)


def value_at_last_move(spark: SparkSession, base_dir: str, until: int = DEFAULT.now) -> DataFrame:
    ctx = LedgerContext(spark, base_dir)
    return CO.value_at_last_move(ctx.native_legs(until), ctx.accounts, _day_prices(ctx))


def snapshot_mvrv(spark: SparkSession, base_dir: str, until: int = DEFAULT.now) -> DataFrame:
    ctx = LedgerContext(spark, base_dir)
    return CO.snapshot_mvrv(CO.value_at_last_move(ctx.native_legs(until), ctx.accounts, _day_prices(ctx)), until)


def cohort_mvrv(spark: SparkSession, base_dir: str, until: int = DEFAULT.now) -> DataFrame:
    ctx = LedgerContext(spark, base_dir)
    return CO.cohort_mvrv(ctx.native_legs(until), ctx.accounts, _day_prices(ctx), until, cfg=ctx.cfg)


def cohort_mvrv_daily(spark: SparkSession, base_dir: str, first: int = COHORT_DAILY_FIRST,
                      last: int = DEFAULT.now) -> DataFrame:
    ctx = LedgerContext(spark, base_dir)
    return CO.cohort_mvrv_daily(ctx.native_legs(last), ctx.accounts, _day_prices(ctx), first, last, cfg=ctx.cfg)


# ----------------------------------------------------------------------------
# The hourly job


def hourly_indicator_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         now: int | None = None) -> DataFrame:
    """Run the hourly job into ``out_dir`` and return the economics table it holds.

    Without ``out_dir`` the job writes to a fresh folder under the session's
    checkpoint folder, which a cluster shares between executors.
    """
    from chaintally.plans.hourly_job import read_output, run_hourly_job
    out_dir = out_dir or scratch_path(spark, "hourly-job", uuid.uuid4().hex)
    run_hourly_job(spark, base_dir, out_dir, now)
    return read_output(spark, out_dir, "economics")


def hourly_indicator_job_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                now: int | None = None) -> DataFrame:
    """Run the hourly job into ``out_dir`` and profile every column of the tables it holds.

    The exceptional-address registry is written beside them when it has no row yet.
    Without ``out_dir`` a fresh folder under the session's checkpoint folder is used.
    """
    import os

    from chaintally.plans.hourly_job import read_output, read_state, run_hourly_job
    from chaintally.plans.profile import profile_tables
    from chaintally.plans.sinks import high_water_mark, write_if_empty
    out_dir = out_dir or scratch_path(spark, "hourly-job", uuid.uuid4().hex)
    run_hourly_job(spark, base_dir, out_dir, now)
    registry = os.path.join(out_dir, "exceptional_registry")
    write_if_empty(spark, registry, load_address_registry(spark, base_dir))
    last = high_water_mark(spark, os.path.join(out_dir, "balance_metrics"), "timestamp")
    if last is None:  # no hour is processed, so the tables are empty
        written = {
            "stats_balances": spark.createDataFrame([], schemas.BALANCE_STATE),
            "stats_balances_metrics": balance_metrics_table(spark, base_dir, now).limit(0),
            "stats_misc_metrics": misc_metrics_table(spark, base_dir, now).limit(0),
            "stats_assets_metrics": asset_metrics_table(spark, base_dir, now).limit(0),
            "stats_economics": economics_table(spark, base_dir, now).limit(0),
        }
    else:
        written = {
            "stats_balances": read_state(spark, out_dir, last),
            "stats_balances_metrics": read_output(spark, out_dir, "balance_metrics"),
            "stats_misc_metrics": read_output(spark, out_dir, "misc_metrics"),
            "stats_assets_metrics": read_output(spark, out_dir, "asset_metrics"),
            "stats_economics": read_output(spark, out_dir, "economics"),
        }
    return profile_tables(written | {"stats_exceptional_addresses": spark.read.parquet(registry)})


def late_row_repair(spark: SparkSession, base_dir: str, out_dir: str | None = None, now: int | None = None) -> DataFrame:
    """Repair the hourly tables of a live run; returns what it had written too early, with the complete values.

    Under ``out_dir`` (default: a fresh folder under the session's checkpoint folder) the
    tables are written as a live run leaves them (``live``), without the rows that arrived
    after their hour had closed, and repaired (``repaired``). Both values are read back.
    """
    import os

    from chaintally.plans.hourly_job import read_output, run_hourly_job
    from chaintally.plans.repair import add_late_rows, late_hours, rows_in_time
    out_dir = out_dir or scratch_path(spark, "repairs", uuid.uuid4().hex)
    live, repaired = os.path.join(out_dir, "live"), os.path.join(out_dir, "repaired")
    late = materialize(late_hours(spark, base_dir, now))
    if late.isEmpty():
        return late
    run_hourly_job(spark, base_dir, live, now, clean_ledger=rows_in_time(spark, base_dir, now))
    add_late_rows(spark, base_dir, live, repaired, now)
    keys = ["timestamp", "asset_id"]
    written = read_output(spark, live, "asset_metrics").select(*keys, F.col("count").alias("written_count"), F.col("volume").alias("written_volume"))
    return late.select(*keys, "closed_at").join(written, keys, "left").join(read_output(spark, repaired, "asset_metrics"), keys).select(
        *keys, "closed_at", F.coalesce("written_count", F.lit(0)).cast("long").alias("written_count"), "written_volume", "count", "volume")


def indicator_restatement(spark: SparkSession, base_dir: str, out_dir: str | None = None, now: int | None = None) -> DataFrame:
    """The hourly indicators as live runs first wrote them, beside those with all late rows; kept as a table."""
    import os

    from chaintally.plans.hourly_job import run_hourly_job
    from chaintally.plans.repair import add_late_rows, restated_hours, rows_in_time
    out_dir = out_dir or scratch_path(spark, "restatements", uuid.uuid4().hex)
    live, repaired = os.path.join(out_dir, "live"), os.path.join(out_dir, "repaired")
    run_hourly_job(spark, base_dir, live, now, clean_ledger=rows_in_time(spark, base_dir, now))
    late = add_late_rows(spark, base_dir, live, repaired, now)
    return keep_report(spark, restated_hours(spark, live, repaired if late else live), ["timestamp"], "restatement", out_dir)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, input tables as views) for queries defined above.


def _with_clean(body: str) -> str:
    return f"WITH clean AS ({LG.CLEAN_LEDGER_SQL})\n{body}"


# Readable UTC time columns of every clean-ledger row.
LEDGER_TIME_COLUMNS_SQL = _with_clean("""
SELECT "index", "timestamp",
       strftime(to_timestamp("timestamp") AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS ts_text,
       strftime(to_timestamp("timestamp") AT TIME ZONE 'UTC', '%Y-%m-%d') AS day_text,
       CAST(month(to_timestamp("timestamp") AT TIME ZONE 'UTC') AS VARCHAR) || '/' ||
       CAST(day(to_timestamp("timestamp") AT TIME ZONE 'UTC') AS VARCHAR) || '/' ||
       CAST(year(to_timestamp("timestamp") AT TIME ZONE 'UTC') AS VARCHAR) AS day_us,
       ("timestamp" // 86400 * 86400)::BIGINT AS day_start
FROM clean
""")

# Labels to process after a stop when nothing is written yet, up to the newest ledger time.
RESUME_AFTER_STOP_SQL = """
WITH m AS (SELECT least(1576368000, max("timestamp")) AS hi FROM ledger_txns
           WHERE "timestamp" BETWEEN 1560211200 AND 1576368000)
SELECT t AS "timestamp", t - 3600 AS since
FROM (SELECT unnest(range(1560560400, (SELECT hi FROM m) + 1, 3600)) AS t)
"""

# Clean-ledger rows of the default range [1560211200, 1576368000).
SCAN_LEDGER_RANGE_SQL = _with_clean("""
SELECT * FROM clean WHERE "timestamp" >= 1560211200 AND "timestamp" < 1576368000
""")

# Latest valid account lookup per address, balance in coins.
ACCOUNT_SNAPSHOTS_SQL = """
WITH ok AS (
  SELECT address, fetched_at, json_extract_string(body, '$.status') AS status,
         CAST(json_extract(body, '$.balance') AS HUGEINT) AS bal
  FROM account_snapshots
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.balance') IN ('UBIGINT', 'BIGINT')
    AND json_type(body, '$.status') = 'VARCHAR'
)
SELECT address, status, (bal / 1000000)::DECIMAL(24,6) AS balance, fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY address ORDER BY fetched_at DESC) AS rn FROM ok)
WHERE rn = 1
"""

# The balance state seeded from genesis into an empty state.
SEED_STATE_SQL = """
SELECT address, "index", "timestamp", txid, balance, price, realized_cap FROM genesis_balances
"""

# Genesis state upserted with the latest legs of [1560211200, 1576368000) valued at 0.25.
UPSERT_BALANCES_SQL = f"""
WITH legs AS ({{legs}}),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY address ORDER BY "index" DESC, rnk DESC) AS rn
                 FROM legs) WHERE rn = 1
),
upd AS (
  SELECT address, "index", "timestamp", txid, balance::DECIMAL(24,0) AS balance, 0.2500::DECIMAL(8,4) AS price,
         round(balance * 0.25, 4)::DECIMAL(28,4) AS realized_cap FROM latest
)
SELECT * FROM upd
UNION ALL
SELECT g.address, g."index", g."timestamp", g.txid, g.balance, g.price, g.realized_cap
FROM genesis_balances g WHERE g.address NOT IN (SELECT address FROM upd)
"""

# Genesis state with the system accounts set from the newest block before 1576368000, at price 0.25.
APPLY_SYSTEM_BALANCES_SQL = f"""
WITH b AS (
  SELECT DISTINCT "timestamp", rewardspool_balance, feesink_balance FROM blocks
  WHERE "timestamp" = (SELECT max("timestamp") FROM blocks WHERE "timestamp" < 1576368000)
),
sys AS (
  SELECT '{REWARDS_POOL}' AS address, "timestamp", rewardspool_balance AS balance FROM b
  UNION ALL SELECT '{FEE_SINK}', "timestamp", feesink_balance FROM b
)
SELECT g.address, g."index",
       coalesce(s."timestamp", g."timestamp") AS "timestamp",
       CASE WHEN s.address IS NULL THEN g.txid ELSE 'special_address' END AS txid,
       coalesce(s.balance, g.balance)::DECIMAL(24,0) AS balance,
       CASE WHEN s.address IS NULL THEN g.price ELSE 0.2500 END::DECIMAL(8,4) AS price,
       CASE WHEN s.address IS NULL THEN g.realized_cap ELSE round(s.balance * 0.25, 4) END::DECIMAL(28,4)
         AS realized_cap
FROM genesis_balances g LEFT JOIN sys s ON s.address = g.address
"""


def _state_sql() -> str:
    from chaintally.operators.legs import BALANCE_LEGS_SQL
    with_rank = BALANCE_LEGS_SQL.replace(
        'SELECT "index", "timestamp", txid, role, address, address_index, balance::DECIMAL(24,0) AS balance\nFROM legs',
        'SELECT * FROM legs')
    return UPSERT_BALANCES_SQL.replace("{legs}", with_rank)


UPSERT_BALANCES_SQL = _state_sql()


def seed_tables(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, bool]:
    """Create the balance state and the two address registries under ``out_dir``.

    Each table is written from its source (genesis balances, exceptional
    list, exchange list) only when it has no row yet; a second run changes
    nothing. Returns which tables were written.
    """
    import os

    from chaintally.plans.sinks import write_if_empty
    t = Tables(spark, base_dir)
    seeds = {
        "balance_state": R.seed_balance_state(spark.createDataFrame([], schemas.BALANCE_STATE), t.genesis_balances),
        "exceptional_registry": R.load_address_registry(t.exceptional_list),
        "exchange_registry": R.load_address_registry(t.exchange_list),
    }
    return {name: write_if_empty(spark, os.path.join(out_dir, name), rows) for name, rows in seeds.items()}


def load_tables(spark: SparkSession, base_dir: str, out_dir: str, load: str) -> dict[str, bool]:
    """Write the cleaned inputs, what was set aside, and the merged balance state under ``out_dir``.

    Every table gets a folder ``load=<load>`` of its own, so readers of an earlier
    load are not disturbed. Repeating a load changes nothing. Returns which tables
    were written.
    """
    import os

    from chaintally.plans.sinks import write_if_empty
    ctx = LedgerContext(spark, base_dir)
    tables = {
        "ledger": ctx.ledger, "ledger_quarantine": ctx.cleaned.quarantine,
        "daily_prices": ctx.daily.rows, "candles": ctx.candles.rows, "price_quarantine": P.price_quarantine(ctx.daily, ctx.candles),
        "balance_state": upsert_balances(spark, base_dir),
    }
    return {name: write_if_empty(spark, os.path.join(out_dir, name, f"load={load}"), rows) for name, rows in tables.items()}
