"""Streams over delivered files end in the table the batch jobs compute."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chaintally import jobs
from chaintally.operators.legs import latest_balances
from chaintally.operators.state import upsert_balances
from chaintally.sources.tables import Tables
from chaintally.streaming import balances as SB
from chaintally.streaming import candles as SC
from chaintally.streaming import hourly as SH
from chaintally.streaming import ledger as SL
from chaintally.streaming import monitors as SM
from chaintally.streaming.common import ledger_stream, price_page_stream
from tests.delivery import copy_files, deliver

ONCE = {"availableNow": True}


def rows(df, cols=None):
    return Counter(tuple(r) for r in df.select(*(cols or df.columns)).collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def _run_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _ledger_files(spark, base, run, files=6):
    return deliver(Tables(spark, base).ledger_txns, "ingested_at", os.path.join(run, "all"), files)


def test_clean_ledger_stream_matches_batch_across_restart(spark, base):
    run = _run_dir()
    files = _ledger_files(spark, base, run)
    src, out, ck = (os.path.join(run, n) for n in ("in", "out", "ck"))
    half = len(files) // 2
    copy_files(files[:half], src)
    SL.start_clean_ledger(ledger_stream(spark, src, 1), out, ck, trigger=ONCE).awaitTermination()
    copy_files(files[half:], src)
    SL.start_clean_ledger(ledger_stream(spark, src, 1), out, ck, trigger=ONCE).awaitTermination()
    # A stream restarted on the same checkpoint after all rows were read adds nothing.
    SL.start_clean_ledger(ledger_stream(spark, src, 1), out, ck, trigger=ONCE).awaitTermination()
    got = SL.read_clean_ledger(spark, out)
    assert rows(got) == rows(jobs.ledger_load_validate(spark, base))
    bad = SL.read_quarantine(spark, out)
    assert bad.count() == jobs.ledger_quarantine(spark, base).count()


def test_clean_ledger_streamed_in_any_order_matches_batch(spark, data_dir):
    base, run = os.path.join(data_dir, "odd"), _run_dir()
    ledger = Tables(spark, base).ledger_txns.withColumn("order", F.xxhash64("ingested_at", "index"))
    source, out, progress, compacted = (os.path.join(run, n) for n in ("in", "out", "ck", "compacted"))
    copy_files(deliver(ledger, "order", os.path.join(run, "all"), 6), source)
    SL.start_clean_ledger(ledger_stream(spark, source, 1), out, progress, trigger=ONCE).awaitTermination()
    want = rows(jobs.ledger_load_validate(spark, base))
    assert SL.read_kept(spark, os.path.join(out, "ledger")).where("replaces").count() > 100
    assert rows(SL.read_clean_ledger(spark, out)) == want
    SL.compact_clean_ledger(spark, out, compacted)
    assert rows(SL.read_clean_ledger(spark, compacted)) == want


def test_hourly_streams_hold_hours_until_the_delay_passes(spark, base):
    run = _run_dir()
    copy_files(_ledger_files(spark, base, run), os.path.join(run, "in"))
    # With a delay beyond the whole span no hour closes, so nothing is emitted yet.
    SH.start_hourly_metrics(ledger_stream(spark, os.path.join(run, "in"), 1), os.path.join(run, "out"), os.path.join(run, "ck"),
                            400 * 86400, trigger=ONCE).awaitTermination()
    assert SH.read_asset_metrics(spark, os.path.join(run, "out")).count() == 0
    assert SH.read_hourly_throughput(spark, os.path.join(run, "out"), 400 * 86400).count() == 0


def test_hourly_streams_count_what_arrived_before_an_hour_closed(spark, base):
    run, delay = _run_dir(), 7200
    files = _ledger_files(spark, base, run)
    source, out, progress = (os.path.join(run, n) for n in ("in", "out", "ck"))
    for some in (files[:4], files[4:]):
        copy_files(some, source)
        SH.start_hourly_metrics(ledger_stream(spark, source, 1), out, progress, delay, trigger=ONCE).awaitTermination()

    seen, newest, want = set(), 0, Counter()
    for file in files:
        before, first = newest, {}
        for r in spark.read.parquet(file).where("timestamp between 1560211200 and 1576368000").collect():
            if r["index"] not in seen:
                first[r["index"]] = min(first.get(r["index"], r), r, key=lambda x: (x.ingested_at, x.timestamp))
        seen |= set(first)
        for r in first.values():
            newest = max(newest, r.timestamp)
            t = r.timestamp // 3600 * 3600 + 3600
            want[t, r.asset_id] += t >= 1560560400 and t + delay > before
    want = {k: n for k, n in want.items() if n and k[0] + delay <= newest}
    assert want and {(r.timestamp, r.asset_id): r["count"] for r in SH.read_asset_metrics(spark, out).collect()} == want
    hours = {r.timestamp: r.tph for r in SH.read_hourly_throughput(spark, out, delay).collect()}
    per_hour = Counter()
    for (t, _), n in want.items():
        per_hour[t] += n
    assert hours == {t: per_hour[t] for t in range(1560560400, newest - delay + 1, 3600)}


def test_hourly_streams_with_a_long_delay_equal_batch(spark, every_hour):
    run, delay = _run_dir(), 20 * 86400
    copy_files(_ledger_files(spark, every_hour, run), os.path.join(run, "in"))
    out = os.path.join(run, "out")
    SH.start_hourly_metrics(ledger_stream(spark, os.path.join(run, "in"), 1), out, os.path.join(run, "ck"), delay, trigger=ONCE).awaitTermination()
    closed = F.col("timestamp") <= jobs.ledger_high_water_marks(spark, every_hour).first().max_timestamp - delay
    for got, batch in ((SH.read_hourly_throughput(spark, out, delay), jobs.misc_metrics_table), (SH.read_asset_metrics(spark, out), jobs.asset_metrics_table)):
        want = batch(spark, every_hour).where(closed)
        assert want.count() > 3000 and rows(got, want.columns) == rows(want)


def test_balance_stream_matches_upsert_of_latest_legs(spark, base):
    run = _run_dir()
    copy_files(_ledger_files(spark, base, run), os.path.join(run, "in"))
    t = Tables(spark, base)
    SB.start_balances(ledger_stream(spark, os.path.join(run, "in"), 1), t.accounts, os.path.join(run, "out"),
                      os.path.join(run, "ck"), trigger=ONCE).awaitTermination()
    got = SB.read_balances(spark, os.path.join(run, "out"), t.genesis_balances)
    before = rows(got)
    # A snapshot covering every batch leaves the state as it was.
    assert SB.compact_balances(spark, os.path.join(run, "out"), t.genesis_balances) is not None
    assert rows(SB.read_balances(spark, os.path.join(run, "out"), t.genesis_balances)) == before
    led = jobs.ledger_load_validate(spark, base)
    latest = latest_balances(led, t.accounts).select(
        "address", "index", "timestamp", "txid", "balance",
        F.lit(None).cast("decimal(8,4)").alias("price"), F.lit(None).cast("decimal(28,4)").alias("realized_cap"))
    want = upsert_balances(t.genesis_balances, latest)
    cols = ["address", "index", "timestamp", "txid", "balance"]
    assert rows(got, cols) == rows(want, cols)


def test_candle_stream_matches_batch(spark, base):
    run = _run_dir()
    files = deliver(Tables(spark, base).price_pages, "fetched_at", os.path.join(run, "all"), 4)
    copy_files(files + files[:1], os.path.join(run, "in"))
    SC.start_price_candles(price_page_stream(spark, os.path.join(run, "in"), 1), os.path.join(run, "out"),
                           os.path.join(run, "ck"), trigger=ONCE).awaitTermination()
    assert rows(SC.read_candles(spark, os.path.join(run, "out"))) == rows(jobs.price_candle_job(spark, base))


def test_flow_monitor_streams_match_batch(spark, base):
    run = _run_dir()
    copy_files(_ledger_files(spark, base, run), os.path.join(run, "in"))
    t = Tables(spark, base)
    SM.start_exchange_inflows(ledger_stream(spark, os.path.join(run, "in"), 1), t.accounts, t.exchange_list,
                              os.path.join(run, "inflows"), os.path.join(run, "ck1"), 100,
                              trigger=ONCE).awaitTermination()
    got = SM.read_inflows(spark, os.path.join(run, "inflows"))
    assert got.count() > 0
    assert rows(got) == rows(jobs.exchange_inflow_monitor(spark, base, min_coins=100))
    SM.start_watchlist_alerts(ledger_stream(spark, os.path.join(run, "in"), 1), t.accounts, t.exceptional_list,
                              os.path.join(run, "watch"), os.path.join(run, "ck2"), 1000,
                              trigger=ONCE).awaitTermination()
    got = SM.read_watchlist_alerts(spark, os.path.join(run, "watch"), 1000)
    assert got.count() > 0
    assert rows(got) == rows(jobs.watchlist_alerts_in_order(spark, base, min_coins=1000))


def test_balance_stream_compacted_mid_way_matches_batch(spark, base):
    run = _run_dir()
    files = _ledger_files(spark, base, run)
    t = Tables(spark, base)
    src, out, ck = (os.path.join(run, n) for n in ("in", "out", "ck"))
    copy_files(files[:3], src)
    SB.start_balances(ledger_stream(spark, src, 1), t.accounts, out, ck, trigger=ONCE).awaitTermination()
    assert SB.compact_balances(spark, out, t.genesis_balances) is not None
    copy_files(files[3:], src)
    SB.start_balances(ledger_stream(spark, src, 1), t.accounts, out, ck, trigger=ONCE).awaitTermination()
    got = SB.read_balances(spark, out, t.genesis_balances)
    led = jobs.ledger_load_validate(spark, base)
    latest = latest_balances(led, t.accounts).select(
        "address", "index", "timestamp", "txid", "balance",
        F.lit(None).cast("decimal(8,4)").alias("price"), F.lit(None).cast("decimal(28,4)").alias("realized_cap"))
    cols = ["address", "index", "timestamp", "txid", "balance"]
    assert rows(got, cols) == rows(upsert_balances(t.genesis_balances, latest), cols)


def test_accounts_opened_while_the_stream_runs_are_known(spark, data_dir):
    base, run = os.path.join(data_dir, "odd"), _run_dir()
    files = _ledger_files(spark, base, run)
    t = Tables(spark, base)
    known, src, out, ck = (os.path.join(run, n) for n in ("accounts", "in", "out", "ck"))
    early = set()
    for r in spark.read.parquet(*files[:3]).select("sender_address_index", "receiver_address_index", "close_address_index").collect():
        early |= set(r)
    is_early = F.col("index").isin(sorted(early - {None}))

    class LaterAccounts:
        """Stores the other accounts before the fourth batch reads the table."""

        batches = 0

        def __call__(self):
            if self.batches in (0, 3):
                t.accounts.where(is_early if self.batches == 0 else ~is_early).write.mode("append").parquet(known)
            self.batches += 1
            return spark.read.parquet(known)

    copy_files(files, src)
    SB.start_balances(ledger_stream(spark, src, files_per_trigger=1), LaterAccounts(), out, ck, trigger=ONCE).awaitTermination()
    whole = os.path.join(run, "whole")
    SB.start_balances(ledger_stream(spark, src), t.accounts, whole, os.path.join(run, "ck2"), trigger=ONCE).awaitTermination()
    assert rows(SB.read_balances(spark, out, t.genesis_balances)) == rows(SB.read_balances(spark, whole, t.genesis_balances))
