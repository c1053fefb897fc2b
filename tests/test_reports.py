"""Reports, written loads and the daily inflow monitor."""

import os
import tempfile
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chaintally import jobs, schemas
from chaintally.config import DAY, DEFAULT, HOUR
from chaintally.operators.reports import EXCHANGE_FLOWS_SQL
from chaintally.plans.inflow_runs import reporting_runs, run_inflow_monitor, save_cursors
from chaintally.sources.prices import load_daily_prices, parse_price_pages, price_quarantine
from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_exchange_flows_match_sql(spark, base):
    found = jobs.exchange_flow_table(spark, base)
    assert_same(rows_of_spark(found, found.columns), rows_of_sql(duck(base), EXCHANGE_FLOWS_SQL, found.columns))


def test_supply_ages_match_the_state_after_an_hour(spark, base):
    found = {(r.timestamp, r.band): tuple(r)[2:] for r in jobs.supply_age_table(spark, base).collect()}
    labels = sorted({t for t, _ in found})
    assert len(found) == 3 * len(labels)
    for t in (labels[0], labels[len(labels) // 2], labels[-1]):
        want = {band: [0, 0, Decimal(0)] for band in ("under_30d", "30d_to_60d", "over_60d")}
        for r in jobs.balance_state_table(spark, base, at=t).collect():
            age = t - r.timestamp
            band = want["under_30d" if age < 30 * DAY else "30d_to_60d" if age < 60 * DAY else "over_60d"]
            band[0] += 1
            band[1] += r.balance
            band[2] += r.realized_cap
        for band, (addresses, balance, realized) in want.items():
            got = found[t, band]
            assert got[:2] == (addresses, Decimal(balance) / 1000000)
            assert abs(got[2] - realized / 1000000) <= Decimal("0.005")


def test_daily_report_adds_up(spark, base):
    days = jobs.daily_network_report(spark, base).orderBy("date").collect()
    hours = jobs.misc_metrics_table(spark, base).agg(F.count("*"), F.sum("tph")).first()
    assert (sum(d.hours for d in days), sum(d.transactions for d in days)) == tuple(hours)
    assert all(d.new_addresses <= d.active_addresses and d.hours <= 24 for d in days)
    genesis = spark.read.parquet(os.path.join(base, "genesis_balances.parquet")).count()
    last = jobs.balance_metrics_table(spark, base).orderBy(F.desc("timestamp")).first()
    assert genesis + sum(d.new_addresses for d in days) == last.addresses_count
    economics = jobs.economics_table(spark, base).orderBy(F.desc("timestamp")).first()
    assert days[-1].market_cap == economics.market_cap


def test_a_load_is_written_once(spark, data_dir):
    base, out = os.path.join(data_dir, "odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert all(jobs.load_tables(spark, base, out, "first").values())

    def saved(name):
        return spark.read.parquet(os.path.join(out, name)).drop("load")

    want = {"ledger": jobs.ledger_load_validate, "ledger_quarantine": jobs.ledger_quarantine, "daily_prices": jobs.daily_price_load,
            "candles": jobs.price_candle_job, "price_quarantine": jobs.price_quarantine, "balance_state": jobs.upsert_balances}
    for name, job in want.items():
        rows = job(spark, base)
        assert saved(name).count() == rows.count() and rows.exceptAll(saved(name).select(rows.columns)).isEmpty(), name
    resumed = jobs.price_job_resume(spark, base, saved("candles"))
    assert sorted(resumed.collect()) == sorted(jobs.price_job_resume(spark, base).collect())
    again = jobs.load_tables(spark, base, out, "first")
    assert not again["ledger"] and not again["candles"]
    assert saved("ledger").count() == jobs.ledger_load_validate(spark, base).count()


def test_price_input_set_aside(spark):
    daily = spark.createDataFrame([("date", "price"), ("6/16/2019", " 1"), ("6/17/2019", "1"), ("6/17/2019", "2 "), ("6/18/2019", "1e3"), ("6/19/2019", "0")],
                                  "timestamp string, price string")
    bodies = [(200, '{"history":[]}'), (200, '{"history":'), (200, '{"history":{}}'), (200, "[1]"), (500, "down"), (200, "")]
    pages = spark.createDataFrame([("algo-usd", i, i + 1, s, b) for i, (s, b) in enumerate(bodies)], "pair string, since long, until long, status int, body string")
    pages = pages.withColumn("fetched_at", F.lit("2019-09-01").cast("timestamp")).select(*schemas.INPUTS["price_pages"].names)
    found = price_quarantine(load_daily_prices(daily), parse_price_pages(pages)).collect()
    assert sorted((r.period, r.content) for r in found if r.source == "daily_prices") == [
        ("6/17/2019", "1"), ("6/17/2019", "2 "), ("6/18/2019", "1e3"), ("6/19/2019", "0"), ("date", "price")]
    assert sorted(r.period for r in found if r.source == "price_pages") == ["1", "2", "3", "5"]
    assert all(r.reason for r in found)


def test_daily_runs_of_the_inflow_monitor_continue_from_their_cursor(spark):
    # Payments made up for this test: (index, day stored, receiver). 15 is stored after 30 was read.
    folder, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    start = DEFAULT.first_label - DEFAULT.first_label % DAY
    payments = [(10, 0, 2), (20, 0, 3), (30, 1, 3), (15, 2, 2), (40, 2, 2), (40, 3, 2)]
    rows = [{"index": i, "timestamp": start + HOUR, "txid": f"t{i}", "type": "pay", "asset_id": -1, "sender_address_index": 1, "receiver_address_index": to,
             "amount": Decimal(2 * 10 ** 12), "sender_balance": Decimal(1), "ingested_at": datetime.fromtimestamp(start + day * DAY + 60, timezone.utc)}
            for i, day, to in payments]
    tables = {"ledger_txns": [tuple(r.get(c) for c in schemas.INPUTS["ledger_txns"].names) for r in rows],
              "accounts": [(1, "A"), (2, "EX"), (3, "B")], "exchange_list": [("EX", None, None)]}
    for name, values in tables.items():
        spark.createDataFrame(values, schemas.INPUTS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    runs = [start + day * DAY for day in range(1, 5)]
    assert [run_inflow_monitor(spark, folder, out, at) for at in runs] == [20, 30, 40, 40]
    assert run_inflow_monitor(spark, folder, out, runs[2]) == 40  # a repeated run
    reported = {(r["index"], r.run_at) for r in spark.read.parquet(os.path.join(out, "inflows")).collect()}
    assert reported == {(10, runs[0]), (40, runs[2])}
    ledger = spark.read.parquet(os.path.join(folder, "ledger_txns.parquet"))
    cursors = save_cursors(ledger, out)  # those of the runs above
    assert cursors.count() == 4
    found = reporting_runs(jobs.exchange_inflow_monitor(spark, folder), ledger, cursors).withColumn("run_at", F.unix_seconds("run_at"))
    assert {(r["index"], r.run_at, r.since_index) for r in found.collect()} == {(10, runs[0], 0), (15, None, None), (40, runs[2], 30)}
    assert sorted(found.collect()) == sorted(reporting_runs(jobs.exchange_inflow_monitor(spark, folder), ledger, save_cursors(ledger, os.path.join(out, "new"))).withColumn(
        "run_at", F.unix_seconds("run_at")).collect())


def test_reports_are_kept_as_tables_and_replays_add_nothing(spark, data_dir):
    base, out = os.path.join(data_dir, "odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for job, name in ((jobs.exchange_flow_table, "exchange_flows"), (jobs.supply_age_table, "supply_age"), (jobs.daily_network_report, "daily_network")):
        early = job(spark, base, now=1560600000, out_dir=out).count()
        rows = job(spark, base, out_dir=out).count()
        assert 0 < early <= rows == job(spark, base, out_dir=out).count() == spark.read.parquet(os.path.join(out, name)).count()
