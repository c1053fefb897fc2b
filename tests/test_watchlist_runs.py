"""Daily watch-list runs against lists rebuilt from nothing at every midnight."""

import os
import random
import tempfile
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chaintally import jobs, schemas
from chaintally.config import DAY, DEFAULT
from chaintally.plans.watchlist_runs import read_alerts, run_watchlist

START = DEFAULT.first_label - DEFAULT.first_label % DAY
DAYS = 5


def plain_alerts(payments, day):
    """Alerts of one run: walk the ledger once, as all close-outs before a position decide who is tracked there."""
    tracked, alerts = {"A1"}, set()
    for i, sender, receiver, close, stored in sorted(payments):
        if stored < day:
            if sender in tracked and receiver not in tracked:
                alerts.add(i)
            if close and sender in tracked:
                tracked.add(close)
    return alerts


def made_up_ledger(spark, payments):
    """Large payments among a few addresses, made up for these tests: (index, sender, receiver, close-to party, day stored)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [{"index": i, "timestamp": START + 3600, "txid": f"t{i}", "type": "pay", "asset_id": -1, "sender_address_index": int(s[1:]),
             "receiver_address_index": int(r[1:]), "close_address_index": int(c[1:]) if c else None, "amount": Decimal(2 * 10 ** 13),
             "sender_balance": Decimal(1), "ingested_at": datetime.fromtimestamp(START + day * DAY + 60, timezone.utc)} for i, s, r, c, day in payments]
    rows += [r | {"ingested_at": datetime.fromtimestamp(START + DAYS * DAY - 1, timezone.utc), "close_address_index": 2} for r in rows[::7]]  # later copies differ
    tables = {"ledger_txns": [tuple(r.get(c) for c in schemas.INPUTS["ledger_txns"].names) for r in rows],
              "accounts": [(i, f"A{i}") for i in range(1, 13)], "exceptional_list": [("A1", None, None), ("A1", "twice", None)]}
    for name, values in tables.items():
        spark.createDataFrame(values, schemas.INPUTS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def revisions(alerts):
    return {r["index"]: (r.raised, r.withdrawn) for r in alerts.withColumns({"raised": F.unix_seconds("raised_at"), "withdrawn": F.unix_seconds("withdrawn_at")}).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_late_close_outs_raise_and_withdraw_alerts(spark, seed):
    dice = random.Random(seed)
    names = [f"A{i}" for i in range(1, 13)]
    payments = []
    for i in range(1, 121):
        sender, receiver, close = dice.sample(names, 3)
        payments.append((i, sender, receiver, close if dice.random() < 0.2 else None, dice.randrange(DAYS)))
    want = {}
    for day in range(1, DAYS + 1):
        found = plain_alerts(payments, day)
        for i in found:
            raised, withdrawn = want.setdefault(i, (START + day * DAY, None))
            assert withdrawn is None  # a withdrawn alert never returns
        want |= {i: (raised, START + day * DAY) for i, (raised, withdrawn) in want.items() if withdrawn is None and i not in found}
    assert any(w for _, w in want.values()) and any(r > START + DAY for r, _ in want.values())

    folder = made_up_ledger(spark, payments)
    assert revisions(jobs.watchlist_alert_revisions(spark, folder)) == want
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for day in (1, 2, 2, 4, 5):  # one midnight at a time, one repeated, two at once
        run_watchlist(spark, folder, out, START + day * DAY)
    assert revisions(read_alerts(spark, out)) == want


def test_standing_alerts_are_those_of_the_whole_ledger(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    found = jobs.watchlist_alert_revisions(spark, base)
    standing = found.where("withdrawn_at is null").select("index", "txid", "receiver")
    assert sorted(standing.collect()) == sorted(jobs.watchlist_alerts_in_order(spark, base).collect())
    assert found.where("withdrawn_at <= raised_at").isEmpty()


def test_no_ledger_gives_no_alert(spark):
    assert jobs.watchlist_alert_revisions(spark, made_up_ledger(spark, [])).count() == 0
