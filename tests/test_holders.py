"""Reports on holders against plain Python over the balance history, and against SQL."""

import os
from bisect import bisect_right
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from chaintally import jobs
from chaintally.config import DAY, DEFAULT, HOUR
from chaintally.operators.holders import ADDRESS_RETENTION_SQL, DEPOSIT_ADDRESSES_SQL
from chaintally.plans.sinks import materialize
from chaintally.sources.registry import valid_lookups
from chaintally.sources.tables import Tables
from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture
def versions(spark, base):
    found = defaultdict(list)
    for r in jobs.balance_history(spark, base).orderBy("hour").collect():
        found[r.address].append(r)
    return found


def test_profit_of_spent_coins(spark, base, versions):
    left_out = {DEFAULT.rewards_pool, DEFAULT.fee_sink, *(r.address for r in Tables(spark, base).exceptional_list.collect())}
    hours = {r.timestamp: [Decimal(0)] * 6 for r in jobs.processed_hours(spark, base).collect()}
    for address, rows in versions.items():
        for old, new in zip(rows, rows[1:]):
            if address not in left_out and new.balance < old.balance:
                coins, gain = (old.balance - new.balance) / 1000000, new.price - old.price
                parts = (coins, coins * max(gain, 0), coins * max(-gain, 0), coins * new.price, coins * old.price, coins * (new.timestamp - old.timestamp) / DAY)
                hours[new.hour] = [a + b for a, b in zip(hours[new.hour], parts)]
    found = jobs.realized_profit_table(spark, base).collect()
    assert len(found) == len(hours) and any(r.spent for r in found)
    for r in found:
        spent, profit, loss, sold, bought, days = hours[r.timestamp]
        assert (r.spent, r.profit, r.loss) == (spent, *(x.quantize(Decimal("0.01"), ROUND_HALF_UP) for x in (profit, loss)))
        assert r.profit_ratio == (pytest.approx(float(sold / bought)) if bought else None) and r.coin_days == pytest.approx(float(days))


def test_reserves_are_the_balances_of_listed_addresses(spark, base, versions):
    listed = {(r.owner, r.address) for r in Tables(spark, base).exchange_list.collect()}
    found = {(r.timestamp, r.owner): (r.addresses, r.balance) for r in jobs.exchange_reserves_table(spark, base).collect()}
    labels = sorted({t for t, _ in found})
    owners = {owner for owner, _ in listed}
    assert len(labels) == jobs.processed_hours(spark, base).count() and len(found) == len(labels) * len(owners)
    for t in labels[::max(1, len(labels) // 20)] + labels[-1:]:
        want = dict.fromkeys(owners, (0, Decimal(0)))
        for owner, address in listed:
            if held := [v.balance for v in versions[address] if v.hour <= t]:
                want[owner] = (want[owner][0] + 1, want[owner][1] + held[-1] / 1000000)
        assert {owner: found[t, owner] for owner in owners} == want


def test_lookups_beside_the_state(spark, base, versions):
    labels = sorted(r.timestamp for r in jobs.processed_hours(spark, base).collect())
    legs = defaultdict(list)
    for r in jobs.balance_legs(spark, base).collect():
        legs[r.address].append(r.timestamp)
    want = []
    for r in valid_lookups(Tables(spark, base).account_snapshots).collect():
        at = r.fetched_at.timestamp()
        held = [v.balance for v in versions[r.address] if v.hour <= at]
        since = labels[bisect_right(labels, at) - 1] if bisect_right(labels, at) else DEFAULT.first_label - HOUR
        computed = held[-1] / 1000000 if held else None
        want.append((r.address, r.fetched_at, r.balance, computed, None if computed is None else r.balance - computed, sum(since <= t <= at for t in legs[r.address])))
    assert Counter(tuple(r) for r in jobs.balance_audit(spark, base).collect()) == Counter(want)
    if base.endswith("odd"):  # few of its hours are processed, so payments are pending
        assert any(r[5] for r in want)


@pytest.mark.parametrize("job, sql", [(jobs.address_retention, ADDRESS_RETENTION_SQL), (jobs.exchange_deposit_addresses, DEPOSIT_ADDRESSES_SQL)])
def test_holder_reports_match_sql(spark, base, job, sql):
    found = materialize(job(spark, base))
    assert found.count() > 0
    assert_same(rows_of_spark(found, found.columns), rows_of_sql(duck(base), sql, found.columns))
