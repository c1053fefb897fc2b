"""Queries checked against slow, obvious Python versions of their definitions.

Each check loops over hours (or ledger rows) one at a time on the small
tables, the way the definitions read, and compares with the single Spark plan.
"""

import os
import statistics
from decimal import ROUND_HALF_UP, Decimal

import pytest

from chaintally import jobs
from chaintally.config import FEE_SINK, HOUR, REWARDS_POOL, SPECIAL_TXID

Q4 = Decimal("0.0001")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def _labels(spark, base):
    return sorted((r.timestamp, r.price) for r in jobs.hourly_price(spark, base).collect())


def test_system_balances_take_the_latest_block_strictly_before(spark, base):
    blocks = sorted({(r.timestamp, r.rewardspool_balance, r.feesink_balance)
                     for r in spark.read.parquet(os.path.join(base, "blocks.parquet")).collect()})
    labels = [r.timestamp for r in jobs.processed_hours(spark, base).collect()]
    want = set()
    for t in labels:
        before = [b for b in blocks if b[0] < t]
        if not before:
            continue
        latest_ts = max(b[0] for b in before)
        # Repeated rows are copies: every block at that time carries the same balances.
        b = [x for x in before if x[0] == latest_ts][0]
        want.add((t, REWARDS_POOL, latest_ts, b[1]))
        want.add((t, FEE_SINK, latest_ts, b[2]))
    got = {(r.timestamp, r.address, r.block_timestamp, r.balance) for r in jobs.system_balances_hourly(spark, base).collect()}
    assert got == want


def _legs(spark, base):
    """Payment legs (index, rank, timestamp, txid, address, balance) of resolvable payments."""
    accounts = {r["index"]: r.address for r in spark.read.parquet(os.path.join(base, "accounts.parquet")).collect()}
    legs = []
    for r in jobs.ledger_load_validate(spark, base).where("type = 'pay'").collect():
        if r.sender_address_index not in accounts:
            continue
        for rank, (aid, bal) in enumerate(
            [(r.sender_address_index, r.sender_balance), (r.receiver_address_index, r.receiver_balance),
             (r.close_address_index, r.close_balance)], start=1):
            if aid is not None and bal is not None and aid in accounts:
                legs.append((r["index"], rank, r.timestamp, r.txid, accounts[aid], bal))
    return sorted(legs, key=lambda x: x[2])


def test_balance_history_replays_hour_by_hour(spark, base):
    labels = [(t, p) for t, p in _labels(spark, base)]
    processed = {r.timestamp for r in jobs.processed_hours(spark, base).collect()}
    labels = [(t, p) for t, p in labels if t in processed]
    system = {}
    for r in jobs.system_balances_hourly(spark, base).collect():
        system.setdefault(r.timestamp, []).append((r.address, r.block_timestamp, r.balance))
    legs = _legs(spark, base)
    genesis = spark.read.parquet(os.path.join(base, "genesis_balances.parquet")).collect()
    current = {g.address: g["index"] for g in genesis}
    want = {(1560211200, g.address, g["index"], g.timestamp, g.txid, g.balance, g.price, g.realized_cap)
            for g in genesis}
    i = 0
    for t, p in labels:
        while i < len(legs) and legs[i][2] < t - HOUR:
            i += 1
        j = i
        latest = {}
        while j < len(legs) and legs[j][2] < t:
            idx, rank, ts, txid, addr, bal = legs[j]
            if addr not in latest or (idx, rank) > latest[addr][:2]:
                latest[addr] = (idx, rank, ts, txid, bal)
            j += 1
        i = j
        rows = {a: (v[0], v[2], v[3], v[4]) for a, v in latest.items()}
        for a, v in rows.items():
            current[a] = v[0]
        for addr, bts, bal in system.get(t, []):
            if addr in current:
                rows[addr] = (current[addr], bts, SPECIAL_TXID, bal)
        for a, (idx, ts, txid, bal) in rows.items():
            want.add((t, a, idx, ts, txid, bal, p.quantize(Q4, ROUND_HALF_UP),
                      (Decimal(bal) * p).quantize(Q4, ROUND_HALF_UP)))
    got = {tuple(r) for r in jobs.balance_history(spark, base).select(
        "hour", "address", "index", "timestamp", "txid", "balance", "price", "realized_cap").collect()}
    assert got == want


def test_watch_list_grows_forward_in_ledger_order(spark, base):
    seeds = {r.address for r in spark.read.parquet(os.path.join(base, "exceptional_list.parquet")).collect()
             if r.address is not None}
    edges = sorted((r["index"], r.sender, r.close) for r in jobs.native_transfers_since(spark, base).collect()
                   if r.close is not None)
    since = {a: (0, None) for a in seeds}
    # Edges in ledger order: a close counts when its sender was tracked before it.
    for idx, s, c in edges:
        if s in since and (s in seeds or since[s][0] < idx) and c not in since:
            since[c] = (idx, s)
    want = {(a, v[0], v[1], a in seeds) for a, v in since.items()}
    got = {(r.address, r.tracked_since, r.via, r.seed) for r in jobs.propagate_tracked(spark, base).collect()}
    assert got == want


def test_cohort_series_rows_equal_single_day_runs(spark, base):
    series = {r.until: r for r in jobs.cohort_mvrv_daily(spark, base).collect()}
    days = sorted(series)
    assert days[0] == 1560643200 and days[-1] == 1576368000 and len(days) == len(set(days))
    for u in [days[0], days[len(days) // 3], days[len(days) // 2], days[-40], days[-1]]:
        one = jobs.cohort_mvrv(spark, base, until=u).first()
        for c in ("mvrv_30_old", "mvrv_30_young", "mvrv_60_old", "mvrv_60_young"):
            a, b = getattr(series[u], c), getattr(one, c)
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b)), (u, c, a, b)


def test_trailing_volume_and_market_cap_deviation(spark, base):
    native = {r.timestamp: r.volume for r in jobs.native_volume_at(spark, base).collect()}
    trailing = {r.timestamp: r.volume for r in jobs.trailing_native_volume(spark, base).collect()}
    labels = sorted(native)
    for t in labels:
        assert trailing[t] == sum(native[u] for u in labels if t - 86400 <= u <= t)
    caps = sorted((r.timestamp, float(r.market_cap)) for r in jobs.economics_table(spark, base).collect())
    dev = {r.timestamp: r for r in jobs.market_cap_expanding_stddev(spark, base).collect()}
    for k, (t, _) in enumerate(caps):
        earlier = [c for _, c in caps[:k]]
        assert dev[t].prior_count == k
        if k < 3:
            assert dev[t].stddev == 0
        else:
            sd = statistics.stdev(earlier)
            assert abs(dev[t].stddev - sd) <= 1e-9 * max(1.0, sd)


def _r(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def test_economics_from_the_state_after_each_hour(spark, base):
    unit = Decimal(10**6)
    listed = {r.address for r in spark.read.parquet(os.path.join(base, "exceptional_list.parquet")).collect()}
    versions = {}
    for r in jobs.balance_history(spark, base).collect():
        versions.setdefault(r.hour, []).append(r)
    prices = dict(_labels(spark, base))
    trailing = {r.timestamp: r.volume for r in jobs.trailing_native_volume(spark, base).collect()}
    labels = sorted(r.timestamp for r in jobs.processed_hours(spark, base).collect())
    state = {}
    for v in versions.get(1560211200, []):
        state[v.address] = (v.balance, v.realized_cap)
    want, caps = {}, []
    for t in labels:
        for v in versions.get(t, []):
            state[v.address] = (v.balance, v.realized_cap)
        p = prices[t]
        sum_e = sum((b for a, (b, _) in state.items() if a in listed), Decimal(0))
        rc_all = sum((rc for _, rc in state.values()), Decimal(0))
        rc_e = sum((rc for a, (_, rc) in state.items() if a in listed), Decimal(0))
        ts = Decimal(10**10) - _r(sum_e / unit, 2)
        rc = _r(_r(rc_all / unit, 2) - rc_e / unit, 2)
        mc = _r(ts * p, 2)
        s = statistics.stdev([float(c) for c in caps]) if len(caps) >= 3 else 0.0
        vol = Decimal(trailing[t]) / unit
        want[t] = dict(
            tradeable_supply=ts, realized_cap=rc, market_cap=mc,
            mvrv_ratio=float(_r(mc / rc, 3)) if rc > 0 else None,
            mvrv_zscore=round(float(mc - rc) / s, 3) if s else None,
            realized_price=float(_r(rc / ts, 3)) if ts else None,
            token_velocity=float(_r(vol / ts, 3)) if ts else None,
            nvt=float(_r(mc / vol, 3)) if vol > 0 else 0.0,
            price=_r(p, 4),
        )
        caps.append(mc)
    got = {r.timestamp: r.asDict() for r in jobs.economics_table(spark, base).collect()}
    assert set(got) == set(want)
    for t, w in want.items():
        g = got[t]
        for k, v in w.items():
            if isinstance(v, float):
                # Halves may round either way in the last place.
                assert g[k] is not None and abs(g[k] - v) <= 0.0010001, (t, k, g[k], v)
            else:
                assert g[k] == v, (t, k, g[k], v)


def test_state_views_after_an_hour(spark, base):
    labels = sorted(r.timestamp for r in jobs.processed_hours(spark, base).collect())
    at = labels[len(labels) // 2]
    state = {}
    for r in sorted(jobs.balance_history(spark, base).collect(), key=lambda r: r.hour):
        if r.hour <= at:
            state[r.address] = (r.address, r["index"], r.timestamp, r.txid, r.balance, r.price, r.realized_cap)
    got = {tuple(r) for r in jobs.balance_state_table(spark, base, at=at).collect()}
    assert got == set(state.values())
    listed = {r.address for r in spark.read.parquet(os.path.join(base, "exceptional_list.parquet")).collect()}
    got = {tuple(r) for r in jobs.exceptional_balances(spark, base, at=at).collect()}
    assert got == {v for a, v in state.items() if a in listed}
    circ = jobs.circulating_supply(spark, base, at=at).first()
    assert circ.timestamp == at
    assert circ.circulating_supply == sum((v[4] for v in state.values()), Decimal(0)) / Decimal(10**6)


def test_tracked_registry_report_joins_its_sources(spark, base):
    tracked = {r.address: r for r in jobs.propagate_tracked(spark, base).collect()}
    listing = {}
    for r in spark.read.parquet(os.path.join(base, "exceptional_list.parquet")).collect():
        listing.setdefault(r.address, []).append((r.owner, r.url))
    snaps = {r.address: r for r in jobs.account_snapshot_ingest(spark, base).collect()}
    latest = {}
    for r in jobs.native_transfers_since(spark, base).collect():
        for rank, (addr, bal, idx) in enumerate(
                [(r.sender, r.sender_balance, None), (r.receiver, r.receiver_balance, r.receiver_index),
                 (r.close, r.close_balance, r.close_index)], start=1):
            if addr is None or bal is None:
                continue
            if addr not in latest or (r["index"], rank) > latest[addr][0]:
                latest[addr] = ((r["index"], rank), bal, idx, r.txid)
    got = {r.address: r for r in jobs.tracked_registry_report(spark, base).collect()}
    assert set(got) == set(tracked)
    for a, r in got.items():
        if tracked[a].seed:
            assert (r.owner, r.url) in listing[a]
        else:
            assert r.owner == "tracked" and r.url is None
        assert r.status == (snaps[a].status if a in snaps else None)
        if a in latest:
            assert r.balance == latest[a][1] and r.txid == latest[a][3]
        else:
            assert r.balance == (snaps[a].balance if a in snaps else None)
            assert r.account_index == 0 and r.txid is None


def test_registry_prefers_filled_fields(spark, base):
    rows = spark.read.parquet(os.path.join(base, "exceptional_list.parquet")).collect()
    got = {r.address: r for r in jobs.load_address_registry(spark, base).collect()}
    assert set(got) == {r.address for r in rows if r.address is not None}
    for a, g in got.items():
        copies = [r for r in rows if r.address == a]
        assert (g.owner, g.url) in {(r.owner, r.url) for r in copies}
        if any(r.owner is not None for r in copies):
            assert g.owner is not None
