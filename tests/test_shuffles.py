"""That the large tables stay where they are read when a few rows are looked up, and that results do not depend on it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from chaintally import schemas
from chaintally.operators import legs as L
from chaintally.operators import state as S
from chaintally.plans import joins
from chaintally.streaming import ledger as SL

START = 1_565_000_000


def _row(index, sender, receiver, close=None):
    row = dict(index=index, timestamp=START + 1800 * index, txid=f"t{index}", type="pay", asset_id=-1, sender_address_index=sender,
               receiver_address_index=receiver, close_address_index=close, amount=Decimal(5), close_amount=None, sender_balance=Decimal(100 + index),
               receiver_balance=Decimal(200 + index), close_balance=None if close is None else Decimal(300 + index), note=None,
               ingested_at=dt.datetime(2019, 8, 6))
    return tuple(row[f] for f in schemas.LEDGER_TXNS.fieldNames())


@pytest.fixture(scope="module")
def ledger(spark):
    # Made up for the test: ids 2 and 5 are one address, id 9 has no account.
    return spark.createDataFrame([_row(1, 1, 2), _row(2, 1, 5), _row(3, 5, 1, 2), _row(4, 9, 1), _row(5, 3, 3)], schemas.LEDGER_TXNS)


@pytest.fixture(scope="module")
def accounts(spark):
    return spark.createDataFrame([(1, "A"), (2, "B"), (5, "B"), (3, "C"), (4, "D")], "index long, address string")


@pytest.fixture
def nothing_fits(spark):
    """Spark broadcasts nothing on its own, as with tables of real size."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unknown_senders_are_left_out_without_a_shuffle(ledger, accounts, nothing_fits):
    known = L.resolvable_senders(ledger, accounts)
    assert "Exchange hashpartitioning" not in _plan(known)
    assert {r["index"] for r in known.collect()} == {1, 2, 3, 5}


@pytest.mark.parametrize("most", [1_000_000, 0])
def test_latest_legs_of_an_address_with_two_accounts(ledger, accounts, monkeypatch, most):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", most)
    rows = {r.address: (r["index"], r.role, int(r.balance), r.address_index) for r in L.latest_balances(ledger, accounts).collect()}
    assert rows == {"A": (3, "receiver", 203, 1), "B": (3, "close", 303, 2), "C": (5, "receiver", 205, 3)}


def test_text_is_not_shuffled_where_only_balances_are_read(ledger, accounts):
    balances = L.latest_legs(L.legs_by_id(ledger), accounts, [], []).select("address", "balance")
    assert "txid" not in _plan(balances).split("== Initial Plan ==")[-1].split("Scan")[0]
    assert "SortAggregate" not in _plan(balances)


def test_accounts_are_reduced_to_the_parties(ledger, accounts, nothing_fits):
    rows = ledger.where("index = 3")
    assert {r["index"] for r in L.accounts_of(rows, accounts).collect()} == {1, 2, 5}


def test_newest_version_follows_the_hour_before_the_index(spark, accounts):
    # Made up for the test: index 7 is older than index 6.
    rows = spark.createDataFrame([_row(6, 1, 3), _row(7, 1, 3)], schemas.LEDGER_TXNS).replace({START + 1800 * 7: START}, subset=["timestamp"])
    hours = spark.createDataFrame([(h,) for h in range(START - START % 3600, START + 20_000, 3600)], "timestamp long")
    legs = S.hourly_leg_versions(rows, accounts, hours, only_newest=True)
    assert {(r.address, r["index"]) for r in legs.collect()} == {("A", 6), ("C", 6)}


@pytest.fixture
def two_batches(spark, tmp_path):
    """The kept copies of a second batch that repeats rows of the first and of its own; all are made up for the test."""
    def batch(*rows):
        fields = schemas.LEDGER_TXNS.fieldNames()
        return spark.createDataFrame([tuple({**dict(zip(fields, _row(index, 1, 2))), "txid": txid, "ingested_at": dt.datetime(2019, 8, day)}.values())
                                      for index, txid, day in rows], schemas.LEDGER_TXNS)

    def kept(columns=()):
        table = str(tmp_path / f"kept{len(columns)}")
        SL.keep_copies(batch((1, "late", 8), (2, "first", 7)), 0, table, columns=columns)
        return SL.keep_copies(batch((1, "early", 6), (2, "again", 9), (3, "second", 9), (3, "first", 8), (3, "first", 8), (4, "only", 9)), 1, table, columns=columns)

    return kept


@pytest.mark.parametrize("most", [1_000_000, 0])
@pytest.mark.parametrize("columns", [(), SL.PAYLOAD])
def test_streams_keep_the_copy_ingested_first(two_batches, monkeypatch, most, columns):
    monkeypatch.setattr(SL, "MAX_BROADCAST_INDEXES", most)
    rows = [(r["index"], r.txid, r.replaces) for r in two_batches(columns).collect()]
    assert sorted(rows) == [(1, "early", True), (3, "first", False), (4, "only", False)]


def test_streams_do_not_shuffle_rows_to_find_copies(two_batches, nothing_fits):
    assert "Exchange hashpartitioning" not in _plan(two_batches())


@pytest.mark.parametrize("most", [1_000_000, 0])
def test_rows_are_parted_by_key_where_they_are(spark, monkeypatch, nothing_fits, most):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", most)
    rows = spark.createDataFrame([("A", 1), ("A", 2), ("B", 1), ("B", None)], "address string, hour long")
    met, others = joins.with_key_in(rows, rows.where("hour = 1 and address = 'A' or hour is null"), "address", "hour")
    if most:
        assert "Exchange hashpartitioning" not in _plan(met) + _plan(others)
    assert {tuple(r) for r in met.collect()} == {("A", 1), ("B", None)}
    assert {tuple(r) for r in others.collect()} == {("A", 2), ("B", 1)}


def test_streams_do_not_shuffle_rows_to_write_them(two_batches, monkeypatch, nothing_fits):
    plans, write = [], SL.write_batch
    monkeypatch.setattr(SL, "write_batch", lambda df, *args: (plans.append(_plan(df)), write(df, *args)))
    two_batches(SL.PAYLOAD)
    assert len(plans) == 2 and not any("Exchange hashpartitioning" in plan for plan in plans)
