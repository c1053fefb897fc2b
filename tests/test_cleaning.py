"""Cleaning the ledger: what is kept of repeated rows, and that the other rows are not shuffled for it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from chaintally import schemas
from chaintally.sources import ledger as LG

START = 1_565_000_000


def _row(index, stored, **other):
    row = dict(index=index, timestamp=START + index, txid=f"t{index}", type="pay", asset_id=-1, sender_address_index=1,
               receiver_address_index=2, close_address_index=None, amount=Decimal(5), close_amount=None, sender_balance=Decimal(7),
               receiver_balance=Decimal(9), close_balance=None, note=None, ingested_at=dt.datetime(2019, 8, 6, 0, 0, stored)) | other
    return tuple(row[f] for f in schemas.LEDGER_TXNS.fieldNames())


@pytest.fixture(scope="module")
def log(spark):
    # Made up for the test: index 3 is stored three times, first with amount 11, and index 4 twice alike.
    rows = [_row(i, 10) for i in range(1, 9)] + [_row(3, 5, amount=Decimal(11)), _row(3, 20, amount=Decimal(1)), _row(4, 10)]
    return spark.createDataFrame(rows, schemas.LEDGER_TXNS)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_repeated_rows_are_shuffled(log):
    clean = LG.clean_ledger(log, repeated=LG.repeated_rows(log)).ledger
    assert "hashpartitioning" not in _plan(clean)
    assert {r["index"]: int(r.amount) for r in clean.collect()} == {i: 11 if i == 3 else 5 for i in range(1, 9)}
    assert clean.count() == 8


def test_rows_are_cleaned_alike_when_too_many_repeat(log, monkeypatch):
    want = sorted(map(str, LG.clean_ledger(log, repeated=LG.repeated_rows(log)).ledger.collect()))
    few = sorted(map(str, LG.clean_where(log, "amount > 4").collect()))
    monkeypatch.setattr(LG, "MAX_BROADCAST_INDEXES", 0)
    assert LG.repeated_rows(log) is None
    assert sorted(map(str, LG.clean_ledger(log).ledger.collect())) == want
    assert sorted(map(str, LG.clean_where(log, "amount > 4").collect())) == few == want


def test_selected_rows_are_found_without_shuffling_the_log(spark, log, monkeypatch):
    monkeypatch.setattr(LG, "index_spans", lambda *a: LG.F.lit(True))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in _plan(LG.clean_where(log, "amount > 10"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
