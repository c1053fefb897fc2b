"""Declared schemas of the input tables and of the tables this library writes."""

from __future__ import annotations

from pyspark.sql import types as T

BASE = T.DecimalType(24, 0)
PRICE = T.DecimalType(12, 6)
STORED_PRICE = T.DecimalType(8, 4)
REALIZED = T.DecimalType(28, 4)
COINS = T.DecimalType(30, 6)
MONEY = T.DecimalType(24, 2)
ASSET_VOLUME = T.DecimalType(36, 0)
CANDLE_VOLUME = T.DecimalType(28, 6)


def _s(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LEDGER_COLUMNS = (
    "index", "timestamp", "txid", "type", "asset_id",
    "sender_address_index", "receiver_address_index", "close_address_index",
    "amount", "close_amount", "sender_balance", "receiver_balance", "close_balance",
)

LEDGER_TXNS = _s(
    ("index", T.LongType()), ("timestamp", T.LongType()), ("txid", T.StringType()),
    ("type", T.StringType()), ("asset_id", T.LongType()),
    ("sender_address_index", T.LongType()), ("receiver_address_index", T.LongType()),
    ("close_address_index", T.LongType()),
    ("amount", BASE), ("close_amount", BASE),
    ("sender_balance", BASE), ("receiver_balance", BASE), ("close_balance", BASE),
    ("note", T.StringType()), ("ingested_at", T.TimestampType()),
)

ACCOUNTS = _s(("index", T.LongType()), ("address", T.StringType()))

BLOCKS = _s(
    ("round", T.LongType()), ("timestamp", T.LongType()),
    ("rewardspool_balance", BASE), ("feesink_balance", BASE),
)

BALANCE_STATE = _s(
    ("address", T.StringType()), ("index", T.LongType()), ("timestamp", T.LongType()),
    ("txid", T.StringType()), ("balance", BASE), ("price", STORED_PRICE),
    ("realized_cap", REALIZED),
)
GENESIS_BALANCES = BALANCE_STATE

ADDRESS_LIST = _s(("address", T.StringType()), ("owner", T.StringType()), ("url", T.StringType()))
EXCEPTIONAL_LIST = ADDRESS_LIST
EXCHANGE_LIST = ADDRESS_LIST

DAILY_PRICES = _s(("timestamp", T.StringType()), ("price", T.StringType()))

PRICE_PAGES = _s(
    ("pair", T.StringType()), ("since", T.LongType()), ("until", T.LongType()),
    ("fetched_at", T.TimestampType()), ("status", T.IntegerType()), ("body", T.StringType()),
)

ACCOUNT_SNAPSHOTS = _s(
    ("address", T.StringType()), ("fetched_at", T.TimestampType()), ("body", T.StringType()),
)

INPUTS = {
    "ledger_txns": LEDGER_TXNS,
    "accounts": ACCOUNTS,
    "blocks": BLOCKS,
    "genesis_balances": GENESIS_BALANCES,
    "exceptional_list": EXCEPTIONAL_LIST,
    "exchange_list": EXCHANGE_LIST,
    "daily_prices": DAILY_PRICES,
    "price_pages": PRICE_PAGES,
    "account_snapshots": ACCOUNT_SNAPSHOTS,
}

# Candle as the price service returns it. Numbers are read as text and cast
# with explicit rounding, so no value passes through a binary float.
CANDLE_BODY = T.StructType([
    T.StructField("history", T.ArrayType(_s(
        ("timestamp", T.LongType()), ("low", T.StringType()), ("high", T.StringType()),
        ("open", T.StringType()), ("close", T.StringType()), ("volume", T.StringType()),
    )), True),
])

ACCOUNT_BODY = _s(
    ("address", T.StringType()), ("balance", T.StringType()),
    ("status", T.StringType()), ("round", T.LongType()),
)
