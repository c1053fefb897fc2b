"""Parties of a transaction: address resolution and per-party balance legs.

A payment names up to three parties by account id: sender, receiver and the
close-to party that receives the remainder when the sender closes out. Each
party's balance after the payment is carried on the row, so balances are read,
never summed from amounts.

Skew: one hot wallet sends about a tenth of all rows, so any join on the
sender id has one very large key. The balance path therefore reduces legs to
one row per (account id, bucket) *before* looking addresses up, and decides
whether a sender resolves by anti-joining the few unresolved sender ids
(computed from distinct ids, which aggregate map-side) instead of joining the
wide ledger to the account table on the sender. These ids are computed first and
broadcast, so the ledger is not shuffled to find them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally import schemas
from chaintally.config import DEFAULT, ChainConfig
from chaintally.functions.columns import to_coins
from chaintally.plans.joins import counted_side
from chaintally.plans.sinks import materialize
from chaintally.schemas import LEDGER_COLUMNS


def _lookup(accounts: DataFrame, id_col: str, name: str) -> DataFrame:
    return accounts.select(F.col("index").alias(id_col), F.col("address").alias(name))


def resolve_addresses(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledger rows with the addresses of their parties.

    The sender must resolve (inner join); the receiver and close-to party may
    not (left joins). Account ids are unique, so no row is multiplied.

    Over the whole ledger the hot sender makes one join key very large. The
    account side holds a single row for it, so adaptive execution's skew
    handling splits that key's ledger partition into many tasks and repeats
    the one account row for each; no task has to hold the key's rows. The
    monitors call this only after their filters, on a small fraction of rows.
    """
    # Most rows have no close-to party. Each gets one of many ids that no account has,
    # as equal NULL keys would all go to one task.
    nobody = -1 - F.pmod(F.col("index"), F.lit(4096))
    out = (
        ledger.join(_lookup(accounts, "sender_address_index", "sender"), "sender_address_index", "inner")
        .withColumns({"_receiver": F.coalesce("receiver_address_index", nobody), "_close": F.coalesce("close_address_index", nobody)})
        .join(_lookup(accounts, "_receiver", "receiver"), "_receiver", "left")
        .join(_lookup(accounts, "_close", "close"), "_close", "left")
    )
    return out.select(*LEDGER_COLUMNS, "sender", "receiver", "close")


def accounts_of(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """The accounts that are a party of ``rows``, computed at once.

    For the few rows that a monitor keeps: looking addresses up in these does not shuffle
    the account table, which grows with the ledger.
    """
    parties = F.array("sender_address_index", "receiver_address_index", "close_address_index")
    ids = rows.select(F.explode(parties).alias("index")).where("index is not null").distinct()
    return materialize(accounts.join(counted_side(ids), "index", "left_semi"))


def resolvable_senders(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """``rows`` whose sender id has an account.

    The unresolved ids are found from the distinct sender ids and removed with
    an anti-join; that side is small, so the wide side keeps its partitioning
    and the hot sender never lands in one task.
    """
    ids = rows.select("sender_address_index").distinct()
    unresolved = ids.join(
        accounts.select(F.col("index").alias("sender_address_index")), "sender_address_index", "left_anti"
    )
    return rows.join(counted_side(unresolved), "sender_address_index", "left_anti")


def legs_by_id(pay: DataFrame) -> DataFrame:
    """One row per party of each payment, keyed by account id.

    ``inline`` over a three-element array reads each row once instead of
    scanning it three times for a union. Legs with a NULL party or balance are
    left out.
    """
    legs = F.array(
        F.struct(F.lit("sender").alias("role"), F.lit(1).alias("rank"),
                 F.col("sender_address_index").alias("address_index"), F.col("sender_balance").alias("balance")),
        F.struct(F.lit("receiver").alias("role"), F.lit(2).alias("rank"),
                 F.col("receiver_address_index").alias("address_index"), F.col("receiver_balance").alias("balance")),
        F.struct(F.lit("close").alias("role"), F.lit(3).alias("rank"),
                 F.col("close_address_index").alias("address_index"), F.col("close_balance").alias("balance")),
    )
    return pay.select("index", "timestamp", "txid", F.inline(legs)).where(
        F.col("address_index").isNotNull() & F.col("balance").isNotNull()
    )


def payments(ledger: DataFrame, since: int | None = None, until: int | None = None) -> DataFrame:
    ts = F.col("timestamp")
    p = ledger.where(F.col("type") == "pay")
    if since is not None:
        p = p.where(ts >= since)
    if until is not None:
        p = p.where(ts < until)
    return p


def balance_legs(ledger: DataFrame, accounts: DataFrame, since: int | None = None, until: int | None = None) -> DataFrame:
    """Payments in ``[since, until)`` split into one row per resolved party."""
    pay = resolvable_senders(payments(ledger, since, until), accounts)
    legs = legs_by_id(pay)
    named = legs.join(_lookup(accounts, "address_index", "address"), "address_index", "inner")
    return named.select(
        "index", "timestamp", "txid", "role", "address",
        F.col("address_index").cast("long"), F.col("balance").cast(schemas.BASE),
    )


def _latest(keys: list[str], legs: DataFrame, columns: list[str], newest: str | None = None) -> DataFrame:
    """Per key, the leg with the greatest (index, rank): later payments win and,
    within one payment, close beats receiver beats sender. ``newest`` is a column that counts before both.

    The order is one exact number and every column has an aggregate of its own, so columns
    that nobody reads are not shuffled, and without text among them no rows are sorted.
    """
    order = F.coalesce("index", F.lit(-(1 << 63))).cast("decimal(20,0)") * 4 + F.col("rank")
    if newest:
        order += F.col(newest).cast("decimal(14,0)") * F.lit(Decimal(10**21))
    return legs.withColumn("_order", order).groupBy(*keys).agg(*(F.max_by(c, "_order").alias(c) for c in columns))


def shared_addresses(accounts: DataFrame) -> DataFrame:
    """``address_index`` and ``owner`` of accounts whose address has another account with a smaller id, the ``owner``."""
    key = F.xxhash64("address")
    repeated = counted_side(accounts.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_key"))
    several = accounts.withColumn("_key", key).join(repeated, "_key", "left_semi")
    first = several.groupBy("address").agg(F.min("index").alias("owner"), F.collect_set("index").alias("ids"))
    return first.select(F.explode("ids").alias("address_index"), "owner").where("address_index != owner")


def latest_legs(legs: DataFrame, accounts: DataFrame, keys: list[str], payload: list[str], newest: str | None = None) -> DataFrame:
    """Latest leg per address (and any further keys, such as the hour).

    Legs are reduced per account id, with map-side partial aggregation, so the hot wallet
    contributes one row per key before any shuffle. Only then are addresses looked up. Of
    several ids with one address, the smallest stands for all, so one reduction is enough.
    ``newest`` names a column whose greatest value counts before the order in the ledger.
    """
    owner = F.col("address_index")
    shared = counted_side(shared_addresses(accounts))
    if not shared.isEmpty():
        legs, owner = legs.join(shared, "address_index", "left"), F.coalesce("owner", "address_index")
    columns = ["index", "timestamp", "txid", "role", "balance", "address_index", *payload]
    per_owner = _latest(["_owner", *keys], legs.withColumn("_owner", owner), columns, newest)
    addresses = _lookup(accounts, "_owner", "address").repartition("_owner").distinct()
    return per_owner.join(addresses, "_owner", "inner").select("address", *keys, *columns)


def latest_balances(ledger: DataFrame, accounts: DataFrame, since: int | None = None, until: int | None = None) -> DataFrame:
    """Each address's most recent payment leg in ``[since, until)``."""
    pay = resolvable_senders(payments(ledger, since, until), accounts)
    latest = latest_legs(legs_by_id(pay), accounts, [], [])
    return latest.select(
        "address", F.col("index").cast("long"), F.col("timestamp").cast("long"), "txid", "role",
        F.col("balance").cast(schemas.BASE), F.col("address_index").cast("long"),
    )


def native_transfer_filter(since_index: int = 0, until: int | None = None, cfg: ChainConfig = DEFAULT):
    """The ledger rows that are native transfers after a cursor and before a time."""
    until = cfg.now if until is None else until
    amt, close = F.col("amount"), F.col("close_amount")
    return (
        (F.col("index") > since_index) & (F.col("timestamp") < until) & (F.col("asset_id") == cfg.native_asset)
        & ((amt != 0) | ((amt == 0) & (close > 0)))
    )


def native_transfers(ledger: DataFrame, accounts: DataFrame, since_index: int = 0, until: int | None = None,
                     cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Native-coin transfers after a ledger cursor and before a time, in coins.

    Keeps ``index > since_index``, ``timestamp < until``, the native asset and a
    non-zero amount, or a zero amount that closes out a positive remainder.
    The filters are applied before the address lookups, and the ones on
    ``index``, ``timestamp`` and ``asset_id`` reach the Parquet scan.
    """
    rows = ledger.where(native_transfer_filter(since_index, until, cfg))
    r = resolve_addresses(rows, accounts)
    return r.select(
        "index", "timestamp", "txid",
        "sender", to_coins("sender_balance").alias("sender_balance"),
        "receiver", to_coins("receiver_balance").alias("receiver_balance"),
        F.col("receiver_address_index").alias("receiver_index"),
        to_coins("amount").alias("amount"),
        "close", to_coins("close_balance").alias("close_balance"),
        F.col("close_address_index").alias("close_index"),
        to_coins("close_amount").alias("close_amount"),
        F.col("sender_address_index").alias("sender_index"),
    )


def native_legs(ledger: DataFrame, accounts: DataFrame, until: int | None = None, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Parties of native transfers before ``until``, keyed by account id, with balances in base units."""
    return legs_by_id(resolvable_senders(ledger.where(native_transfer_filter(0, until, cfg)), accounts))


# Reference SQL (DuckDB, input tables as views): native transfers with the
# default cursor 0 and until 1576368000, amounts and balances in coins; the
# body reads a CTE ``clean`` holding the clean ledger.
NATIVE_TRANSFERS_BODY = """
SELECT c."index", c."timestamp", c.txid,
       s.address AS sender, (c.sender_balance / 1000000)::DECIMAL(30,6) AS sender_balance,
       r.address AS receiver, (c.receiver_balance / 1000000)::DECIMAL(30,6) AS receiver_balance,
       c.receiver_address_index AS receiver_index, (c.amount / 1000000)::DECIMAL(30,6) AS amount,
       cl.address AS "close", (c.close_balance / 1000000)::DECIMAL(30,6) AS close_balance,
       c.close_address_index AS close_index, (c.close_amount / 1000000)::DECIMAL(30,6) AS close_amount
FROM clean c
JOIN accounts s ON s."index" = c.sender_address_index
LEFT JOIN accounts r ON r."index" = c.receiver_address_index
LEFT JOIN accounts cl ON cl."index" = c.close_address_index
WHERE c."index" > 0 AND c."timestamp" < 1576368000 AND c.asset_id = -1
  AND (c.amount != 0 OR (c.amount = 0 AND c.close_amount > 0))
"""
NATIVE_TRANSFERS_SQL = "WITH clean AS ({clean})" + NATIVE_TRANSFERS_BODY

# Reference SQL: payment legs over [1560211200, 1576368000), written as a plain union of the three roles.
BALANCE_LEGS_SQL = """
WITH clean AS ({clean}),
pay AS (
  SELECT c.*, s.address AS sender, r.address AS receiver, cl.address AS "close"
  FROM clean c
  JOIN accounts s ON s."index" = c.sender_address_index
  LEFT JOIN accounts r ON r."index" = c.receiver_address_index
  LEFT JOIN accounts cl ON cl."index" = c.close_address_index
  WHERE c."type" = 'pay' AND c."timestamp" >= 1560211200 AND c."timestamp" < 1576368000
),
legs AS (
  SELECT "index", "timestamp", txid, 'sender' AS role, 1 AS rnk, sender AS address,
         sender_address_index AS address_index, sender_balance AS balance FROM pay
  UNION ALL
  SELECT "index", "timestamp", txid, 'receiver', 2, receiver, receiver_address_index, receiver_balance FROM pay
  UNION ALL
  SELECT "index", "timestamp", txid, 'close', 3, "close", close_address_index, close_balance FROM pay
)
SELECT "index", "timestamp", txid, role, address, address_index, balance::DECIMAL(24,0) AS balance
FROM legs WHERE address IS NOT NULL AND balance IS NOT NULL
"""

# Reference SQL: each address's latest leg by (index, role rank).
LATEST_BALANCES_SQL = """
WITH legs AS ({legs_with_rank})
SELECT address, "index", "timestamp", txid, role, balance::DECIMAL(24,0) AS balance, address_index
FROM (
  SELECT *, row_number() OVER (PARTITION BY address ORDER BY "index" DESC, rnk DESC) AS rn FROM legs
) WHERE rn = 1
"""


def _legs_sql() -> tuple[str, str, str]:
    from chaintally.sources.ledger import CLEAN_LEDGER_SQL
    transfers = NATIVE_TRANSFERS_SQL.replace("{clean}", CLEAN_LEDGER_SQL)
    legs = BALANCE_LEGS_SQL.replace("{clean}", CLEAN_LEDGER_SQL)
    with_rank = legs.replace(
        'SELECT "index", "timestamp", txid, role, address, address_index, balance::DECIMAL(24,0) AS balance\nFROM legs',
        'SELECT * FROM legs')
    return transfers, legs, LATEST_BALANCES_SQL.replace("{legs_with_rank}", with_rank)


NATIVE_TRANSFERS_SQL, BALANCE_LEGS_SQL, LATEST_BALANCES_SQL = _legs_sql()
