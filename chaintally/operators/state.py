"""The per-address balance state, for every processed hour in one plan.

Rather than replaying the state hour by hour, the state is kept as a version
history: one row per address and hour in which its row was written. The
state after any hour is the newest version per address at or before it, and
hourly aggregates over the state become running sums of per-version changes
(see ``distribution``). Work grows with the number of versions, which is at
most one per address and active hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally import schemas
from chaintally.config import DEFAULT, SPECIAL_TXID, ChainConfig
from chaintally.functions.columns import hour_label
from chaintally.operators import legs as L
from chaintally.plans.joins import grid_side

STATE_COLUMNS = ("address", "index", "timestamp", "txid", "balance", "price", "realized_cap")


def priced(balance, price):
    """Stored price (half-up, 4 places) and realized value (unrounded price)."""
    return (
        F.round(price, 4).cast(schemas.STORED_PRICE).alias("price"),
        F.round(balance.cast(schemas.BASE) * price.cast(schemas.PRICE), 4).cast(schemas.REALIZED).alias("realized_cap"),
    )


def hourly_leg_versions(ledger: DataFrame, accounts: DataFrame, processed: DataFrame,
                        cfg: ChainConfig = DEFAULT, only_newest: bool = False) -> DataFrame:
    """Latest payment leg per address and processed hour, unpriced.

    Returns ``address, hour, index, timestamp, txid, role, balance, address_index``.
    With ``only_newest``, just the one of the last hour in which each address has any.
    """
    t = F.col("timestamp")
    pay = L.payments(ledger).where((t >= cfg.first_label - 3600) & (t < cfg.now))
    pay = L.resolvable_senders(pay, accounts)
    legs = L.legs_by_id(pay).withColumn("hour", hour_label("timestamp"))
    legs = legs.join(grid_side(processed.select(F.col("timestamp").alias("hour")), cfg), "hour", "left_semi")
    if only_newest:
        return L.latest_legs(legs, accounts, [], ["hour"], newest="hour")
    return L.latest_legs(legs, accounts, ["hour"], [])


def system_leg_versions(ledger: DataFrame, accounts: DataFrame, processed: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """``hourly_leg_versions`` of the system accounts, from their own payments alone."""
    own = F.col("address").isin(cfg.rewards_pool, cfg.fee_sink)
    ids = [r[0] for r in accounts.where(own).select("index").distinct().collect()]
    sender, receiver, close = (F.col(f"{party}_address_index").isin(ids) for party in ("sender", "receiver", "close"))
    return hourly_leg_versions(ledger.where(sender | receiver | close), accounts, processed, cfg).where(own)


def mark_to_price(leg_versions: DataFrame, processed: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Value each hour's latest legs at that hour's price (unrounded, 6 places)."""
    p = grid_side(processed.select(F.col("timestamp").alias("hour"), "price"), cfg)
    v = leg_versions.join(p, "hour", "inner")
    return v.select(
        F.col("hour").cast("long"), "address", F.col("index").cast("long"), "txid",
        F.col("balance").cast(schemas.BASE), F.col("price").cast(schemas.PRICE),
        F.round(F.col("balance") * F.col("price"), 4).cast(schemas.REALIZED).alias("realized_cap"),
    )


def system_versions(leg_versions: DataFrame, genesis: DataFrame, system: DataFrame,
                    cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Versions that set the system accounts to their block balances.

    A system address gets one for every label at which it already has a row
    (from genesis or a payment) and a block exists. It keeps the ``index`` of
    its latest payment leg up to that hour. Only two addresses are involved,
    so the window below is partitioned by address over at most two rows per
    label.
    """
    sys_addr = [cfg.rewards_pool, cfg.fee_sink]
    own = genesis.where(F.col("address").isin(sys_addr)).select(
        "address", F.lit(cfg.genesis_time).cast("long").alias("hour"), F.col("index").cast("long"),
        F.lit(None).cast("long").alias("block_timestamp"), F.lit(None).cast(schemas.BASE).alias("balance"),
        F.lit(0).alias("k"),
    ).unionByName(
        leg_versions.where(F.col("address").isin(sys_addr)).select(
            "address", "hour", F.col("index").cast("long"),
            F.lit(None).cast("long").alias("block_timestamp"), F.lit(None).cast(schemas.BASE).alias("balance"),
            F.lit(0).alias("k"),
        )
    )
    blocks = system.select(
        "address", F.col("timestamp").alias("hour"), F.lit(None).cast("long").alias("index"),
        "block_timestamp", "balance", F.lit(1).alias("k"),
    )
    w = Window.partitionBy("address").orderBy("hour", "k").rowsBetween(Window.unboundedPreceding, 0)
    carried = own.unionByName(blocks).withColumn("index", F.last("index", ignorenulls=True).over(w))
    return carried.where((F.col("k") == 1) & F.col("index").isNotNull()).select(
        "address", "hour", "index", F.col("block_timestamp").alias("timestamp"),
        F.lit(SPECIAL_TXID).alias("txid"), "balance",
    )


def balance_history(leg_versions: DataFrame, genesis: DataFrame, system: DataFrame, processed: DataFrame,
                    cfg: ChainConfig = DEFAULT, system_legs: DataFrame | None = None) -> DataFrame:
    """Every version of the balance state: genesis rows, then per processed hour
    each active address's latest leg and the system accounts' block balances,
    valued at the hour's price. A system version overrides that hour's leg.
    ``system_legs`` are the ``leg_versions`` of the system accounts, if they are at hand:
    then all others are read only once.

    Columns: ``hour`` and the seven state columns.
    """
    legs = leg_versions.select(
        "address", "hour", F.col("index").cast("long"), F.col("timestamp").cast("long"), "txid",
        F.col("balance").cast(schemas.BASE),
    )
    sysv = system_versions(leg_versions if system_legs is None else system_legs, genesis, system, cfg).select(
        "address", "hour", "index", F.col("timestamp").cast("long"), "txid", "balance",
    )
    # A system version and a leg of the same hour: the system version wins. There are two an hour at most.
    hourly = legs.join(grid_side(sysv.select("address", "hour"), cfg), ["address", "hour"], "left_anti").unionByName(sysv)
    p = grid_side(processed.select(F.col("timestamp").alias("hour"), F.col("price").alias("p")), cfg)
    valued = hourly.join(p, "hour", "inner").select(
        F.col("hour").cast("long"), "address", "index", "timestamp", "txid", "balance",
        *priced(F.col("balance"), F.col("p")),
    )
    opening = genesis.select(
        F.lit(cfg.genesis_time).cast("long").alias("hour"), "address", F.col("index").cast("long"),
        F.col("timestamp").cast("long"), "txid", F.col("balance").cast(schemas.BASE),
        F.col("price").cast(schemas.STORED_PRICE), F.col("realized_cap").cast(schemas.REALIZED),
    )
    return opening.unionByName(valued)


def state_at(history: DataFrame, at: int | None = None) -> DataFrame:
    """The balance state after label ``at`` (default: after every version)."""
    h = history if at is None else history.where(F.col("hour") <= at)
    return h.groupBy("address").agg(*(F.max_by(c, "hour").alias(c) for c in STATE_COLUMNS if c != "address"))


def upsert_balances(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert new addresses and overwrite every column of existing ones.

    No check that an update is newer: the update always wins.
    """
    cols = list(STATE_COLUMNS)
    kept = current.join(updates.select("address"), "address", "left_anti")
    return kept.select(*cols).unionByName(updates.select(*cols))


def apply_system_balances(state: DataFrame, system_at: DataFrame, price, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Overwrite the system accounts' rows with their block balances.

    ``system_at`` has ``address, block_timestamp, balance`` for one label. Rows
    of other addresses, and system addresses without a state row, are left
    as they are; ``index`` is kept.
    """
    s = system_at.select("address", F.col("block_timestamp").alias("_ts"), F.col("balance").alias("_bal"))
    j = state.join(s, "address", "left")
    hit = F.col("_bal").isNotNull()
    p = F.lit(price).cast(schemas.PRICE)
    new_price, new_rc = priced(F.col("_bal"), p)
    return j.select(
        "address", "index",
        F.when(hit, F.col("_ts")).otherwise(F.col("timestamp")).cast("long").alias("timestamp"),
        F.when(hit, F.lit(SPECIAL_TXID)).otherwise(F.col("txid")).alias("txid"),
        F.when(hit, F.col("_bal")).otherwise(F.col("balance")).cast(schemas.BASE).alias("balance"),
        F.when(hit, new_price).otherwise(F.col("price")).cast(schemas.STORED_PRICE).alias("price"),
        F.when(hit, new_rc).otherwise(F.col("realized_cap")).cast(schemas.REALIZED).alias("realized_cap"),
    )


def _mark_to_price_sql() -> str:
    from chaintally.operators.hours import priced_labels_sql
    from chaintally.operators.legs import BALANCE_LEGS_SQL
    # The CTEs of the legs query (clean, pay, legs), without its final SELECT.
    ctes = BALANCE_LEGS_SQL.split("WITH ", 1)[1]
    ctes = ctes[:ctes.rindex("\nSELECT")]
    return priced_labels_sql(", " + ctes + """,
hourly AS (
  SELECT p.t AS hour, p.price, l.*, row_number() OVER (
    PARTITION BY p.t, l.address ORDER BY l."index" DESC, l.rnk DESC) AS rn
  FROM priced p JOIN legs l ON l."timestamp" >= p.t - 3600 AND l."timestamp" < p.t
  WHERE l.address IS NOT NULL AND l.balance IS NOT NULL
)
SELECT hour, address, "index", txid, balance::DECIMAL(24,0) AS balance, price::DECIMAL(12,6) AS price,
       round(balance * price, 4)::DECIMAL(28,4) AS realized_cap
FROM hourly WHERE rn = 1
""")


# Reference SQL: each hour's latest legs valued at that hour's price.
MARK_TO_PRICE_SQL = _mark_to_price_sql()
