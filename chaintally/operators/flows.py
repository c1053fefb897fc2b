"""Flow monitors: exchange inflows, large outflows and the watch list.

All monitors filter the ledger first (type, cursor, amount threshold: filters
that reach the Parquet scan and keep a tiny fraction of rows) and only then
look addresses up, so the joins run on the few candidate rows, not the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.config import DEFAULT, ChainConfig
from chaintally.functions.columns import to_coins
from chaintally.operators.legs import resolve_addresses
from chaintally.plans.sinks import materialize


def inflow_filter(since_index: int = 0, min_coins: int | None = None, cfg: ChainConfig = DEFAULT):
    """Payments after the cursor whose amount or close amount is above ``min_coins``."""
    from chaintally.config import EXCHANGE_MIN_COINS
    min_coins = EXCHANGE_MIN_COINS if min_coins is None else min_coins
    thr = F.lit(min_coins * cfg.unit).cast("decimal(38,0)")
    return (F.col("type") == "pay") & (F.col("index") > since_index) & (
        (F.col("amount") > thr) | (F.col("close_amount") > thr))


def exchange_inflows(ledger: DataFrame, accounts: DataFrame, exchanges: DataFrame, since_index: int = 0,
                     min_coins: int | None = None, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Payments after a cursor into exchange addresses, above a threshold.

    A payment qualifies when its ``amount`` or ``close_amount`` is strictly
    above ``min_coins``; only the receiver is matched against the exchange
    list, never the close-to party. One row per payment and distinct owner
    listed for the receiver.
    """
    rows = ledger.where(inflow_filter(since_index, min_coins, cfg))
    owners = exchanges.select(F.col("address").alias("receiver"), "owner").distinct()
    r = resolve_addresses(rows, accounts).join(owners, "receiver", "inner")
    return r.select(
        "index", "timestamp", "txid", "sender", "receiver", "close",
        to_coins("amount").alias("amount"), to_coins("close_amount").alias("close_amount"), "owner",
    )


def outflows_to_untracked(transfers: DataFrame, tracked: DataFrame, min_coins: int | None = None) -> DataFrame:
    """Transfers above ``min_coins`` from a tracked sender to an untracked receiver.

    ``tracked`` has an ``address`` column; ``close_amount`` does not count.
    """
    from chaintally.config import LARGE_OUTFLOW_COINS
    min_coins = LARGE_OUTFLOW_COINS if min_coins is None else min_coins
    t = tracked.select("address").distinct()
    big = transfers.where((F.col("amount") > F.lit(min_coins)) & F.col("receiver").isNotNull())
    out = big.join(t.withColumnRenamed("address", "sender"), "sender", "left_semi").join(
        t.withColumnRenamed("address", "receiver"), "receiver", "left_anti"
    )
    return out.select("index", "txid", "receiver")


def close_edges(transfers: DataFrame) -> DataFrame:
    """Close-out edges ``sender -> close`` at ledger position ``index``."""
    return transfers.where(F.col("close").isNotNull()).select("sender", "close", "index")


def propagate_tracked(edges: DataFrame, seeds: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Grow a watch list along close-outs, forward in ledger order only.

    ``tracked_since(x)`` is the smallest ``index`` of an edge ``s -> x`` with
    ``tracked_since(s) < index``; seeds keep 0. A close made before its sender
    became tracked does not count.

    Evaluated semi-naively: each round joins the edges only with the
    addresses whose ``tracked_since`` fell in the previous round, and stops
    when none does. The number of rounds is the longest chain of close-outs.
    Each round's table is checkpointed to the session's checkpoint folder, so
    the lineage stays short and a lost executor recomputes one round only.
    """
    e = edges.select("sender", F.col("close").alias("address"), "index")
    if checkpoint:
        e = materialize(e)
    tracked = seeds.select("address").where(F.col("address").isNotNull()).distinct().select(
        "address", F.lit(0).cast("long").alias("tracked_since"), F.lit(None).cast("string").alias("via"),
        F.lit(True).alias("seed"),
    )
    if checkpoint:
        tracked = materialize(tracked)
    delta = tracked.select("address", "tracked_since")
    while True:
        cand = e.join(
            delta.select(F.col("address").alias("sender"), F.col("tracked_since").alias("s_since")), "sender"
        ).where(F.col("index") > F.col("s_since"))
        best = cand.groupBy("address").agg(F.min_by(F.struct("index", "sender"), "index").alias("b")).select(
            "address", F.col("b.index").alias("c_since"), F.col("b.sender").alias("c_via")
        )
        merged = tracked.join(best, "address", "full_outer")
        better = F.col("c_since").isNotNull() & (F.col("tracked_since").isNull() | (F.col("c_since") < F.col("tracked_since")))
        nxt = merged.select(
            "address",
            F.when(better, F.col("c_since")).otherwise(F.col("tracked_since")).alias("tracked_since"),
            F.when(better, F.col("c_via")).otherwise(F.col("via")).alias("via"),
            F.coalesce(F.col("seed"), F.lit(False)).alias("seed"),
            better.alias("_changed"),
        )
        nxt = materialize(nxt) if checkpoint else nxt.cache()
        delta = nxt.where("_changed").select("address", "tracked_since")
        tracked = nxt.drop("_changed")
        if delta.isEmpty():
            break
    return tracked


def tracked_at(transfers: DataFrame, tracked: DataFrame, min_coins: int | None = None) -> DataFrame:
    """Transfers above ``min_coins`` from an address tracked at that moment to one
    untracked at that moment (untracked, or tracked only from this index on)."""
    from chaintally.config import LARGE_OUTFLOW_COINS
    min_coins = LARGE_OUTFLOW_COINS if min_coins is None else min_coins
    big = transfers.where((F.col("amount") > F.lit(min_coins)) & F.col("receiver").isNotNull())
    s = tracked.select(F.col("address").alias("sender"), F.col("tracked_since").alias("s_since"), F.col("seed").alias("s_seed"))
    r = tracked.select(F.col("address").alias("receiver"), F.col("tracked_since").alias("r_since"))
    j = big.join(s, "sender", "inner").where(F.col("s_seed") | (F.col("s_since") < F.col("index")))
    j = j.join(r, "receiver", "left").where(F.col("r_since").isNull() | (F.col("r_since") >= F.col("index")))
    return j.select("index", "txid", "receiver")


# Reference SQL (DuckDB): exchange inflows with the default cursor 0 and threshold.
EXCHANGE_INFLOWS_SQL = """
WITH clean AS ({clean})
SELECT c."index", c."timestamp", c.txid, s.address AS sender, r.address AS receiver, cl.address AS "close",
       (c.amount / 1000000)::DECIMAL(30,6) AS amount, (c.close_amount / 1000000)::DECIMAL(30,6) AS close_amount,
       e.owner
FROM clean c
JOIN accounts s ON s."index" = c.sender_address_index
LEFT JOIN accounts r ON r."index" = c.receiver_address_index
LEFT JOIN accounts cl ON cl."index" = c.close_address_index
JOIN (SELECT DISTINCT address, owner FROM exchange_list) e ON e.address = r.address
WHERE c."type" = 'pay' AND c."index" > 0
  AND (c.amount > 1000000000000 OR c.close_amount > 1000000000000)
"""

# Reference SQL: native transfers above 15,000,000 coins from listed to unlisted addresses.
LARGE_OUTFLOWS_SQL = """
WITH clean AS ({clean}),
listed AS (SELECT DISTINCT address FROM exceptional_list)
SELECT c."index", c.txid, r.address AS receiver
FROM clean c
JOIN accounts s ON s."index" = c.sender_address_index
JOIN accounts r ON r."index" = c.receiver_address_index
WHERE c.asset_id = -1 AND c."timestamp" < 1576368000 AND c."index" > 0
  AND (c.amount != 0 OR (c.amount = 0 AND c.close_amount > 0))
  AND c.amount > 15000000000000
  AND s.address IN (SELECT address FROM listed)
  AND r.address NOT IN (SELECT address FROM listed)
"""


def _with_clean(sql: str) -> str:
    from chaintally.sources.ledger import CLEAN_LEDGER_SQL
    return sql.replace("{clean}", CLEAN_LEDGER_SQL)


EXCHANGE_INFLOWS_SQL = _with_clean(EXCHANGE_INFLOWS_SQL)
LARGE_OUTFLOWS_SQL = _with_clean(LARGE_OUTFLOWS_SQL)
