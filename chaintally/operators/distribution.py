"""Hourly aggregates over the balance state, computed as running sums.

Every hourly state metric is a sum over addresses of a per-address term
(a tier flag, the balance, the realized value, ...). When an address gets a
new version, the sum changes by ``term(new) - term(previous)``. So the state
of every hour follows from one pass over the version history:

1. ``lag`` over each address's versions gives the previous version
   (partitioned by address, at most one row per address and hour, so a busy
   address cannot skew a partition beyond its number of active hours);
2. changes are summed per hour (map-side combined, one row per hour out);
3. a running sum over the hour grid gives each hour's totals.

No step ever joins the hours to all addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from chaintally import schemas
from chaintally.config import DEFAULT, ChainConfig


def _by_address():
    return Window.partitionBy("address").orderBy("hour")


def _running():
    # Used only on tables with one row per hour: its single partition holds
    # as many rows as the span has hours, whatever the ledger's size.
    return Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)


def flag_listed(history: DataFrame, listed: DataFrame, name: str = "listed") -> DataFrame:
    """Add a boolean column telling whether the address is on an address list."""
    marks = listed.select("address").distinct().withColumn(name, F.lit(True))
    return history.join(marks, "address", "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def state_terms(cfg: ChainConfig = DEFAULT) -> dict:
    """Per-address terms whose sums give the hourly state metrics."""
    b = F.col("balance")
    terms = {f"over_{n}": (b > F.lit(c * cfg.unit)).cast("long") for n, c in zip(cfg.tier_names, cfg.tier_coins)}
    in_range = b.between(F.lit(cfg.average_min_base), F.lit(cfg.average_max_base))
    terms.update({
        "count": F.lit(1).cast("long"),
        "range_balance": F.when(in_range, b).otherwise(F.lit(0)).cast("decimal(30,0)"),
        "range_count": in_range.cast("long"),
        "all_balance": b.cast("decimal(30,0)"),
        "listed_balance": F.when(F.col("listed"), b).otherwise(F.lit(0)).cast("decimal(30,0)"),
        "all_realized": F.col("realized_cap").cast("decimal(30,4)"),
        "listed_realized": F.when(F.col("listed"), F.col("realized_cap")).otherwise(F.lit(0)).cast("decimal(30,4)"),
    })
    return terms


def hourly_state_sums(history: DataFrame, listed: DataFrame, labels: DataFrame,
                      cfg: ChainConfig = DEFAULT, start: dict | None = None) -> DataFrame:
    """Totals of every state term after each label.

    ``history`` is the version history (``hour`` plus the state columns),
    ``listed`` the exceptional addresses, ``labels`` the processed grid with
    its ``timestamp``. Returns one row per label with the running totals.

    With ``start``, the totals just before the first label, ``history`` needs only the
    addresses that change: their opening versions are part of ``start`` already.
    """
    terms = state_terms(cfg)
    # The terms are worked out after the shuffle, which so carries two amounts for each version.
    h = flag_listed(history, listed).select("address", "hour", "balance", "realized_cap", "listed").repartition("address")
    h = h.select("address", "hour", *[v.alias(k) for k, v in terms.items()])
    changes = h.select(
        "hour",
        *[(F.col(k) - F.coalesce(F.lag(k).over(_by_address()), F.lit(0))).alias(k) for k in terms],
    )
    if start is not None:
        changes = changes.where(F.col("hour") >= F.lit(cfg.first_label))
    per_hour = changes.groupBy("hour").agg(*[F.sum(k).alias(k) for k in terms])
    # Changes before the first label, from the opening balances, count in all totals.
    grid = labels.select(F.col("timestamp").alias("hour"), F.lit(True).alias("_label"))
    joined = grid.join(per_hour, "hour", "full_outer").where(F.col("_label") | (F.col("hour") < F.lit(cfg.first_label)))

    def total(k: str):
        kind = h.schema[k].dataType
        kind = DecimalType(38, kind.scale) if isinstance(kind, DecimalType) else kind
        changed = F.sum(F.coalesce(k, F.lit(0))).over(_running()).cast(kind)
        return changed if start is None else (changed + F.lit(start[k])).cast(kind)

    running = joined.select("hour", "_label", *[total(k).alias(k) for k in terms])
    return running.where("_label").drop("_label").withColumnRenamed("hour", "timestamp")


def balance_metrics(sums: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Addresses over each tier, the address count and the mean holding in coins."""
    mean = F.try_divide(F.col("range_balance").cast("decimal(30,0)"), F.col("range_count").cast("decimal(20,0)"))
    return sums.select(
        F.col("timestamp").cast("long"),
        *[F.col(f"over_{n}").cast("long").alias(f"addresses_over_{n}") for n in cfg.tier_names],
        F.col("count").cast("long").alias("addresses_count"),
        F.round(mean / F.lit(cfg.unit), 2).cast(schemas.MONEY).alias("average_balance"),
    )


def circulating_supply(state: DataFrame, at, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Sum of every balance in the state, in coins; nothing is excluded."""
    return state.agg(F.sum(F.col("balance").cast("decimal(38,0)")).alias("s")).select(
        F.lit(at).cast("long").alias("timestamp"),
        (F.coalesce(F.col("s"), F.lit(0)).cast("decimal(38,0)") / F.lit(cfg.unit)).cast("decimal(38,6)").alias(
            "circulating_supply"
        ),
    )


def exceptional_balances(state: DataFrame, exceptional: DataFrame) -> DataFrame:
    """State rows of the exceptional addresses (a listed address counts once)."""
    return state.join(exceptional.select("address").distinct(), "address", "left_semi")


# Reference SQL (DuckDB), written as a replay: the state after every processed
# label is rebuilt from all versions up to it, then counted.
BALANCE_METRICS_SQL = """
, clean AS ({clean}),
pay AS (
  SELECT c.* FROM clean c
  WHERE c."type" = 'pay' AND c.sender_address_index IN (SELECT "index" FROM accounts)
),
legs AS (
  SELECT "index", "timestamp", 1 AS rnk, sender_address_index AS id, sender_balance AS bal FROM pay
  UNION ALL SELECT "index", "timestamp", 2, receiver_address_index, receiver_balance FROM pay
  UNION ALL SELECT "index", "timestamp", 3, close_address_index, close_balance FROM pay
),
named AS (
  SELECT l.*, a.address, (l."timestamp" // 3600 + 1) * 3600 AS hour
  FROM legs l JOIN accounts a ON a."index" = l.id WHERE l.bal IS NOT NULL
),
legv AS (
  SELECT address, hour, arg_max(bal, "index" * 4 + rnk) AS balance
  FROM named WHERE hour IN (SELECT t FROM priced) GROUP BY address, hour
),
own AS (
  SELECT address, 1560211200 AS hour, balance FROM genesis_balances
  UNION ALL SELECT address, hour, balance FROM legv
),
blk AS (SELECT DISTINCT "timestamp", rewardspool_balance, feesink_balance FROM blocks),
sysb AS (
  SELECT p.t AS hour,
    (SELECT arg_max(rewardspool_balance, "timestamp") FROM blk WHERE "timestamp" < p.t) AS rp,
    (SELECT arg_max(feesink_balance, "timestamp") FROM blk WHERE "timestamp" < p.t) AS fs
  FROM priced p
),
sysv AS (
  SELECT s.address, s.hour, s.balance FROM (
    SELECT '{pool}' AS address, hour, rp AS balance FROM sysb WHERE rp IS NOT NULL
    UNION ALL SELECT '{sink}', hour, fs FROM sysb WHERE fs IS NOT NULL
  ) s WHERE EXISTS (SELECT 1 FROM own o WHERE o.address = s.address AND o.hour <= s.hour)
),
versions AS (
  SELECT address, hour, balance, 0 AS kind FROM own
  UNION ALL SELECT address, hour, balance, 1 FROM sysv
),
state AS (
  SELECT p.t, v.address, arg_max(v.balance, v.hour * 2 + v.kind) AS balance
  FROM priced p JOIN versions v ON v.hour <= p.t GROUP BY p.t, v.address
)
SELECT t AS "timestamp",
  count_if(balance > 1000000000)::BIGINT AS addresses_over_1k,
  count_if(balance > 10000000000)::BIGINT AS addresses_over_10k,
  count_if(balance > 100000000000)::BIGINT AS addresses_over_100k,
  count_if(balance > 1000000000000)::BIGINT AS addresses_over_1m,
  count_if(balance > 10000000000000)::BIGINT AS addresses_over_10m,
  count_if(balance > 100000000000000)::BIGINT AS addresses_over_100m,
  count(*)::BIGINT AS addresses_count,
  round(avg(balance) FILTER (WHERE balance BETWEEN 1000000 AND 100000000000000) / 1000000, 2)::DECIMAL(24,2)
    AS average_balance
FROM state GROUP BY t
"""


def _balance_metrics_sql() -> str:
    from chaintally.config import FEE_SINK, REWARDS_POOL
    from chaintally.operators.hours import priced_labels_sql
    from chaintally.sources.ledger import CLEAN_LEDGER_SQL
    body = BALANCE_METRICS_SQL.replace("{clean}", CLEAN_LEDGER_SQL).replace("{pool}", REWARDS_POOL)
    return priced_labels_sql(body.replace("{sink}", FEE_SINK))


BALANCE_METRICS_SQL = _balance_metrics_sql()
