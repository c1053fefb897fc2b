"""The hour grid, the price of every hour and the system accounts' balances.

An hour label ``t`` names the hour ``[t - 3600, t)``. Every table here has at
most one row per label, so its size is bounded by the time span
(``ChainConfig.max_labels``), never by the ledger's volume. That bound is what
allows the unpartitioned windows below, which run over about 8,760 rows a
year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally import schemas
from chaintally.config import DEFAULT, HOUR, ChainConfig
from chaintally.functions.columns import ceil_hour, hour_label, utc_date

def _by_label():
    return Window.orderBy("timestamp")


def label_range(first, last) -> DataFrame:
    """Column expression: labels ``first, first+3600, ... <= last`` as an array."""
    return F.when(
        last >= first, F.sequence(first.cast("long"), last.cast("long"), F.lit(HOUR).cast("long"))
    ).otherwise(F.array().cast("array<bigint>"))


def last_closed(newest, cfg: ChainConfig):
    """The latest time up to which hours are closed; NULL, so no hour, while the ledger has no valid row."""
    return F.when(newest.isNotNull(), F.least(F.lit(cfg.now), newest))


def closed_labels(valid_ledger: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Closed labels from the first label: ``t <= now`` and ``t <= max(timestamp)``.

    ``valid_ledger`` only needs plausible timestamps; repeats do not move the
    maximum, so no deduplication is needed here.
    """
    m = valid_ledger.agg(F.max("timestamp").alias("m"))
    last = last_closed(F.col("m"), cfg)
    last = last - F.pmod(last - F.lit(cfg.first_label), F.lit(HOUR))
    return m.select(F.explode(label_range(F.lit(cfg.first_label), last)).alias("timestamp")).select(
        F.col("timestamp").cast("long"), (F.col("timestamp") - HOUR).cast("long").alias("since")
    )


def candle_price_by_label(candles: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Close of the newest main-pair candle in ``[t - tolerance, t]`` for each label.

    An as-of join without a window: a candle at ``c`` can only serve the labels
    from ``ceil_hour(c)`` to ``c + tolerance``, at most 13 of them, so each
    candle is expanded to those labels and the newest candle per label wins.
    The expansion has a fixed bound and the aggregation combines map-side.
    """
    c = candles.where(F.col("pair") == cfg.price_pair).select("timestamp", "close")
    first = ceil_hour(F.col("timestamp"))
    last = F.col("timestamp") + cfg.price_tolerance
    last = last - F.pmod(last, F.lit(HOUR))
    served = c.select(
        F.explode(label_range(first, last)).alias("label"), "timestamp", "close"
    )
    return served.groupBy("label").agg(
        F.max_by("close", "timestamp").alias("close")
    ).withColumnRenamed("label", "timestamp")


def hourly_price(labels: DataFrame, daily: DataFrame, candles: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """USD price at the end of every label.

    Labels whose UTC date is before the cutover take that date's daily price;
    later labels take the newest candle close within the tolerance. A missing
    price is NULL. No label ever uses a candle later than itself.
    """
    t = F.col("timestamp")
    early = labels.where(t < cfg.price_cutover).withColumn("date", utc_date(t)).join(
        daily.select("date", "price"), "date", "left"
    ).select("timestamp", F.col("price").cast(schemas.PRICE), F.lit("daily").alias("source"))
    late = labels.where(t >= cfg.price_cutover).join(
        candle_price_by_label(candles, cfg), "timestamp", "left"
    ).select("timestamp", F.col("close").cast(schemas.PRICE).alias("price"), F.lit("candle").alias("source"))
    return early.unionByName(late)


def processed_labels(labels: DataFrame, prices: DataFrame) -> DataFrame:
    """Priced labels: the closed labels up to, not including, the first unpriced one.

    Returns ``timestamp``, ``since`` and ``price``. The running flag is an
    unpartitioned window over the label grid, whose size is bounded by the
    time span.
    """
    p = labels.join(prices.select("timestamp", "price"), "timestamp", "left")
    gap = F.max(F.col("price").isNull().cast("int")).over(
        _by_label().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return p.withColumn("_gap", gap).where(F.col("_gap") == 0).select("timestamp", "since", "price")


def resume_labels(valid_ledger: DataFrame, written: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Labels the hourly job must process after a stop.

    ``written`` is the balance metrics output; its greatest label is the last
    hour fully written. Work resumes at the next label, never one later, so no
    closed hour is skipped; an empty output, or one holding only the genesis
    time, resumes at the first label. Both maxima come from one aggregate.
    """
    both = written.select(F.col("timestamp").cast("long").alias("w"), F.lit(None).cast("long").alias("m")).unionByName(
        valid_ledger.select(F.lit(None).cast("long").alias("w"), F.col("timestamp").cast("long").alias("m"))
    ).agg(F.max("w").alias("w"), F.max("m").alias("m"))
    first = F.when(
        F.col("w").isNull() | (F.col("w") == cfg.genesis_time), F.lit(cfg.first_label)
    ).otherwise(F.col("w") + HOUR)
    last = last_closed(F.col("m"), cfg)
    last = last - F.pmod(last - first, F.lit(HOUR))
    return both.select(F.explode(label_range(first, last)).alias("timestamp")).select(
        F.col("timestamp").cast("long"), (F.col("timestamp") - HOUR).cast("long").alias("since")
    )


def system_balances(labels: DataFrame, blocks: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Rewards-pool and fee-sink balances of the latest block strictly before each label.

    Blocks are reduced to the newest one per label first (a block exactly at
    ``t`` belongs to ``t + 3600``; blocks before the first label all belong to
    it), then carried forward over the label grid, so a stall without blocks
    keeps the last known balances with no age limit. Repeated block rows are
    harmless to ``max_by``.
    """
    b = blocks.select(
        F.greatest(hour_label(F.col("timestamp")), F.lit(cfg.first_label)).alias("timestamp"),
        F.struct("timestamp", "rewardspool_balance", "feesink_balance").alias("b"),
    ).where(F.col("timestamp") <= cfg.now + HOUR)
    per_label = b.groupBy("timestamp").agg(F.max_by("b", "b.timestamp").alias("b"))
    grid = labels.select("timestamp", F.lit(True).alias("_grid")).join(per_label, "timestamp", "full_outer")
    filled = grid.withColumn(
        "b", F.last("b", ignorenulls=True).over(_by_label().rowsBetween(Window.unboundedPreceding, 0))
    ).where(F.col("_grid") & F.col("b").isNotNull())
    pair = F.array(
        F.struct(F.lit(cfg.rewards_pool).alias("address"), F.col("b.rewardspool_balance").alias("balance")),
        F.struct(F.lit(cfg.fee_sink).alias("address"), F.col("b.feesink_balance").alias("balance")),
    )
    return filled.select(
        "timestamp", F.col("b.timestamp").alias("block_timestamp"), F.inline(pair)
    ).select(
        F.col("timestamp").cast("long"), "address", F.col("block_timestamp").cast("long"),
        F.col("balance").cast(schemas.BASE),
    )


# Reference SQL (DuckDB): a CTE ``priced`` of the processed labels (t, price),
# built label by label: closed labels, their daily or candle price, cut before
# the first unpriced label.
PRICED_LABELS_CTE = """
WITH
daily AS ({daily}),
candles AS ({candles}),
bounds AS (
  SELECT least(1576368000, max("timestamp")) AS hi FROM ledger_txns
  WHERE "timestamp" BETWEEN 1560211200 AND 1576368000
),
labels AS (SELECT unnest(range(1560560400, (SELECT hi FROM bounds) + 1, 3600)) AS t),
lp AS (
  SELECT l.t,
    CASE WHEN l.t < 1568764800 THEN (SELECT d.price FROM daily d WHERE d.date = DATE '1970-01-01' + CAST(l.t // 86400 AS INTEGER))
         ELSE (SELECT arg_max(c.close, c."timestamp") FROM candles c
               WHERE c.pair = 'algo-usd' AND c."timestamp" BETWEEN l.t - 43200 AND l.t) END AS price
  FROM labels l
),
priced AS (
  SELECT t, price FROM lp
  WHERE t < coalesce((SELECT min(t) FROM lp WHERE price IS NULL), 9223372036854775807)
)
"""


def priced_labels_sql(body: str) -> str:
    """Reference SQL ``body`` preceded by the ``priced`` label CTE."""
    from chaintally.sources.prices import CANDLES_SQL, DAILY_PRICES_SQL
    cte = PRICED_LABELS_CTE.replace("{daily}", DAILY_PRICES_SQL).replace("{candles}", CANDLES_SQL)
    return cte + body


# Reference SQL: the processed hour grid.
PROCESSED_HOURS_SQL = priced_labels_sql("SELECT t AS \"timestamp\", t - 3600 AS since FROM priced")


# Reference SQL: the price of every closed label, before the cut at the first missing price.
HOURLY_PRICE_SQL = priced_labels_sql("""
SELECT t AS "timestamp", price::DECIMAL(12,6) AS price,
       CASE WHEN t < 1568764800 THEN 'daily' ELSE 'candle' END AS source
FROM lp
""")

# Reference SQL: system-account balances of the latest block strictly before each processed label.
SYSTEM_BALANCES_SQL = priced_labels_sql("""
, latest AS (
  SELECT p.t, (SELECT max(b."timestamp") FROM blocks b WHERE b."timestamp" < p.t) AS bt FROM priced p
),
blk AS (SELECT DISTINCT "timestamp", rewardspool_balance, feesink_balance FROM blocks)
SELECT l.t AS "timestamp", 'SYSREWARDSPOOL' || repeat('A', 40) || 'NQ4Y' AS address, l.bt AS block_timestamp,
       b.rewardspool_balance::DECIMAL(24,0) AS balance
FROM latest l JOIN blk b ON b."timestamp" = l.bt
UNION ALL
SELECT l.t, 'SYSFEESINK' || repeat('A', 44) || 'KZ7U', l.bt, b.feesink_balance::DECIMAL(24,0)
FROM latest l JOIN blk b ON b."timestamp" = l.bt
""")
