"""Supply and valuation indicators per processed hour.

Inputs are the running state totals (``distribution.hourly_state_sums``), the
hourly price and the trailing native volume, all with one row per label. The
deviation of market cap over earlier hours is an expanding window over the
label grid: market cap never depends on an earlier z-score, so no hour has to
wait for the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally import schemas
from chaintally.config import DEFAULT, ChainConfig
from chaintally.functions.columns import ratio

def _earlier():
    # Over the per-hour table only (one row per label), so one partition is small.
    return Window.orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)


def _r2_coins(c):
    """``round(c / 10^6, 2)`` half-up for a base-unit value of scale <= 4."""
    return (F.round(c, -4).cast("decimal(30,0)") / F.lit(10**6)).cast(schemas.MONEY)


def supply_and_caps(sums: DataFrame, prices: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Tradeable supply, realized cap and market cap per label, with the price."""
    total = F.lit(cfg.total_supply_coins).cast(schemas.MONEY)
    tradeable = (total - _r2_coins(F.col("listed_balance"))).cast(schemas.MONEY)
    all_rc = F.col("all_realized").cast("decimal(30,4)")
    listed_rc = F.col("listed_realized").cast("decimal(30,4)")
    # round(round(all / 1e6, 2) - listed / 1e6, 2), kept exact in base units.
    realized = _r2_coins(F.round(all_rc, -4).cast("decimal(30,4)") - listed_rc)
    j = sums.join(prices.select("timestamp", F.col("price").alias("p")), "timestamp", "inner")
    out = j.select("timestamp", "p", tradeable.alias("tradeable_supply"), realized.alias("realized_cap"))
    return out.withColumn(
        "market_cap", F.round(F.col("tradeable_supply") * F.col("p").cast(schemas.PRICE), 2).cast(schemas.MONEY)
    )


def market_cap_stddev(caps: DataFrame) -> DataFrame:
    """Sample deviation of market cap over all earlier labels; 0 below 3 of them."""
    mc = F.col("market_cap").cast("double")
    n = F.count(mc).over(_earlier())
    s = F.stddev_samp(mc).over(_earlier())
    return caps.select(
        "timestamp", n.cast("long").alias("prior_count"),
        F.when(n >= 3, F.coalesce(s, F.lit(0.0))).otherwise(F.lit(0.0)).alias("stddev"),
    )


def economics(sums: DataFrame, prices: DataFrame, trailing: DataFrame, cfg: ChainConfig = DEFAULT,
              earlier_caps: DataFrame | None = None) -> DataFrame:
    """The hourly economics table.

    ``sums`` holds the running state totals per label, ``prices`` the
    unrounded hourly price, ``trailing`` the trailing native volume in base
    units. ``earlier_caps`` (``timestamp, market_cap``) holds the market caps
    of labels computed earlier, which the z-score's deviation also covers.
    Divisions by zero give NULL; NVT is 0 when there is no volume.
    """
    caps = supply_and_caps(sums, prices, cfg)
    if earlier_caps is None:
        dev = market_cap_stddev(caps)
    else:
        both = earlier_caps.select("timestamp", "market_cap").unionByName(caps.select("timestamp", "market_cap"))
        dev = market_cap_stddev(both)
    j = caps.join(dev, "timestamp").join(trailing.select("timestamp", F.col("volume").alias("v")), "timestamp", "left")
    mc, rc, ts = F.col("market_cap"), F.col("realized_cap"), F.col("tradeable_supply")
    v = (F.coalesce(F.col("v"), F.lit(0)).cast("decimal(38,0)") / F.lit(cfg.unit)).cast("decimal(30,6)")
    z = F.when(
        (F.col("prior_count") >= 3) & (F.col("stddev") != 0),
        F.round((mc - rc).cast("double") / F.col("stddev"), 3),
    )
    return j.select(
        F.col("timestamp").cast("long"),
        ts.alias("tradeable_supply"), rc.alias("realized_cap"), mc.alias("market_cap"),
        F.when(rc > 0, ratio(mc, rc, 3)).alias("mvrv_ratio"),
        z.cast("double").alias("mvrv_zscore"),
        ratio(rc, ts, 3).alias("realized_price"),
        ratio(v, ts, 3).alias("token_velocity"),
        F.when(v > 0, ratio(mc, v, 3)).otherwise(F.lit(0.0)).cast("double").alias("nvt"),
        F.round(F.col("p"), 4).cast(schemas.STORED_PRICE).alias("price"),
    )
