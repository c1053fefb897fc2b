"""Hourly activity read straight from the clean ledger.

Every metric here is a single ``groupBy`` on the hour label (and asset) with
map-side partial aggregation, so the shuffle carries one row per label and
partition whatever the number of transactions. The aggregate is joined to the
processed hour grid afterwards; both sides of that join have at most one row
per label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally import schemas
from chaintally.config import DEFAULT, HOUR, ChainConfig
from chaintally.functions.columns import hour_label, round_base_to_coins
from chaintally.operators.hours import priced_labels_sql
from chaintally.plans.joins import grid_side


def in_label_span(ledger: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Rows that can fall in a label between the first label and now.

    A literal range that Parquet can push into the scan; the exact set of
    labels is applied by the join with the grid.
    """
    ts = F.col("timestamp")
    return ledger.where((ts >= cfg.first_label - HOUR) & (ts < cfg.now))


def misc_metrics(ledger: DataFrame, labels: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """``tph``: transactions of any type per label, 0 for an empty hour."""
    counts = in_label_span(ledger, cfg).groupBy(hour_label("timestamp").alias("timestamp")).agg(
        F.count(F.lit(1)).alias("tph")
    )
    return grid_side(labels.select("timestamp"), cfg).join(counts, "timestamp", "left").select(
        F.col("timestamp").cast("long"), F.coalesce("tph", F.lit(0)).cast("long").alias("tph")
    )


def _volume(amount, close_amount, precision: int = 36):
    """``SUM(amount) + SUM(close_amount)``: NULL when either sum has no value."""
    return (F.sum(amount).cast(f"decimal({precision},0)") + F.sum(close_amount).cast(f"decimal({precision},0)")).cast(
        f"decimal({precision},0)"
    )


def asset_metrics(ledger: DataFrame, labels: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Per asset and label: transaction count and volume in base or asset units.

    Idle assets and empty hours give no row. The two sums are kept apart, so
    the volume is NULL when either column is NULL throughout the group.
    """
    per = in_label_span(ledger, cfg).groupBy("asset_id", hour_label("timestamp").alias("timestamp")).agg(
        F.count(F.lit(1)).alias("count"),
        _volume(F.col("amount"), F.col("close_amount")).alias("volume"),
    )
    return per.join(grid_side(labels.select("timestamp"), cfg), "timestamp", "left_semi").select(
        F.col("asset_id").cast("long"), F.col("timestamp").cast("long"),
        F.col("count").cast("long"), F.col("volume").cast(schemas.ASSET_VOLUME),
    )


def closing_times(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """When a live run writes each label: as soon as the ledger holds a row at or after its end.

    Returns ``label`` and ``closed_at``, the smallest ``ingested_at`` of such rows. The
    window runs over one row per hour.
    """
    later = Window.orderBy(F.desc("label")).rowsBetween(Window.unboundedPreceding, -1)
    # The newest rows may lie exactly on the last label, after the span of all labels.
    hours = ledger.groupBy(hour_label("timestamp").alias("label")).agg(F.min("ingested_at").alias("first_stored"))
    return hours.select("label", F.min("first_stored").over(later).alias("closed_at")).join(
        labels.select(F.col("timestamp").alias("label")), "label", "left_semi")


def late_asset_metrics(ledger: DataFrame, labels: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """What a live run wrote too early, per label and asset with late rows.

    Rows of a label stored after it closed (`closing_times`) are late. ``written_count``
    and ``written_volume`` cover the other rows, ``count`` and ``volume`` all of them.
    ``ledger`` is the clean ledger with ``ingested_at``.
    """
    rows = in_label_span(ledger, cfg).withColumn("label", hour_label("timestamp"))
    closed = closing_times(ledger, labels)
    late = F.col("ingested_at") > F.col("closed_at")
    amount, close_amount = F.col("amount"), F.col("close_amount")
    per = rows.join(grid_side(closed, cfg), "label").groupBy("label", "asset_id", "closed_at").agg(
        F.count_if(~late).alias("written_count"),
        _volume(F.when(~late, amount), F.when(~late, close_amount)).alias("written_volume"),
        F.count(F.lit(1)).alias("count"),
        _volume(amount, close_amount).alias("volume"),
    )
    return per.where(F.col("written_count") < F.col("count")).select(
        F.col("label").alias("timestamp"), "asset_id", "closed_at", "written_count", "written_volume", "count", "volume")


def transaction_metrics(ledger: DataFrame, labels: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """One wide row per label: throughput, payments, the named stable coins, assets.

    All groups come from one conditional aggregate, one scan and one shuffle.
    Amounts are in coins, half-up to 2 places; a sum or mean without values is
    NULL and counts of empty groups are 0.
    """
    t = F.col("type")
    a = F.col("asset_id")
    amt, close = F.col("amount"), F.col("close_amount")

    def when_(cond, c):
        return F.when(cond, c)

    is_pay = t == "pay"
    is_usdt = a == cfg.usdt_asset
    is_usdc = a == cfg.usdc_asset
    per = in_label_span(ledger, cfg).groupBy(hour_label("timestamp").alias("timestamp")).agg(
        F.count(F.lit(1)).alias("tph"),
        F.count_if(is_pay).alias("count_algo"),
        _volume(when_(is_pay, amt), when_(is_pay, close), 38).alias("vol_algo"),
        F.sum(when_(is_pay, amt)).alias("sum_pay"),
        F.count(when_(is_pay, amt)).alias("n_pay"),
        F.count_if(is_usdt).alias("count_usdt"),
        _volume(when_(is_usdt, amt), when_(is_usdt, close), 38).alias("vol_usdt"),
        F.count_if(is_usdc).alias("count_usdc"),
        _volume(when_(is_usdc, amt), when_(is_usdc, close), 38).alias("vol_usdc"),
        F.count_if(a != cfg.native_asset).alias("count_asa"),
    )
    g = grid_side(labels.select("timestamp"), cfg).join(per, "timestamp", "left")
    zero = F.lit(0)
    tph = F.coalesce("tph", zero)
    # Hundredths of a coin, half-up in whole numbers: a quotient would be cut to fewer places first.
    per_coin = F.col("n_pay").cast("decimal(20,0)") * F.lit(cfg.unit).cast("decimal(8,0)")
    hundredths = F.call_function("div", F.col("sum_pay").cast("decimal(30,0)") * 200 + per_coin, per_coin * 2)
    return g.select(
        F.col("timestamp").cast("long"),
        F.round(tph.cast("decimal(24,6)") / F.lit(HOUR), 2).cast(schemas.MONEY).alias("tps"),
        tph.cast("long").alias("tph"),
        F.coalesce("count_algo", zero).cast("long").alias("count_algo"),
        round_base_to_coins("vol_algo", 2).alias("volume_algo"),
        F.when(F.col("n_pay") > 0, hundredths.cast("decimal(24,0)") / 100).cast(schemas.MONEY).alias("average_algo_amount"),
        F.coalesce("count_usdt", zero).cast("long").alias("count_usdt"),
        round_base_to_coins("vol_usdt", 2).alias("volume_usdt"),
        F.coalesce("count_usdc", zero).cast("long").alias("count_usdc"),
        round_base_to_coins("vol_usdc", 2).alias("volume_usdc"),
        F.coalesce("count_asa", zero).cast("long").alias("count_asa"),
    )


def native_volume(asset_rows: DataFrame, labels: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Native volume of each label from the asset metrics; 0 when missing or NULL."""
    native = asset_rows.where(F.col("asset_id") == cfg.native_asset).select("timestamp", "volume")
    return labels.select("timestamp").join(native, "timestamp", "left").select(
        F.col("timestamp").cast("long"),
        F.coalesce("volume", F.lit(0)).cast(schemas.ASSET_VOLUME).alias("volume"),
    )


def trailing_volume(native: DataFrame, seconds: int | None = None, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Native volume over labels ``u`` with ``t - seconds <= u <= t``.

    Both ends are included, so the default day covers 25 labels. A range
    window over the label grid, which has one row per label.
    """
    seconds = cfg.trailing_seconds if seconds is None else seconds
    w = Window.orderBy("timestamp").rangeBetween(-seconds, 0)
    return native.select(
        "timestamp", F.sum("volume").over(w).cast("decimal(38,0)").alias("volume")
    )


def _clean_cte() -> str:
    from chaintally.sources.ledger import CLEAN_LEDGER_SQL
    return f", clean AS ({CLEAN_LEDGER_SQL})\n"


# Reference SQL (DuckDB): transactions per processed hour, 0 for empty hours.
HOURLY_THROUGHPUT_SQL = priced_labels_sql(_clean_cte() + """
SELECT p.t AS "timestamp",
       (SELECT count(*) FROM clean c WHERE c."timestamp" >= p.t - 3600 AND c."timestamp" < p.t)::BIGINT AS tph
FROM priced p
""")

# Reference SQL: per asset and processed hour, count and SUM(amount) + SUM(close_amount).
HOURLY_ASSET_METRICS_SQL = priced_labels_sql(_clean_cte() + """
SELECT c.asset_id, p.t AS "timestamp", count(*)::BIGINT AS "count",
       (sum(c.amount) + sum(c.close_amount))::DECIMAL(36,0) AS volume
FROM priced p JOIN clean c ON c."timestamp" >= p.t - 3600 AND c."timestamp" < p.t
GROUP BY c.asset_id, p.t
""")

# Reference SQL: the wide transaction metrics row of every processed hour.
TRANSACTION_METRICS_SQL = priced_labels_sql(_clean_cte() + """
SELECT p.t AS "timestamp",
  round(count(c."index") / 3600, 2)::DECIMAL(24,2) AS tps,
  count(c."index")::BIGINT AS tph,
  count(c."index") FILTER (WHERE c."type" = 'pay')::BIGINT AS count_algo,
  round((sum(c.amount) FILTER (WHERE c."type" = 'pay') + sum(c.close_amount) FILTER (WHERE c."type" = 'pay'))
        / 1000000, 2)::DECIMAL(24,2) AS volume_algo,
  round(avg(c.amount) FILTER (WHERE c."type" = 'pay') / 1000000, 2)::DECIMAL(24,2) AS average_algo_amount,
  count(c."index") FILTER (WHERE c.asset_id = 312769)::BIGINT AS count_usdt,
  round((sum(c.amount) FILTER (WHERE c.asset_id = 312769) + sum(c.close_amount) FILTER (WHERE c.asset_id = 312769))
        / 1000000, 2)::DECIMAL(24,2) AS volume_usdt,
  count(c."index") FILTER (WHERE c.asset_id = 31566704)::BIGINT AS count_usdc,
  round((sum(c.amount) FILTER (WHERE c.asset_id = 31566704) + sum(c.close_amount) FILTER (WHERE c.asset_id = 31566704))
        / 1000000, 2)::DECIMAL(24,2) AS volume_usdc,
  count(c."index") FILTER (WHERE c.asset_id != -1)::BIGINT AS count_asa
FROM priced p LEFT JOIN clean c ON c."timestamp" >= p.t - 3600 AND c."timestamp" < p.t
GROUP BY p.t
""")

# Reference SQL: native volume of each processed hour, 0 when missing or NULL.
NATIVE_VOLUME_SQL = priced_labels_sql(_clean_cte() + """
SELECT p.t AS "timestamp",
  coalesce((SELECT sum(c.amount) + sum(c.close_amount) FROM clean c
            WHERE c.asset_id = -1 AND c."timestamp" >= p.t - 3600 AND c."timestamp" < p.t), 0)::DECIMAL(36,0) AS volume
FROM priced p
""")

# Reference SQL: native volume over the processed labels u with t - 86400 <= u <= t.
TRAILING_NATIVE_VOLUME_SQL = priced_labels_sql(_clean_cte() + """, nv AS (
  SELECT p.t AS "timestamp",
    coalesce((SELECT sum(c.amount) + sum(c.close_amount) FROM clean c
              WHERE c.asset_id = -1 AND c."timestamp" >= p.t - 3600 AND c."timestamp" < p.t), 0) AS volume
  FROM priced p
)
SELECT a."timestamp", (SELECT sum(b.volume) FROM nv b
  WHERE b."timestamp" BETWEEN a."timestamp" - 86400 AND a."timestamp")::DECIMAL(38,0) AS volume
FROM nv a
""")
