"""Valuation at last move, snapshot MVRV and the age-cohort MVRV indicator.

Each address is valued at the day price of the day it last moved: the daily
file before the cutover, and from then on the newest main-pair candle within
12 hours before the following midnight.

The daily cohort series is computed for all evaluation days at once. For a
midnight ``u`` and an age ``a`` (split ``s = u - a days``):

* the old cohort is the latest leg of each address with ``timestamp <= s``;
* the young cohort is each address's latest leg before ``u``, kept when it
  is later than ``s``.

Both are "states as of a time", so, as for the hourly balance state, their
sums follow from running sums of per-version changes. Times are mapped to
day positions (``2k`` for exactly midnight ``k``, ``2k+1`` for the rest of
day ``k``), each address keeps one version per position, and the young
cohort's extra condition becomes a third running sum keyed by
``max(birth + 1, death - (2a - 2))``. The price of the newest priced member
is found from one row per birth position. Everything after the per-address
reduction has at most one row per day position, so the cost grows with the
number of legs, not with days times addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally import schemas
from chaintally.config import DAY, DEFAULT, ChainConfig
from chaintally.functions.columns import to_coins, utc_date
from chaintally.operators.hours import candle_price_by_label
from chaintally.operators.legs import latest_legs

_INF = 1 << 40


def _value(balance, price):
    """``balance x price`` half-up to 6 places, computed exactly.

    Both operands are narrowed first (balances below 10^18 coins, prices of
    decimal(12,6)) so the product keeps all 12 decimals and is rounded once.
    """
    return F.round(balance.cast("decimal(24,6)") * price.cast(schemas.PRICE), 6)


def day_prices(daily: DataFrame, candles: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Day price of each UTC date: ``date``, ``price``; dates without one have no row."""
    cut = F.date_from_unix_date(F.lit(cfg.price_cutover // DAY))
    early = daily.where((F.col("date") < cut) & F.col("price").isNotNull()).select("date", "price")
    mid = candle_price_by_label(candles, cfg).where(F.pmod("timestamp", F.lit(DAY)) == 0)
    late = mid.select(utc_date(F.col("timestamp") - DAY).alias("date"), F.col("close").alias("price")).where(
        (F.col("date") >= cut) & F.col("price").isNotNull()
    )
    return early.unionByName(late).select("date", F.col("price").cast(schemas.PRICE))


def value_at_last_move(legs: DataFrame, accounts: DataFrame, prices: DataFrame) -> DataFrame:
    """Latest of ``legs`` (``native_legs``) per address valued at the day price of its date.

    ``prices`` is ``day_prices``; legs whose date has no price drop out.
    """
    latest = latest_legs(legs, accounts, [], [])
    dated = latest.withColumns({"date": utc_date("timestamp"), "balance": to_coins("balance")})
    j = dated.join(prices, "date", "inner")
    return j.select(
        "address", F.col("timestamp").cast("long"), F.col("balance").cast(schemas.COINS),
        F.col("price").cast(schemas.PRICE),
        _value(F.col("balance"), F.col("price")).cast("decimal(38,6)").alias("realized_value"),
    )


def _mvrv(supply, last_price, realized):
    q = F.try_divide((supply * last_price).cast("decimal(38,6)"), realized.cast("decimal(38,6)"))
    return F.round(q, 6).cast("double")


def snapshot_mvrv(valued: DataFrame, until) -> DataFrame:
    """Market value over realized value of a valued snapshot, at its newest price."""
    agg = valued.agg(
        F.sum("balance").cast("decimal(38,6)").alias("supply"),
        F.sum("realized_value").cast("decimal(38,6)").alias("realized"),
        F.max_by("price", "timestamp").cast(schemas.PRICE).alias("last_price"),
    )
    return agg.select(
        F.lit(until).cast("long").alias("until"), "supply", "realized", "last_price",
        F.when(F.col("realized") != 0, _mvrv(F.col("supply"), F.col("last_price"), F.col("realized"))).alias("mvrv"),
    )


def cohort_mvrv(legs: DataFrame, accounts: DataFrame, prices: DataFrame, until: int, ages=(30, 60),
                cfg: ChainConfig = DEFAULT) -> DataFrame:
    """MVRV of the old and young cohorts of each age, at one time ``until``.

    ``legs`` (``native_legs``) must already be bounded to ``timestamp < until``.
    Each is tagged with its cohort for every age in one pass, so all cohorts
    come from one aggregation.
    """
    midnight = until - until % DAY
    tags = F.array(*[
        F.struct(F.lit(a).alias("age"),
                 F.when(F.col("timestamp") <= midnight - a * DAY, F.lit("old")).otherwise(F.lit("young")).alias("cohort"))
        for a in ages
    ])
    latest = latest_legs(legs.select("*", F.inline(tags)), accounts, ["age", "cohort"], [])
    valued = latest.withColumn("date", utc_date("timestamp")).join(prices, "date", "inner").select(
        "age", "cohort", "timestamp", to_coins("balance").alias("balance"), "price",
        _value(to_coins("balance"), F.col("price")).alias("rv"),
    )
    per = valued.groupBy("age", "cohort").agg(
        F.sum("balance").alias("s"), F.sum("rv").alias("r"), F.max_by("price", "timestamp").alias("p")
    ).select("age", "cohort", F.when(F.col("r") != 0, _mvrv(F.col("s"), F.col("p"), F.col("r"))).alias("m"))
    out = [F.lit(until).cast("long").alias("until")]
    for a in ages:
        valid = until > cfg.cohort_valid_after.get(a, -1)
        for c in ("old", "young"):
            val = F.max(F.when((F.col("age") == a) & (F.col("cohort") == c), F.col("m")))
            out.append((val if valid else F.lit(None)).cast("double").alias(f"mvrv_{a}_{c}"))
    return per.agg(*out)


def _position(ts):
    """Day position: ``2k`` exactly at midnight ``k``, ``2k+1`` inside day ``k``."""
    k = F.floor(ts / DAY)
    return (2 * k + F.when(F.pmod(ts, F.lit(DAY)) == 0, 0).otherwise(1)).cast("long")


def cohort_mvrv_daily(legs: DataFrame, accounts: DataFrame, prices: DataFrame, first: int, last: int, ages=(30, 60),
                      cfg: ChainConfig = DEFAULT) -> DataFrame:
    """``cohort_mvrv`` at every midnight from ``first`` to ``last``, both included.

    ``legs`` must hold the legs of native transfers before ``last``.
    """
    spark = legs.sparkSession
    per_pos = latest_legs(legs.withColumn("pos", _position(F.col("timestamp"))), accounts, ["pos"], [])
    w = Window.partitionBy("address").orderBy("pos")
    versions = per_pos.select(
        "pos", F.coalesce(F.lead("pos").over(w), F.lit(_INF)).alias("death"),
        to_coins("balance").alias("balance"), utc_date("timestamp").alias("date"),
    )
    valued = versions.join(prices, "date", "left").select(
        "pos", "death", F.col("price").isNotNull().alias("priced"),
        F.when(F.col("price").isNotNull(), F.col("balance")).otherwise(F.lit(0)).cast("decimal(30,6)").alias("fs"),
        F.when(F.col("price").isNotNull(), _value(F.col("balance"), F.col("price")))
        .otherwise(F.lit(0)).cast("decimal(38,6)").alias("fr"),
    )
    # One row per (sum, position): births, deaths and each age's young-cohort key.
    events = [F.struct(F.lit("birth").alias("tag"), F.col("pos").alias("at"))]
    events.append(F.struct(F.lit("death").alias("tag"), F.col("death").alias("at")))
    for a in ages:
        key = F.greatest(F.col("pos") + 1, F.col("death") - (2 * a - 2))
        events.append(F.struct(F.lit(f"young{a}").alias("tag"), key.alias("at")))
    tagged = valued.select("fs", "fr", F.inline(F.array(*events))).where(F.col("at") < _INF // 2)
    sums = tagged.groupBy("tag", "at").agg(F.sum("fs").alias("fs"), F.sum("fr").alias("fr"))
    births = valued.where("priced").groupBy("pos").agg(F.max("death").alias("death"))

    lo = (first // DAY - max(ages)) * 2 - 2
    hi = (last // DAY) * 2 + 1
    grid = spark.range(lo, hi + 1).select(F.col("id").alias("at"))
    tag_names = F.array(*[F.lit(t) for t in ["birth", "death", *[f"young{a}" for a in ages]]])
    # Sums at positions before the grid start are folded into its first position.
    folded = sums.select("tag", F.greatest(F.col("at"), F.lit(lo)).alias("at"), "fs", "fr").where(
        F.col("at") <= hi
    ).groupBy("tag", "at").agg(F.sum("fs").alias("fs"), F.sum("fr").alias("fr"))
    full = grid.select(F.explode(tag_names).alias("tag"), "at").join(folded, ["tag", "at"], "left")
    run = Window.partitionBy("tag").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    cum = full.select(
        "tag", "at",
        F.sum(F.coalesce("fs", F.lit(0))).over(run).alias("cs"),
        F.sum(F.coalesce("fr", F.lit(0))).over(run).alias("cr"),
    )
    wide = cum.groupBy("at").pivot("tag", ["birth", "death", *[f"young{a}" for a in ages]]).agg(
        F.first("cs").alias("s"), F.first("cr").alias("r")
    )
    # Newest priced birth position alive at each position.
    start, stop = F.greatest("pos", F.lit(lo)), F.least(F.col("death") - 1, F.lit(hi))
    alive = births.where(stop >= start).select("pos", F.explode(F.sequence(start, stop)).alias("at"))
    newest = alive.groupBy("at").agg(F.max("pos").alias("newest"))
    newest = newest.withColumn("date", F.date_from_unix_date(F.floor(F.col("newest") / 2).cast("int"))).join(
        prices, "date", "left"
    ).select("at", "newest", F.col("price").alias("np"))
    table = wide.join(newest, "at", "left")

    evals = spark.range(first // DAY, last // DAY + 1).select(F.col("id").alias("k"))

    def at(df: DataFrame, pos_col, prefix: str) -> DataFrame:
        cols = [c for c in table.columns if c != "at"]
        return df.join(
            table.select(F.col("at").alias(f"{prefix}_at"), *[F.col(c).alias(f"{prefix}_{c}") for c in cols]),
            pos_col == F.col(f"{prefix}_at"), "left",
        )

    e = evals.withColumn("x", 2 * F.col("k") - 1)
    e = at(e, F.col("x"), "u")
    out = [(F.col("k") * DAY).cast("long").alias("until")]
    for a in ages:
        e = e.withColumn(f"o{a}", 2 * (F.col("k") - a)).withColumn(f"y{a}", 2 * (F.col("k") - a) + 1)
        e = at(e, F.col(f"o{a}"), f"o{a}")
        e = at(e, F.col(f"y{a}") - 1, f"b{a}")
        e = at(e, F.col(f"y{a}"), f"c{a}")
    cols = []
    for a in ages:
        valid_after = cfg.cohort_valid_after.get(a, -1)
        ok = (F.col("k") * DAY) > valid_after
        # Old cohort: alive at the split position.
        o = f"o{a}_"
        old_s = F.col(o + "birth_s") - F.col(o + "death_s")
        old_r = F.col(o + "birth_r") - F.col(o + "death_r")
        old = F.when(old_r != 0, _mvrv(old_s, F.col(o + "np"), old_r))
        # Young cohort: alive just before u, born after the split.
        y_s = (F.col("u_birth_s") - F.col("u_death_s")) - F.col(f"b{a}_birth_s") + F.col(f"c{a}_young{a}_s")
        y_r = (F.col("u_birth_r") - F.col("u_death_r")) - F.col(f"b{a}_birth_r") + F.col(f"c{a}_young{a}_r")
        young_price = F.when(F.col("u_newest") >= F.col(f"y{a}"), F.col("u_np"))
        young = F.when((y_r != 0) & young_price.isNotNull(), _mvrv(y_s, young_price, y_r))
        cols.append(F.when(ok, old).cast("double").alias(f"mvrv_{a}_old"))
        cols.append(F.when(ok, young).cast("double").alias(f"mvrv_{a}_young"))
    return e.select(*out, *cols)


# Reference SQL (DuckDB, input tables as views): day prices, the latest transfer
# leg of each address before 1576368000 valued at its day's price, and the
# snapshot and cohort MVRV over those rows.
VALUATION_CTES = """
WITH clean AS ({clean}),
t AS ({transfers}),
daily AS ({daily}),
candles AS ({candles}),
dates AS (SELECT DISTINCT CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE) AS d FROM t),
dp AS (
  SELECT d,
    CASE WHEN d < DATE '2019-09-18' THEN (SELECT price FROM daily WHERE date = d)
         ELSE (SELECT arg_max(c.close, c."timestamp") FROM candles c
               WHERE c.pair = 'algo-usd'
                 AND c."timestamp" BETWEEN epoch(d + 1)::BIGINT - 43200 AND epoch(d + 1)::BIGINT) END AS price
  FROM dates
),
legs AS (
  SELECT "index", "timestamp", 1 AS rnk, sender AS address, sender_balance AS balance, {cohort} FROM t
  UNION ALL SELECT "index", "timestamp", 2, receiver, receiver_balance, {cohort} FROM t
  UNION ALL SELECT "index", "timestamp", 3, "close", close_balance, {cohort} FROM t
)
"""

_LATEST_CTE = """
, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY address ORDER BY "index" DESC, rnk DESC) AS rn
                 FROM legs WHERE address IS NOT NULL AND balance IS NOT NULL) WHERE rn = 1
)
"""

_VALUED_SELECT = """
SELECT l.address, l."timestamp", l.balance::DECIMAL(30,6) AS balance, dp.price::DECIMAL(12,6) AS price,
       round(l.balance * dp.price, 6)::DECIMAL(38,6) AS realized_value
FROM latest l JOIN dp ON dp.d = CAST(to_timestamp(l."timestamp") AT TIME ZONE 'UTC' AS DATE)
WHERE dp.price IS NOT NULL
"""

_SNAPSHOT_SELECT = """
SELECT 1576368000::BIGINT AS until, sum(balance)::DECIMAL(38,6) AS supply,
       sum(realized_value)::DECIMAL(38,6) AS realized, arg_max(price, "timestamp")::DECIMAL(12,6) AS last_price,
       CASE WHEN sum(realized_value) != 0
            THEN round(sum(balance) * arg_max(price, "timestamp") / sum(realized_value), 6)::DOUBLE END AS mvrv
FROM v
"""

_COHORT_BODY = """
, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY age, cohort, address ORDER BY "index" DESC, rnk DESC) AS rn
                 FROM (SELECT * FROM legs, (SELECT unnest([30, 60]) AS age)) x
                 WHERE address IS NOT NULL AND balance IS NOT NULL
                   AND cohort = CASE WHEN "timestamp" <= 1576368000 - age * 86400 THEN 'old' ELSE 'young' END)
  WHERE rn = 1
),
valued AS (
  SELECT l.age, l.cohort, l."timestamp", l.balance, dp.price, round(l.balance * dp.price, 6) AS rv
  FROM latest l JOIN dp ON dp.d = CAST(to_timestamp(l."timestamp") AT TIME ZONE 'UTC' AS DATE)
  WHERE dp.price IS NOT NULL
),
m AS (
  SELECT age, cohort, CASE WHEN sum(rv) != 0
         THEN round((sum(balance) * arg_max(price, "timestamp"))::DECIMAL(38,6) / sum(rv)::DECIMAL(38,6), 6)::DOUBLE
         END AS mvrv
  FROM valued GROUP BY age, cohort
)
SELECT 1576368000::BIGINT AS until,
  (SELECT mvrv FROM m WHERE age = 30 AND cohort = 'old') AS mvrv_30_old,
  (SELECT mvrv FROM m WHERE age = 30 AND cohort = 'young') AS mvrv_30_young,
  (SELECT mvrv FROM m WHERE age = 60 AND cohort = 'old') AS mvrv_60_old,
  (SELECT mvrv FROM m WHERE age = 60 AND cohort = 'young') AS mvrv_60_young
"""


def _valuation_sql() -> tuple[str, str, str]:
    from chaintally.operators.legs import NATIVE_TRANSFERS_BODY
    from chaintally.sources.ledger import CLEAN_LEDGER_SQL
    from chaintally.sources.prices import CANDLES_SQL, DAILY_PRICES_SQL
    base = (VALUATION_CTES.replace("{clean}", CLEAN_LEDGER_SQL).replace("{transfers}", NATIVE_TRANSFERS_BODY)
            .replace("{daily}", DAILY_PRICES_SQL).replace("{candles}", CANDLES_SQL))
    plain = base.replace(", {cohort}", "")
    tagged = base.replace("{cohort}", "c.cohort").replace(
        "FROM t\n", "FROM t, (SELECT unnest(['old', 'young']) AS cohort) c\n")
    value = plain + _LATEST_CTE + _VALUED_SELECT
    snapshot = plain + _LATEST_CTE + ", v AS (" + _VALUED_SELECT + ")\n" + _SNAPSHOT_SELECT
    return value, snapshot, tagged + _COHORT_BODY


VALUE_AT_LAST_MOVE_SQL, SNAPSHOT_MVRV_SQL, COHORT_MVRV_SQL = _valuation_sql()
