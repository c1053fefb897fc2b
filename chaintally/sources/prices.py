"""Price inputs: the daily USD price file and saved candle-service pages."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally import schemas
from chaintally.config import DEFAULT, ChainConfig


class Parsed(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def _dec(text, precision: int, scale: int):
    """Decimal text to ``decimal(precision, scale)``, rounded half-up; NULL if invalid."""
    wide = text.try_cast("decimal(38,18)")
    return F.round(wide, scale).try_cast(f"decimal({precision},{scale})")


def load_daily_prices(raw: DataFrame) -> Parsed:
    """One price per UTC date from the daily price file.

    White space around fields is removed. A valid row has a month/day/year date (one or two digit
    month and day, four digit year) and a positive decimal price; the price is
    rounded half-up to 6 places. Exact repeats count once. A date with two
    valid prices that differ before rounding is ambiguous: it keeps a row with a NULL price and
    its rows go to the quarantine, as do all invalid rows.
    """
    t, p = (F.regexp_replace(c, r"(?U)^\s+|\s+$", "") for c in ("timestamp", "price"))
    date_ok = t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    price_ok = p.rlike(r"^[0-9]+(\.[0-9]+)?$|^\.[0-9]+$")
    parsed = raw.select(
        "timestamp", "price",
        F.when(date_ok, F.try_to_date(t, "M/d/yyyy")).alias("date"),
        F.when(price_ok, _dec(p, 12, 6)).alias("value"), F.when(price_ok, p.try_cast("decimal(38,18)")).alias("stated"),
    )
    valid = F.col("date").isNotNull() & F.col("value").isNotNull() & F.coalesce(F.col("stated") > 0, F.lit(False))
    good, bad = parsed.where(valid), parsed.where(~valid)
    per_date = good.groupBy("date").agg(
        F.min("stated").alias("lo"), F.max("stated").alias("hi"), F.max("value").alias("value"),
    )
    prices = per_date.select(
        "date", F.when(F.col("lo") == F.col("hi"), F.col("value")).cast(schemas.PRICE).alias("price")
    )
    ambiguous = good.join(per_date.where(F.col("lo") != F.col("hi")).select("date"), "date", "left_semi")
    quarantine = bad.select(
        "timestamp", "price",
        F.when(F.col("date").isNull(), F.lit("invalid_date")).otherwise(F.lit("invalid_price")).alias("reason"),
    ).unionByName(ambiguous.select("timestamp", "price", F.lit("ambiguous_date").alias("reason")))
    return Parsed(prices, quarantine)


def parse_price_pages(pages: DataFrame) -> Parsed:
    """Candles of saved candle-service pages, one row per (pair, timestamp).

    Only pages with status 200 whose body parses and holds a ``history`` array
    count. Each element gives a candle wherever it falls relative to the page's
    range. Neighbouring pages overlap and some are fetched twice, so a candle
    is kept once, from the page fetched last. Among pages fetched at the same
    time the largest values win, so page order never matters. Successful pages
    without a ``history`` array go to the quarantine.
    """
    history = F.try_variant_get(F.try_parse_json("body"), "$.history", "array<variant>")
    quarantine = pages.where((F.col("status") == 200) & history.isNull()).select(
        "pair", "since", "until", "fetched_at", "status", "body",
        F.lit("body_without_history").alias("reason"),
    )
    latest = candle_rows(pages).groupBy("pair", "timestamp").agg(
        F.max(F.struct("fetched_at", "low", "high", "open", "close", "volume")).alias("c")
    )
    rows = latest.select("pair", "timestamp", "c.low", "c.high", "c.open", "c.close", "c.volume")
    return Parsed(rows, quarantine)


def price_quarantine(daily: Parsed, candles: Parsed) -> DataFrame:
    """All price input that was set aside, as given, with the reason."""
    return daily.quarantine.select(
        F.lit("daily_prices").alias("source"), F.lit(None).cast("string").alias("pair"), F.col("timestamp").alias("period"), F.col("price").alias("content"), "reason",
    ).unionByName(candles.quarantine.select(
        F.lit("price_pages").alias("source"), "pair", F.col("since").cast("string").alias("period"), F.col("body").alias("content"), "reason"))


def candle_rows(pages: DataFrame) -> DataFrame:
    """Every candle of every usable page, with the page's ``fetched_at``."""
    parses = F.try_parse_json(F.col("body")).isNotNull()
    ok = pages.where((F.col("status") == 200) & parses)
    items = ok.select(
        "pair", "fetched_at",
        F.explode(F.from_json("body", schemas.CANDLE_BODY).getField("history")).alias("c"),
    )
    candles = items.select(
        "pair", "fetched_at",
        F.col("c.timestamp").alias("timestamp"),
        _dec(F.col("c.low"), 12, 6).alias("low"),
        _dec(F.col("c.high"), 12, 6).alias("high"),
        _dec(F.col("c.open"), 12, 6).alias("open"),
        _dec(F.col("c.close"), 12, 6).alias("close"),
        _dec(F.col("c.volume"), 28, 6).alias("volume"),
    ).where(F.col("timestamp").isNotNull())
    return candles


def price_job_cursor(candles: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Next page request of the price job for each pair.

    The request starts at the newest saved candle of the pair, so a page that
    was cut short is fetched again and no gap opens after it. The main pair is
    always listed, starting at the fixed start date when it has no candle.
    """
    newest = candles.groupBy("pair").agg(F.max("timestamp").alias("since"))
    main = candles.sparkSession.createDataFrame([(cfg.price_pair,)], "pair string")
    cursor = main.join(newest, "pair", "full_outer").select(
        "pair", F.coalesce("since", F.lit(cfg.price_start)).cast("long").alias("since")
    )
    return cursor.withColumn("until", (F.col("since") + cfg.price_page_span).cast("long"))


# Reference SQL (DuckDB): one price per date of the daily price file; a date
# with two different valid prices gets NULL.
DAILY_PRICES_SQL = """
WITH parsed AS (
  SELECT try_strptime(trim("timestamp"), '%m/%d/%Y')::DATE AS d,
         round(TRY_CAST(trim(price) AS DECIMAL(38,18)), 6) AS v
  FROM daily_prices
  WHERE regexp_full_match(trim("timestamp"), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND regexp_full_match(trim(price), '[0-9]+(\\.[0-9]+)?')
)
SELECT d AS date, CASE WHEN min(v) = max(v) THEN min(v) END::DECIMAL(12,6) AS price
FROM parsed WHERE d IS NOT NULL AND v > 0 GROUP BY d
"""

# Reference SQL: candles of successful pages, the latest fetch winning.
CANDLES_SQL = """
WITH items AS (
  SELECT pair, fetched_at, unnest(CAST(json_extract(body, '$.history') AS JSON[])) AS e
  FROM price_pages WHERE status = 200 AND json_valid(body)
), c AS (
  SELECT pair, fetched_at, CAST(json_extract(e, '$.timestamp') AS BIGINT) AS "timestamp",
         round(CAST(json_extract_string(e, '$.close') AS DECIMAL(38,18)), 6)::DECIMAL(12,6) AS close
  FROM items
)
SELECT pair, "timestamp", arg_max(close, fetched_at) AS close FROM c GROUP BY pair, "timestamp"
"""

# Reference SQL: the next page request per pair, from the newest saved candle.
PRICE_JOB_RESUME_SQL = """
WITH candles AS ({candles}),
newest AS (SELECT pair, max("timestamp") AS since FROM candles GROUP BY pair),
pairs AS (SELECT pair FROM newest UNION SELECT 'algo-usd')
SELECT p.pair, coalesce(n.since, 1567296000)::BIGINT AS since, (coalesce(n.since, 1567296000) + 86399)::BIGINT AS until
FROM pairs p LEFT JOIN newest n ON n.pair = p.pair
""".replace("{candles}", CANDLES_SQL)
