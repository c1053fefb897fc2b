"""Tables for charts: exchange flows, supply by age and the daily network summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally import schemas
from chaintally.config import DAY, DEFAULT, HOUR, ChainConfig
from chaintally.functions.columns import ceil_hour, hour_label, round_base_to_coins, to_coins, utc_date
from chaintally.operators.activity import in_label_span
from chaintally.operators.hours import priced_labels_sql
from chaintally.operators.legs import resolvable_senders
from chaintally.plans.joins import grid_side
from chaintally.sources.ledger import CLEAN_LEDGER_SQL

#: Name of each age band and the days since the last move at which it begins.
AGE_BANDS = (("under_30d", 0), ("30d_to_60d", 30), ("over_60d", 60))
_NEVER = 1 << 40


def exchange_flows(ledger: DataFrame, accounts: DataFrame, exchanges: DataFrame, labels: DataFrame,
                   cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Native coins moved to and from exchange addresses in every labelled hour.

    A transfer moves its amount to the receiver and its close amount to the
    close-to party. Sums between two exchanges, or between two others, are left
    out. Transfers are summed per hour and pair of account ids before any id is
    looked up, so a busy wallet reaches the joins as few rows.
    """
    moves = F.array(*(F.struct(F.col(party).alias("to"), F.col(amount).alias("moved"))
                      for party, amount in (("receiver_address_index", "amount"), ("close_address_index", "close_amount"))))
    pairs = (in_label_span(ledger, cfg).where(F.col("asset_id") == cfg.native_asset)
             .select(hour_label("timestamp").alias("timestamp"), "sender_address_index", F.inline(moves)).where("moved <> 0")
             .groupBy("timestamp", "sender_address_index", "to").agg(F.sum("moved").alias("moved")))
    listed = accounts.join(exchanges.select("address").distinct(), "address", "left_semi").select("index").distinct()
    sides = (resolvable_senders(pairs, accounts)
             .join(listed.select(F.col("index").alias("sender_address_index"), F.lit(True).alias("leaves")), "sender_address_index", "left")
             .join(listed.select(F.col("index").alias("to"), F.lit(True).alias("enters")), "to", "left"))
    sums = sides.groupBy("timestamp").agg(F.sum(F.when(F.col("leaves").isNull() & F.col("enters"), F.col("moved"))).alias("inflow"),
                                          F.sum(F.when(F.col("leaves") & F.col("enters").isNull(), F.col("moved"))).alias("outflow"))
    flow = {c: F.coalesce(c, F.lit(0)).cast("decimal(38,0)") for c in ("inflow", "outflow")}
    return grid_side(labels.select("timestamp"), cfg).join(sums, "timestamp", "left").select(
        F.col("timestamp").cast("long"), *(to_coins(v, 6, 38).alias(c) for c, v in flow.items()),
        to_coins(flow["inflow"] - flow["outflow"], 6, 38).alias("net_inflow"))


def supply_by_age(history: DataFrame, labels: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Addresses, coins and realized value by time since the last move, after every label.

    Each version of an address enters a band at one label and leaves it at a later
    one, when it grows too old or is replaced. Entries and exits are summed per
    label, and running sums over the labels give what every band holds.
    """
    lives = history.select("hour", F.lead("hour", 1, _NEVER).over(Window.partitionBy("address").orderBy("hour")).alias("end"),
                           "timestamp", "balance", "realized_cap")
    starts = [ceil_hour(F.col("timestamp") + days * DAY) if days else F.col("hour") for _, days in AGE_BANDS]
    stays = F.array(*(F.struct(F.lit(name).alias("band"), F.greatest("hour", start).alias("enters"), F.least(F.col("end"), stop).alias("leaves"))
                      for (name, _), start, stop in zip(AGE_BANDS, starts, [*starts[1:], F.lit(_NEVER)])))
    turns = F.array(F.struct(F.col("enters").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("leaves").alias("at"), F.lit(-1).alias("sign")))
    changes = (lives.select("balance", "realized_cap", F.inline(stays)).where("enters < leaves")
               .select("band", "balance", "realized_cap", F.inline(turns))
               .groupBy("band", F.greatest("at", F.lit(cfg.first_label)).alias("timestamp"))
               .agg(F.sum("sign").alias("addresses"), *(F.sum(F.when(F.col("sign") > 0, F.col(c)).otherwise(-F.col(c))).alias(c) for c in ("balance", "realized_cap"))))
    grid = labels.select("timestamp", F.explode(F.array(*(F.lit(name) for name, _ in AGE_BANDS))).alias("band"))
    so_far = Window.partitionBy("band").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    held = grid.join(changes, ["timestamp", "band"], "left").select(
        "timestamp", "band", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("addresses", "balance", "realized_cap")))
    return held.select(F.col("timestamp").cast("long"), "band", F.col("addresses").cast("long"), to_coins("balance", 6, 38).alias("balance"),
                       round_base_to_coins(F.col("realized_cap").cast("decimal(30,4)"), 2).alias("realized_cap"))


def daily_network(labels: DataFrame, throughput: DataFrame, native: DataFrame, economics: DataFrame, leg_versions: DataFrame,
                  history: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """One row per UTC date with processed hours; the hour that ends at midnight belongs to the date before.

    An address is new on the date of its first version after genesis. Price and
    market cap are those of the date's last hour.
    """
    def day(label: str):
        return utc_date(F.col(label) - HOUR).alias("date")

    hours = (labels.select("timestamp", "price").join(throughput, "timestamp").join(native, "timestamp")
             .join(economics.select("timestamp", "market_cap"), "timestamp").groupBy(day("timestamp"))
             .agg(F.count("*").alias("hours"), F.sum("tph").alias("transactions"), F.sum("volume").alias("volume"),
                  F.max_by("price", "timestamp").alias("price"), F.max_by("market_cap", "timestamp").alias("market_cap")))
    active = leg_versions.select(day("hour"), "address").distinct().groupBy("date").agg(F.count("*").alias("active_addresses"))
    new = (history.groupBy("address").agg(F.min("hour").alias("hour")).where(F.col("hour") > cfg.genesis_time)
           .groupBy(day("hour")).agg(F.count("*").alias("new_addresses")))
    return hours.join(active, "date", "left").join(new, "date", "left").select(
        "date", "hours", "transactions", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("active_addresses", "new_addresses")),
        to_coins("volume", 6, 38).alias("native_volume"), F.col("price").cast(schemas.PRICE).alias("price"), "market_cap")


# Reference SQL (DuckDB, input tables as views): exchange flows of every processed hour.
EXCHANGE_FLOWS_SQL = priced_labels_sql(f", clean AS ({CLEAN_LEDGER_SQL})" + """
, listed AS (SELECT a."index" AS id FROM accounts a WHERE a.address IN (SELECT address FROM exchange_list)),
moves AS (
  SELECT "timestamp", sender_address_index AS s, receiver_address_index AS r, amount AS v FROM clean WHERE asset_id = -1
  UNION ALL
  SELECT "timestamp", sender_address_index, close_address_index, close_amount FROM clean WHERE asset_id = -1
),
sided AS (
  SELECT ("timestamp" // 3600 + 1) * 3600 AS t, v, s IN (SELECT id FROM listed) AS leaves,
         coalesce(r IN (SELECT id FROM listed), false) AS enters
  FROM moves WHERE s IN (SELECT "index" FROM accounts)
),
sums AS (
  SELECT t, sum(v) FILTER (enters AND NOT leaves) AS i, sum(v) FILTER (leaves AND NOT enters) AS o FROM sided GROUP BY t
)
SELECT p.t AS "timestamp", (coalesce(i, 0) / 1000000)::DECIMAL(38,6) AS inflow, (coalesce(o, 0) / 1000000)::DECIMAL(38,6) AS outflow,
       ((coalesce(i, 0) - coalesce(o, 0)) / 1000000)::DECIMAL(38,6) AS net_inflow
FROM priced p LEFT JOIN sums ON sums.t = p.t
""")
