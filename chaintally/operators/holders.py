"""What holders do: coins spent at a profit, exchange reserves, retention, deposit addresses, and an audit of balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintally import schemas
from chaintally.config import DAY, DEFAULT, HOUR, ChainConfig
from chaintally.functions.columns import hour_label, round_base_to_coins, to_coins, utc_date
from chaintally.operators.legs import BALANCE_LEGS_SQL, NATIVE_TRANSFERS_SQL, legs_by_id, payments, resolvable_senders
from chaintally.plans.joins import grid_side

WEEK = 7 * DAY
#: Monday 1970-01-05, from which weeks are counted.
FIRST_MONDAY = 4 * DAY


def realized_profit(history: DataFrame, excluded: DataFrame, labels: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Profit and loss of the coins that left an address in every labelled hour.

    A version with less than the one before has spent the difference, bought at the
    price of the old version and sold at that of the new one. The two system addresses and
    those of ``excluded`` take no part.
    """
    holders = history.where(~F.col("address").isin(cfg.rewards_pool, cfg.fee_sink)).join(excluded.select("address").distinct(), "address", "left_anti")
    before = F.lag(F.struct("balance", "price", "timestamp")).over(Window.partitionBy("address").orderBy("hour"))
    spent = holders.withColumn("old", before).where(F.col("old.balance") > F.col("balance")).select(
        F.col("hour").alias("label"), (F.col("old.balance") - F.col("balance")).cast(schemas.BASE).alias("spent"), F.col("price").alias("new"),
        F.col("old.price").alias("old"), (F.col("timestamp") - F.col("old.timestamp")).cast("decimal(12,0)").alias("age"))
    gain = F.col("new") - F.col("old")
    zero = F.lit(0).cast("decimal(9,4)")
    values = {"profit": F.greatest(gain, zero), "loss": F.greatest(-gain, zero), "sold": F.col("new"), "bought": F.col("old"), "age": F.col("age")}
    sums = spent.groupBy(F.col("label").alias("timestamp")).agg(F.sum("spent").alias("spent"), *(F.sum(F.col("spent") * v).alias(k) for k, v in values.items()))
    rows = grid_side(labels.select("timestamp"), cfg).join(sums, "timestamp", "left")

    def total(name: str, kind: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind)

    return rows.select(
        F.col("timestamp").cast("long"), to_coins(total("spent", "decimal(38,0)"), 6, 38).alias("spent"),
        *(round_base_to_coins(total(c, "decimal(34,4)"), 2, 38).alias(c) for c in ("profit", "loss")),
        F.try_divide(F.col("sold").cast("double"), F.col("bought").cast("double")).alias("profit_ratio"),
        (total("age", "decimal(38,0)").cast("double") / (cfg.unit * DAY)).alias("coin_days"))


def exchange_reserves(history: DataFrame, exchanges: DataFrame, labels: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Addresses and coins that every exchange owner holds after each labelled hour.

    Only the versions of listed addresses are read. Each changes its owner's sums by the
    difference to the one before, and running sums over the hours give what is held. An
    address listed for several owners counts for each; a null owner is one of its own.
    """
    listed = exchanges.select("address", "owner").distinct()
    own = history.join(listed.select("address").distinct(), "address", "left_semi")
    before = F.lag("balance").over(Window.partitionBy("address").orderBy("hour"))
    changes = own.select("address", F.greatest("hour", F.lit(cfg.first_label)).alias("timestamp"), before.isNull().cast("long").alias("addresses"),
                         (F.col("balance") - F.coalesce(before, F.lit(0))).cast("decimal(38,0)").alias("balance"))
    hours = F.sequence(*(F.lit(x).cast("long") for x in (cfg.first_label, max(cfg.now, cfg.first_label), HOUR)))
    nothing = (listed.select("owner").distinct().select("owner", F.explode(hours).alias("timestamp"))
               .select("owner", "timestamp", F.lit(0).cast("long").alias("addresses"), F.lit(0).cast("decimal(38,0)").alias("balance")))
    per_hour = (changes.join(listed, "address").select(nothing.columns).unionByName(nothing)
                .groupBy("owner", "timestamp").agg(F.sum("addresses").alias("addresses"), F.sum("balance").alias("balance")))
    so_far = Window.partitionBy("owner").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    held = per_hour.select("timestamp", "owner", F.sum("addresses").over(so_far).alias("addresses"), F.sum("balance").over(so_far).alias("balance"))
    return held.join(grid_side(labels.select("timestamp"), cfg), "timestamp", "left_semi").select(
        "timestamp", "owner", "addresses", to_coins("balance", 6, 38).alias("balance"))


def address_retention(ledger: DataFrame, accounts: DataFrame, genesis: DataFrame) -> DataFrame:
    """Per weekly cohort of new addresses, how many are active in each week from then on.

    An address is active in a week with a payment of its own or to it. Legs are reduced to one
    per account id and week before ids are looked up. Addresses with an opening balance were never new.
    """
    week = ((F.floor((F.col("timestamp") - FIRST_MONDAY) / WEEK) * WEEK) + FIRST_MONDAY).cast("long")
    legs = legs_by_id(resolvable_senders(payments(ledger), accounts)).select("address_index", week.alias("week")).distinct()
    named = legs.join(accounts.select(F.col("index").alias("address_index"), "address"), "address_index")
    active = named.select("address", "week").distinct().join(genesis.select("address").distinct(), "address", "left_anti")
    # One number per week and cohort; the rest works on these few rows.
    counts = (active.withColumn("cohort", F.min("week").over(Window.partitionBy("address")))
              .groupBy("cohort", "week").agg(F.count("*").alias("active")))
    # One row per pair of weeks, so a single window holds them all.
    ends = counts.withColumn("last", F.max("week").over(Window.partitionBy())).where("cohort = week")
    weeks = ends.select("cohort", F.col("active").alias("cohort_size"), F.explode(F.sequence("cohort", "last", F.lit(WEEK).cast("long"))).alias("week"))
    return weeks.join(counts, ["cohort", "week"], "left").select(
        utc_date("cohort").alias("cohort_week"), utc_date("week").alias("week"), "cohort_size", F.coalesce("active", F.lit(0)).cast("long").alias("active"))


def deposit_addresses(transfers: DataFrame, exchanges: DataFrame, exceptional: DataFrame) -> DataFrame:
    """Unlisted addresses that only pass coins on to a single exchange.

    ``transfers`` are native transfers in coins. Each holds up to two payments, the amount and the
    closing remainder. They are summed per pair of parties first, so a busy wallet is few
    rows afterwards. A payment to an unknown party rules its sender out, as do owners that differ or are all null.
    """
    moves = F.array(F.struct(F.col("receiver").alias("to"), F.col("amount").alias("coins")), F.struct(F.col("close").alias("to"), F.col("close_amount").alias("coins")))
    pairs = (transfers.select("sender", F.inline(moves)).where("coins > 0 and not sender <=> to")
             .groupBy("sender", "to").agg(F.count("*").alias("payments"), F.sum("coins").alias("coins")))
    owners = exchanges.groupBy(F.col("address").alias("to")).agg(F.min("owner").alias("least"), F.max("owner").alias("most"), F.lit(True).alias("listed"))
    made = pairs.join(owners, "to", "left").groupBy(F.col("sender").alias("address")).agg(
        F.sum("payments").alias("payments"), F.sum("coins").alias("amount"), F.min("least").alias("owner"), F.max("most").alias("most"),
        F.bool_and(F.coalesce("listed", F.lit(False))).alias("only"))
    paid = pairs.where("to is not null").groupBy(F.col("to").alias("address")).agg(F.count("*").alias("payers"))
    known = exchanges.select("address").unionByName(exceptional.select("address")).distinct()
    return made.where("only and owner = most").join(paid, "address").join(known, "address", "left_anti").select(
        "address", "owner", "payments", F.col("amount").cast("decimal(38,6)").alias("amount"), "payers")


def balance_audit(lookups: DataFrame, history: DataFrame, ledger: DataFrame, accounts: DataFrame, labels: DataFrame,
                  cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Every account lookup beside the balance that the state held then, and the payments it did not hold yet.

    Lookups take their place among the versions of their address, at most one per
    hour. Payments are looked up by account id and hour, so a busy address is spread over many tasks.
    """
    asked = lookups.select("address", "fetched_at", F.col("balance").alias("reported"), F.floor(F.unix_seconds("fetched_at")).cast("long").alias("at"))
    versions = history.join(asked.select("address").distinct(), "address", "left_semi").select("address", F.col("hour").alias("at"), "balance")
    latest = Window.partitionBy("address").orderBy("at", F.col("asked").cast("int")).rowsBetween(Window.unboundedPreceding, 0)
    placed = (asked.withColumn("asked", F.lit(True)).unionByName(versions.withColumn("asked", F.lit(False)), allowMissingColumns=True)
              .withColumn("computed", to_coins(F.last("balance", ignorenulls=True).over(latest))).where("asked"))

    # The state held all payments before the last label; those of the hours since then are pending.
    first = cfg.first_label - HOUR
    last = labels.agg(F.max("timestamp")).first()[0] or first
    since = F.greatest(F.lit(first), F.least(F.col("at") - F.pmod("at", F.lit(HOUR)), F.lit(last))).cast("long")
    hours = F.sequence(F.col("since") + HOUR, hour_label("at"), F.lit(HOUR).cast("long"))
    open_hours = asked.select("address", "at").distinct().withColumn("since", since).where("since <= at").select("address", "at", F.explode(hours).alias("hour"))
    ids = open_hours.join(accounts.select("address", F.col("index").alias("address_index")), "address")
    legs = legs_by_id(resolvable_senders(payments(ledger, until=cfg.now), accounts)).select("address_index", "timestamp", hour_label("timestamp").alias("hour"))
    pending = legs.join(ids, ["address_index", "hour"]).where("timestamp <= at").groupBy("address", "at").agg(F.count("*").alias("pending"))
    return placed.join(pending, ["address", "at"], "left").select(
        "address", "fetched_at", "reported", "computed", (F.col("reported") - F.col("computed")).cast("decimal(31,6)").alias("difference"),
        F.coalesce("pending", F.lit(0)).cast("long").alias("pending"))


# Reference SQL (DuckDB, input tables as views): weekly cohorts of new addresses and how many stay active.
ADDRESS_RETENTION_SQL = f"""
WITH legs AS ({BALANCE_LEGS_SQL}),
active AS (
  SELECT DISTINCT address, date_trunc('week', make_timestamp("timestamp" * 1000000))::DATE AS week FROM legs
  WHERE address NOT IN (SELECT address FROM genesis_balances)
),
cohorts AS (SELECT address, min(week) AS cohort_week FROM active GROUP BY address),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week),
weeks AS (SELECT cohort_week, cohort_size, unnest(generate_series(cohort_week, (SELECT max(week) FROM active), INTERVAL 7 DAY))::DATE AS week FROM sizes)
SELECT w.cohort_week, w.week, w.cohort_size, count(a.address) AS active
FROM weeks w LEFT JOIN (active a JOIN cohorts c USING (address)) ON c.cohort_week = w.cohort_week AND a.week = w.week
GROUP BY ALL
"""

# Reference SQL: unlisted addresses that only pay one exchange.
DEPOSIT_ADDRESSES_SQL = f"""
WITH transfers AS ({NATIVE_TRANSFERS_SQL}),
moves AS (
  SELECT sender, receiver AS "to", amount AS coins FROM transfers WHERE amount > 0
  UNION ALL SELECT sender, "close", close_amount FROM transfers WHERE close_amount > 0
),
paid AS (SELECT * FROM moves WHERE sender IS DISTINCT FROM "to"),
listed AS (SELECT address FROM exchange_list UNION SELECT address FROM exceptional_list),
made AS (
  SELECT sender AS address, count(*) AS payments, sum(coins)::DECIMAL(38,6) AS amount FROM paid
  GROUP BY sender HAVING bool_and(coalesce("to" IN (SELECT address FROM exchange_list), false))
),
owners AS (SELECT sender AS address, min(owner) AS owner FROM paid JOIN exchange_list e ON e.address = "to" GROUP BY sender HAVING count(DISTINCT owner) = 1),
payers AS (SELECT "to" AS address, count(DISTINCT sender) AS payers FROM paid GROUP BY "to")
SELECT address, owner, payments, amount, payers FROM made JOIN owners USING (address) JOIN payers USING (address)
WHERE address NOT IN (SELECT address FROM listed)
"""
