"""Address registries, account lookups and seeding of the state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chaintally import schemas
from chaintally.config import DEFAULT, ChainConfig


def load_address_registry(listing: DataFrame) -> DataFrame:
    """One row per distinct address of an address list.

    Addresses compare as exact strings. For an address listed more than once,
    owner and url come from one of its rows, the one with the most non-NULL
    fields (ties broken by value, so the result is stable).
    """
    filled = F.col("owner").isNotNull().cast("int") + F.col("url").isNotNull().cast("int")
    best = F.max(F.struct(filled.alias("n"), F.col("owner").alias("owner"), F.col("url").alias("url")))
    return listing.where(F.col("address").isNotNull()).groupBy("address").agg(best.alias("r")).select(
        "address", "r.owner", "r.url"
    )


def _type_of(v, path: str):
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def valid_lookups(snapshots: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Every valid account lookup: ``address``, ``fetched_at``, ``status`` and ``balance`` in coins.

    A lookup is valid when its body is a JSON object with an integer
    ``balance`` and a string ``status``; error replies are skipped.
    """
    v = F.try_parse_json(F.col("body"))
    parsed = snapshots.select("address", "fetched_at", v.alias("v"))
    ok = (
        F.col("v").isNotNull()
        & F.schema_of_variant(F.col("v")).startswith("OBJECT")
        & _type_of(F.col("v"), "$.balance").rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\([0-9]+,0\))$")
        & (_type_of(F.col("v"), "$.status") == "STRING")
    )
    return parsed.where(ok).select(
        "address", "fetched_at",
        F.try_variant_get("v", "$.status", "string").alias("status"),
        (F.try_variant_get("v", "$.balance", "decimal(38,0)") / F.lit(cfg.unit)).cast(T.DecimalType(24, 6)).alias("balance"),
    )


def account_snapshots(snapshots: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Latest valid status and balance (in coins) of each looked-up address; the newest lookup wins."""
    latest = valid_lookups(snapshots, cfg).groupBy("address").agg(
        F.max_by(F.struct("status", "balance", "fetched_at"), "fetched_at").alias("r")
    )
    return latest.select("address", "r.status", "r.balance", "r.fetched_at")


def only_if_empty(existing: DataFrame, seed: DataFrame) -> DataFrame:
    """``existing`` when it has a row, otherwise ``seed``.

    Lazy and idempotent: the seed rows are anti-joined against a single probe
    row of the target, so running it twice gives the same table as once.
    """
    probe = existing.select(F.lit(0).alias("_k")).limit(1)
    fresh = seed.withColumn("_k", F.lit(0)).join(probe, "_k", "left_anti").drop("_k")
    return existing.unionByName(fresh.select(*existing.columns))


def seed_balance_state(existing: DataFrame, genesis: DataFrame) -> DataFrame:
    """The balance state, created from the genesis balances when it is empty."""
    g = genesis.select(
        "address", F.col("index").cast("long"), F.col("timestamp").cast("long"), "txid",
        F.col("balance").cast(schemas.BASE), F.col("price").cast(schemas.STORED_PRICE),
        F.col("realized_cap").cast(schemas.REALIZED),
    )
    return only_if_empty(existing, g)
