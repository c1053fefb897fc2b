"""The clean ledger: every job reads transactions through this module.

The raw log repeats some transactions (exact copies and later re-deliveries)
and carries a few impossible timestamps, such as times stored in
milliseconds. Cleaning keeps one row per ``index`` and sets the impossible
rows aside with a reason, so no metric ever sees them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.config import DEFAULT, ChainConfig
from chaintally.plans.sinks import materialize
from chaintally.schemas import LEDGER_COLUMNS

#: Indexes are broadcast to the readers of a ledger up to this number.
MAX_BROADCAST_INDEXES = 1_000_000


class Cleaned(NamedTuple):
    ledger: DataFrame
    quarantine: DataFrame


def time_reason(ts, now: int, genesis_time: int):
    """Why a timestamp is impossible, or NULL when it is plausible."""
    return (
        F.when(ts.isNull(), F.lit("timestamp_missing"))
        .when(ts > F.lit(now), F.lit("timestamp_after_now"))
        .when(ts < F.lit(genesis_time), F.lit("timestamp_before_genesis"))
    )


def valid_time(ts, now: int, genesis_time: int):
    return ts.between(F.lit(genesis_time), F.lit(now))


def first_copies(rows: DataFrame, payload=LEDGER_COLUMNS[1:]) -> DataFrame:
    """One row per index: the smallest (ingested_at, columns...) struct, which is the copy
    ingested first, and a fixed choice among copies ingested at the same instant."""
    return rows.groupBy("index").agg(F.min(F.struct("ingested_at", *payload)).alias("r")).select("index", "r.*")


def repeated_rows(raw: DataFrame, now: int | None = None, cfg: ChainConfig = DEFAULT) -> DataFrame | None:
    """The kept copy, with ``ingested_at``, of every index that is stored more than once.

    Only the indexes are shuffled to find these, and only their copies to choose among them.
    None if they are too many to be broadcast.
    """
    valid = valid_rows(raw, now, cfg)
    repeated = materialize(valid.groupBy("index").count().where("count > 1 and index is not null").select("index"))
    if repeated.count() > MAX_BROADCAST_INDEXES:
        return None
    copies = valid.join(F.broadcast(repeated), "index", "left_semi").unionByName(valid.where("index is null"))
    return materialize(first_copies(copies))


def clean_ledger(raw: DataFrame, now: int | None = None, cfg: ChainConfig = DEFAULT, last_column: str | None = None,
                 keep_ingested: bool = False, repeated: DataFrame | None = None) -> Cleaned:
    """Validate and deduplicate the raw transaction log.

    Rows with a timestamp above ``now`` or before genesis go to the quarantine
    with their reason. The others are reduced to one row per ``index``, taken
    from the copy ingested first. ``min_by`` aggregates partially on the map
    side, so a transaction delivered many times costs one row per partition
    before the shuffle, and the output does not depend on arrival order.
    ``last_column`` leaves out the ledger columns after it, which then are
    neither read nor shuffled; the values of the others stay the same.
    ``keep_ingested`` adds ``ingested_at``, when the kept copy was stored.
    With ``repeated``, the `repeated_rows` of the log, all other rows stay where they are
    read, and nothing is shuffled.
    """
    cfg = cfg.with_now(now)
    ts = F.col("timestamp")
    quarantine = raw.where(~valid_time(ts, cfg.now, cfg.genesis_time) | ts.isNull()).withColumn(
        "reason", time_reason(ts, cfg.now, cfg.genesis_time)
    )
    valid = raw.where(valid_time(ts, cfg.now, cfg.genesis_time))
    payload = list(LEDGER_COLUMNS[1:LEDGER_COLUMNS.index(last_column or LEDGER_COLUMNS[-1]) + 1])
    columns = ["index", *payload, *["ingested_at"] * keep_ingested]
    if repeated is None:
        return Cleaned(first_copies(valid, payload).select(*columns), quarantine)
    once = valid.where("index is not null").join(F.broadcast(repeated.select("index")), "index", "left_anti")
    return Cleaned(once.select(*columns).unionByName(repeated.select(*columns)), quarantine)


#: Most ranges of the index that a scan is narrowed to.
MAX_SPANS = 32


def index_spans(indexes: DataFrame, cfg: ChainConfig = DEFAULT, most: int = MAX_SPANS):
    """A condition on ``index``, of ``most`` ranges at most, that all of ``indexes`` meet.

    Ranges reach the Parquet scan, which skips the row groups between them; a join would
    read them all. The indexes are summed up to one row per block of about 18 hours of
    ledger, so what comes to the driver follows the time span. The widest gaps stay open.
    """
    block = F.shiftright("index", cfg.index_block_bits)
    spans = sorted(tuple(r) for r in indexes.groupBy(block.alias("block")).agg(F.min("index"), F.max("index")).drop("block").collect())
    gaps = sorted(range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0])[:most - 1]
    edges = [0, *sorted(gaps), len(spans)]
    wanted = F.lit(False)
    for low, high in zip(edges, edges[1:]):
        if low < high:
            wanted |= F.col("index").between(spans[low][0], spans[high - 1][1])
    return wanted


def clean_where(raw: DataFrame, predicate, now: int | None = None, cfg: ChainConfig = DEFAULT, last_column: str | None = None,
                keep_ingested: bool = False) -> DataFrame:
    """``clean_ledger(raw).ledger.where(predicate)``, without deduplicating the whole log.

    Monitors keep a tiny fraction of the ledger. The indexes with at least one
    copy that passes ``predicate`` are found first, with the predicate pushed
    into the scan; only the copies of those indexes are deduplicated, and the
    predicate is applied again to the copy that wins. The kept copy of any
    index in the full result has a passing copy, so nothing is missed. The second
    scan reads only the ranges of the ledger that hold such indexes, and they are broadcast
    to it. Where too many rows pass for that, the whole log is cleaned. With ``keep_ingested``
    the rows also have ``ingested_at``, and ``predicate`` may use it.
    """
    cfg = cfg.with_now(now)
    valid = valid_rows(raw, cfg=cfg)
    candidates = materialize(valid.where(predicate).select("index").distinct())
    if candidates.count() > MAX_BROADCAST_INDEXES:
        whole = clean_ledger(raw, cfg=cfg, last_column=last_column, keep_ingested=keep_ingested, repeated=repeated_rows(raw, cfg=cfg))
        return whole.ledger.where("index is not null").where(predicate)
    copies = valid.where(index_spans(candidates, cfg)).join(F.broadcast(candidates), "index", "left_semi")
    return clean_ledger(copies, cfg=cfg, last_column=last_column, keep_ingested=keep_ingested).ledger.where(predicate)


def valid_rows(raw: DataFrame, now: int | None = None, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Rows with a plausible timestamp, before deduplication.

    Aggregates that are insensitive to repeated copies (maximum time, maximum
    index) read this instead of the clean ledger and skip its shuffle.
    """
    cfg = cfg.with_now(now)
    return raw.where(valid_time(F.col("timestamp"), cfg.now, cfg.genesis_time))


def high_water_marks(raw: DataFrame, now: int | None = None, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Greatest timestamp and greatest index of the clean ledger.

    An empty ledger gives ``max_index`` 0 and a NULL ``max_timestamp``.
    Repeated deliveries do not change a maximum, so this is a single partial
    aggregation over the valid rows, with no deduplication shuffle.
    """
    v = valid_rows(raw, now, cfg)
    return v.agg(
        F.max("timestamp").cast("long").alias("max_timestamp"),
        F.coalesce(F.max("index"), F.lit(0)).cast("long").alias("max_index"),
    )


# Reference SQL (DuckDB, input tables as views): the clean ledger, keeping the
# first-ingested copy of each index among rows with a plausible timestamp.
CLEAN_LEDGER_SQL = """
SELECT "index", "timestamp", txid, "type", asset_id, sender_address_index, receiver_address_index,
       close_address_index, amount, close_amount, sender_balance, receiver_balance, close_balance
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY "index" ORDER BY ingested_at NULLS FIRST, "timestamp" NULLS FIRST, txid NULLS FIRST,
      "type" NULLS FIRST, asset_id NULLS FIRST, sender_address_index NULLS FIRST,
      receiver_address_index NULLS FIRST, close_address_index NULLS FIRST, amount NULLS FIRST,
      close_amount NULLS FIRST, sender_balance NULLS FIRST, receiver_balance NULLS FIRST,
      close_balance NULLS FIRST) AS rn
  FROM ledger_txns
  WHERE "timestamp" BETWEEN 1560211200 AND 1576368000
) WHERE rn = 1
"""

# Reference SQL: greatest timestamp and index of the clean ledger.
HIGH_WATER_MARKS_SQL = """
SELECT max("timestamp")::BIGINT AS max_timestamp, coalesce(max("index"), 0)::BIGINT AS max_index
FROM ledger_txns WHERE "timestamp" BETWEEN 1560211200 AND 1576368000
"""
