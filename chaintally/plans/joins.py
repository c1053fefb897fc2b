"""Join-side helpers.

Only the hour grid is broadcast by hint: its row count is bounded by the time
span (``ChainConfig.max_labels``), which is known before any data is read.
Every other small side (address lists, unresolved ids) is left to Spark, which
broadcasts it only after measuring it (file statistics, or the materialized
shuffle stage under adaptive execution) and otherwise falls back to a
sort-merge join whose skewed partitions adaptive execution splits. Spark measures a side that
it still has to compute only after both sides are shuffled, so where the other side
is the ledger, ``counted_side`` computes the small one first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.config import DEFAULT, ChainConfig
from chaintally.plans.sinks import materialize

#: A computed side with so many rows at most is broadcast.
MAX_BROADCAST_ROWS = 1_000_000
#: The same for keys of one number each.
MAX_BROADCAST_KEYS = 4_000_000
# Largest hour grid broadcast by hint (about 114 years of hours).
MAX_BROADCAST_LABELS = 1_000_000


def grid_side(labels: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    """Broadcast the hour grid when its bound allows it."""
    if cfg.max_labels <= MAX_BROADCAST_LABELS:
        return F.broadcast(labels)
    return labels


def counted_side(rows: DataFrame) -> DataFrame:
    """Compute ``rows``, of a few numbers each, once, and broadcast them unless they are too many."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def with_key_in(rows: DataFrame, keys: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``columns`` can be among those of ``keys``, and all others.

    One number stands for the columns, so the keys can be broadcast where the columns themselves,
    which hold text, could not, and ``rows`` are not shuffled. The first part holds all rows with such a key, and,
    as two keys can very rarely share a number, it may hold others.
    """
    key = F.xxhash64(*columns)
    wanted = materialize(keys.select(key.alias("_key")).distinct())
    if wanted.count() <= MAX_BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    keyed = rows.withColumn("_key", key)
    return keyed.join(wanted, "_key", "left_semi").drop("_key"), keyed.join(wanted, "_key", "left_anti").drop("_key")
