"""The exchange inflow monitor as a daily job that continues from a saved cursor.

The cursor is the greatest ledger index that any run has read, whether or not it
was reported. A payment stored only after the cursor has passed its index is
therefore reported by no run; `reporting_runs` shows which ones those are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chaintally.config import DAY, DEFAULT, ChainConfig
from chaintally.operators.flows import exchange_inflows, inflow_filter
from chaintally.plans.sinks import append_absent, read_or_empty, write_if_empty
from chaintally.sources.ledger import clean_where, valid_rows
from chaintally.sources.tables import Tables

_CURSORS = "run_at long, since_index long"


def run_inflow_monitor(spark: SparkSession, base_dir: str, out_dir: str, run_at: int, min_coins: int | None = None,
                       cfg: ChainConfig = DEFAULT) -> int:
    """Report large exchange inflows stored before ``run_at`` and not read by an earlier run; returns the new cursor.

    Payments go to ``out_dir/inflows``, cursors to ``out_dir/cursors``. The cursor
    is written last, and repeating a run changes nothing.
    """
    tables, cursors = Tables(spark, base_dir), os.path.join(out_dir, "cursors")
    since = read_or_empty(spark, cursors, _CURSORS).where(F.col("run_at") < run_at).agg(F.max("since_index")).first()[0] or 0
    stored = tables.ledger_txns.where(F.col("ingested_at") < F.timestamp_seconds(F.lit(run_at)))
    found = exchange_inflows(clean_where(stored, inflow_filter(since, min_coins, cfg), cfg=cfg), tables.accounts, tables.exchange_list, since, min_coins, cfg)
    write_if_empty(spark, os.path.join(out_dir, "inflows", f"run_at={run_at}"), found)
    read = valid_rows(stored, cfg=cfg).where(F.col("index") > since).agg(F.coalesce(F.max("index"), F.lit(since)).alias("since_index"))
    append_absent(spark, cursors, read.select(F.lit(run_at).cast("long").alias("run_at"), "since_index"), ["run_at"])
    return read.first()[0]


def save_cursors(valid_ledger: DataFrame, out_dir: str) -> DataFrame:
    """Write the cursor that every midnight run leaves under ``out_dir/cursors`` and read the table back.

    A run reads all rows stored before it, so its cursor is the greatest index stored on
    any earlier day. Later copies of a row cannot raise it, so no copies are removed. Runs
    saved before keep their cursor.
    """
    spark, path = valid_ledger.sparkSession, os.path.join(out_dir, "cursors")
    run_at = ((F.floor(F.unix_seconds("ingested_at") / DAY) + 1) * DAY).cast("long").alias("run_at")
    upto = Window.orderBy("run_at").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    runs = valid_ledger.groupBy(run_at).agg(F.max("index").alias("top")).select("run_at", F.max("top").over(upto).alias("since_index"))
    append_absent(spark, path, runs, ["run_at"])
    return read_or_empty(spark, path, _CURSORS)


def reporting_runs(inflows: DataFrame, valid_ledger: DataFrame, cursors: DataFrame) -> DataFrame:
    """The midnight run that reports each payment, and the saved cursor it started from; both NULL if none does."""
    run_at = ((F.floor(F.unix_seconds("ingested_at") / DAY) + 1) * DAY).cast("long").alias("run_at")
    runs = cursors.select("run_at", F.lag("since_index", 1, 0).over(Window.orderBy("run_at")).alias("cursor"))
    stored = (valid_ledger.join(inflows.select("index").distinct(), "index", "left_semi")
              .groupBy("index").agg(F.min("ingested_at").alias("ingested_at")).select("index", run_at))
    read = F.col("index") > F.col("cursor")
    return inflows.join(stored, "index").join(runs, "run_at").select(
        "index", "owner", "txid", F.when(read, F.timestamp_seconds("run_at")).alias("run_at"), F.when(read, F.col("cursor")).cast("long").alias("since_index"))
