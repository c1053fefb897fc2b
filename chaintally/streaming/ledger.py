"""The clean ledger kept current from the raw log read as a stream.

Copies of one index can differ, and the one ingested first counts, in whatever order they
arrive. `keep_copies` makes that decision for every stream: it finds the indexes with more than one
copy in a micro-batch or in what earlier batches hold, and keeps a row if
its index is new or held from a later ingestion. The row written before stays where it
is; readers leave out what a later batch replaces. Replacements are few, so that costs a
small join, and none where there are no replacements.

Tables are partitioned by batch, so a batch that is run again after a failure writes its
own folder anew, and by ``block = index div 2^bits`` (``ChainConfig.index_block_bits``; on
the default chain a block spans about 18 hours of ledger). A batch can only meet rows in
the blocks of its own indexes, so a lookup reads those alone and its cost grows with
the batch, not with the ledger.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from chaintally.config import DAY, DEFAULT, ChainConfig
from chaintally.plans.sinks import materialize, table_exists
from chaintally.schemas import LEDGER_COLUMNS, LEDGER_TXNS
from chaintally.sources.ledger import first_copies, time_reason, valid_time
from chaintally.streaming.common import start, write_batch

#: Replaced indexes are broadcast to the readers of a ledger up to this number.
MAX_BROADCAST_INDEXES = 1_000_000
#: The batch that compacted rows belong to, before all others.
COMPACTED = -1

PAYLOAD = LEDGER_COLUMNS[1:]


def block_of(index, cfg: ChainConfig = DEFAULT):
    return F.shiftright(index, cfg.index_block_bits).alias("block")


def valid_batch(batch: DataFrame, cfg: ChainConfig = DEFAULT) -> DataFrame:
    return batch.where(valid_time(F.col("timestamp"), cfg.now, cfg.genesis_time))


def read_kept(spark: SparkSession, table: str, columns=PAYLOAD) -> DataFrame:
    """Everything that `keep_copies` wrote, with its ``batch_id`` and ``block``; empty if there is no table yet."""
    fields = [LEDGER_TXNS[c] for c in ("index", "ingested_at", *columns)]
    schema = StructType(fields + [StructField("replaces", BooleanType()), StructField("batch_id", LongType()), StructField("block", LongType())])
    return spark.read.schema(schema).parquet(table) if table_exists(spark, table) else spark.createDataFrame([], schema)


def keep_copies(batch: DataFrame, batch_id: int, table: str, cfg: ChainConfig = DEFAULT, columns=()) -> DataFrame:
    """The plausible rows of a micro-batch that are now the kept copy of their index.

    ``replaces`` tells whether an earlier batch had kept another copy. The decision is
    written to ``table`` with the ledger columns ``columns``; a stream that only needs to
    know which copies count leaves them out. Of copies ingested at the same time the one
    smallest in ``columns`` is kept, or else the one that arrives first. ``batch`` is persisted, as
    it is read several times here and by the caller, who releases it when done.

    Only indexes are shuffled to find those that have another copy, in the batch or in an earlier
    one. They are few, and a choice is made among their copies alone; all other rows stay where they are.
    """
    spark = batch.sparkSession
    rows = valid_batch(batch.persist(StorageLevel.MEMORY_AND_DISK), cfg).select("index", "ingested_at", *PAYLOAD)
    blocks = [r[0] for r in rows.select(block_of(F.col("index"), cfg)).distinct().collect()]
    order = F.struct("ingested_at", *columns)
    held = read_kept(spark, table, columns).where((F.col("batch_id") < batch_id) & F.col("block").isin(blocks))
    seen = rows.select("index", F.lit(1).alias("new")).unionByName(held.select("index", F.lit(0).alias("new")))
    several = materialize(seen.where("index is not null").groupBy("index").agg(F.sum("new").alias("new"), F.count(F.lit(1)).alias("all"))
                          .where("new > 0 and all > 1").select("index"))
    if several.count() <= MAX_BROADCAST_INDEXES:
        several = F.broadcast(several)
        once = rows.where("index is not null").join(several, "index", "left_anti")
        copies = rows.join(several.withColumn("several", F.lit(True)), "index", "left").where("several or index is null").drop("several")
    else:
        once, copies = None, rows
    held = held.join(several, "index", "left_semi").groupBy("index").agg(F.min(order).alias("held"))
    chosen = first_copies(copies).join(held, "index", "left").where(F.col("held").isNull() | (order < F.col("held")))
    kept = materialize(chosen.withColumn("replaces", F.col("held").isNotNull()).drop("held"))
    if once is not None:
        kept = once.withColumn("replaces", F.lit(False)).unionByName(kept)
    kept = kept.withColumn("block", block_of(F.col("index"), cfg))
    # Not shuffled: a task writes a file for each block that its rows lie in, and a live batch lies in one or two.
    write_batch(kept.select("block", "index", "ingested_at", *columns, "replaces"), table, batch_id, ["block"])
    return kept


def without_replaced(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """``rows`` (with ``index`` and ``batch_id``) less those of copies that a later batch of ``kept`` replaced."""
    replaced = kept.where("replaces").groupBy("index").agg(F.max("batch_id").alias("replaced_by"))
    count = replaced.count()
    if not count:
        return rows
    replaced = F.broadcast(replaced) if count <= MAX_BROADCAST_INDEXES else replaced
    return rows.join(replaced, "index", "left").where(F.col("replaced_by").isNull() | (F.col("batch_id") >= F.col("replaced_by"))).drop("replaced_by")


def clean_ledger_batch(batch: DataFrame, batch_id: int, out_dir: str, cfg: ChainConfig = DEFAULT) -> None:
    """Quarantine and keep the rows of one micro-batch of the raw log."""
    ts = F.col("timestamp")
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    bad = batch.where(~valid_time(ts, cfg.now, cfg.genesis_time) | ts.isNull())
    write_batch(bad.withColumn("reason", time_reason(ts, cfg.now, cfg.genesis_time)), os.path.join(out_dir, "quarantine"), batch_id)
    keep_copies(batch, batch_id, os.path.join(out_dir, "ledger"), cfg, PAYLOAD)
    batch.unpersist()


def start_clean_ledger(stream: DataFrame, out_dir: str, checkpoint: str, now: int | None = None,
                       cfg: ChainConfig = DEFAULT, trigger: dict | None = None):
    """Keep ``out_dir/ledger`` (and ``out_dir/quarantine``) current from ``stream``."""
    cfg = cfg.with_now(now)
    return start(stream, "clean_ledger", checkpoint,
                 lambda df, bid: clean_ledger_batch(df, bid, out_dir, cfg), trigger=trigger)


def read_clean_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean ledger written by the stream, with the thirteen ledger columns."""
    kept = read_kept(spark, os.path.join(out_dir, "ledger"))
    return without_replaced(kept, kept).select(*LEDGER_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every delivered row with an impossible timestamp, as given, with its reason."""
    return spark.read.parquet(os.path.join(out_dir, "quarantine")).drop("batch_id")


def compact_clean_ledger(spark: SparkSession, out_dir: str, compacted_dir: str) -> None:
    """Write the tables of a stopped stream to the new folder ``compacted_dir`` in fewer, larger files.

    Every batch adds files to each block that it touches; afterwards a block is one file,
    whose size is bounded by the block's range of indexes, and replaced copies are gone. No row changes. Readers keep
    the old folder until they turn to the new one, and so never see half of a change. The
    stream goes on with ``compacted_dir`` and its old checkpoint.
    """
    if table_exists(spark, compacted_dir):
        raise ValueError(f"{compacted_dir} exists already; compaction needs a new folder")
    bad = spark.read.parquet(os.path.join(out_dir, "quarantine"))
    bad.repartition("batch_id").write.partitionBy("batch_id").parquet(os.path.join(compacted_dir, "quarantine"))
    kept = read_kept(spark, os.path.join(out_dir, "ledger"))
    rows = without_replaced(kept, kept).withColumn("replaces", F.lit(False)).drop("batch_id")
    write_batch(rows.repartition("block"), os.path.join(compacted_dir, "ledger"), COMPACTED, ["block"])


def compaction_report(spark: SparkSession, out_dir: str, compacted_dir: str) -> DataFrame:
    """Per UTC date: the compacted table's rows, indexes and amount, and the files before and after."""
    def by_date(folder: str) -> DataFrame:
        table = spark.read.parquet(os.path.join(folder, "ledger")).select("timestamp", "index", "amount", F.input_file_name().alias("file"))
        return table.withColumn("date", F.date_from_unix_date(F.floor(F.col("timestamp") / DAY).cast("int")))

    def files(folder: str, name: str) -> DataFrame:
        return by_date(folder).select("date", "file").distinct().groupBy("date").agg(F.count(F.lit(1)).alias(name))

    days = by_date(compacted_dir).groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.min("index").alias("first_index"), F.max("index").alias("last_index"),
        F.sum("amount").cast("decimal(38,0)").alias("amount"))
    return days.join(files(out_dir, "files_before"), "date").join(files(compacted_dir, "files_after"), "date")
