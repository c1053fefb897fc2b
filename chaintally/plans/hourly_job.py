"""The hourly indicator job: bring every output table up to the last closed, priced hour.

One run computes the pending hours of all tables from one set of input plans
and appends them keyed by hour (and by asset or address where the table has
one), so a replayed run writes nothing twice and an earlier row is never
overwritten. The balance metrics table is written last: it is the job's
record of progress, and the next run resumes at the hour after its greatest
label. A run stopped half-way therefore redoes the unfinished hours, and the
keyed appends turn whatever it had already written into no-ops.

The balance state is kept as its version table (one row per address and hour
in which the address changed) and, for the next run, as the state itself in
``ChainConfig.state_buckets`` parts by address. A run that resumes after hour
``last`` reads the ledger from ``last - 3600`` on and only the parts of the state
whose addresses moved, and writes those parts anew; the others stay where an
earlier run has left them. Totals over all addresses go on from the saved totals
of hour ``last`` by the changes alone. The cost of a run thus follows the addresses
that moved, not the length of the history or the number of addresses. Rolling
statistics that look back (the market-cap deviation over all earlier hours, the
trailing native volume) take their earlier hours from the written tables; both
are one row per hour.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.config import DEFAULT, HOUR, ChainConfig
from chaintally.operators import activity as A
from chaintally.operators import distribution as D
from chaintally.operators import economics as E
from chaintally.operators import hours as H
from chaintally.operators import state as S
from chaintally.plans.context import LedgerContext
from chaintally.plans.sinks import append_absent, materialize, read_or_empty, table_exists
from chaintally.sources import ledger as LG

# Output tables in write order: (name, hour column, key). Balance metrics come last.
OUTPUTS = (
    ("balance_history", "hour", ["address", "hour"]),
    ("misc_metrics", "timestamp", ["timestamp"]),
    ("asset_metrics", "timestamp", ["asset_id", "timestamp"]),
    ("transaction_metrics", "timestamp", ["timestamp"]),
    ("economics", "timestamp", ["timestamp"]),
    ("state_totals", "timestamp", ["timestamp"]),
    ("balance_metrics", "timestamp", ["timestamp"]),
)


class ResumedContext(LedgerContext):
    """The inputs of a run that continues after label ``last``.

    The ledger is read from ``last - 3600`` on (a filter that reaches the
    scan), the processed grid starts after ``last``, and the opening balances
    are the state after ``last`` instead of the genesis file.
    """

    def __init__(self, spark: SparkSession, base_dir: str, out_dir: str, last: int, now: int | None = None,
                 cfg: ChainConfig = DEFAULT, clean_ledger: DataFrame | None = None):
        super().__init__(spark, base_dir, now, cfg, clean_ledger=clean_ledger)
        self.out_dir = out_dir
        self.last = last

    def _recent(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("timestamp") >= F.lit(self.last - HOUR))

    def _copies(self, last_column: str | None = None) -> DataFrame:
        # Copies of a transaction can carry other times, and an older one can be the one that counts.
        return LG.clean_where(self.raw_ledger, F.col("timestamp") >= F.lit(self.last - HOUR), cfg=self.cfg, last_column=last_column)

    @cached_property
    def cleaned(self) -> LG.Cleaned:
        return super().cleaned if self._clean is not None else LG.Cleaned(self._copies(), super().cleaned.quarantine)

    @property
    def ledger(self) -> DataFrame:
        return self._recent(self.cleaned.ledger)

    def ledger_upto(self, column: str) -> DataFrame:
        if self._clean is not None:
            return self.ledger
        return self._copies(column)

    @cached_property
    def valid(self) -> DataFrame:
        # Only the greatest timestamp is read from here; it lies in the recent rows.
        return self._recent(super().valid)

    @cached_property
    def processed(self) -> DataFrame:
        return materialize(super().processed.where(F.col("timestamp") > F.lit(self.last)))

    @cached_property
    def leg_versions(self) -> DataFrame:
        return materialize(super().leg_versions)

    @cached_property
    def opening(self) -> DataFrame:
        """The state after ``last`` in the parts whose addresses move; blocks move the system accounts in every hour."""
        system = self.spark.createDataFrame([(self.cfg.rewards_pool,), (self.cfg.fee_sink,)], "address string")
        moved = self.leg_versions.select("address").union(system).select(bucket_of(self.cfg)).distinct()
        return read_state(self.spark, self.out_dir, self.last, [r[0] for r in moved.collect()])

    @cached_property
    def history(self) -> DataFrame:
        return S.balance_history(self.leg_versions, self.opening, self.system, self.processed, self.cfg)

    @cached_property
    def state_sums(self) -> DataFrame:
        start = read_output(self.spark, self.out_dir, "state_totals").where(F.col("timestamp") == self.last).first().asDict()
        return D.hourly_state_sums(self.history, self.tables.exceptional_list, self.processed, self.cfg, start)

    def earlier_native(self) -> DataFrame:
        """Native volume of written labels within the trailing window before the new ones."""
        lo = self.last - self.cfg.trailing_seconds
        labels = read_output(self.spark, self.out_dir, "balance_metrics").select("timestamp").where(
            F.col("timestamp") >= lo
        )
        assets = read_output(self.spark, self.out_dir, "asset_metrics").where(F.col("timestamp") >= lo)
        return A.native_volume(assets, labels, self.cfg)

    def trailing(self, seconds: int | None = None) -> DataFrame:
        both = self.earlier_native().unionByName(self.native)
        return A.trailing_volume(both, seconds, self.cfg).join(self.processed.select("timestamp"), "timestamp",
                                                               "left_semi")

    def economics(self) -> DataFrame:
        earlier = read_output(self.spark, self.out_dir, "economics").select("timestamp", "market_cap")
        return E.economics(self.state_sums, self.processed, self.trailing(), self.cfg, earlier_caps=earlier)


def bucket_of(cfg: ChainConfig = DEFAULT):
    return F.pmod(F.xxhash64("address"), F.lit(cfg.state_buckets)).alias("bucket")


def write_state(out_dir: str, state: DataFrame, at: int, cfg: ChainConfig = DEFAULT) -> None:
    """Save the state after label ``at``: whole buckets, but only those that changed."""
    state.select(*S.STATE_COLUMNS, bucket_of(cfg)).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(
        os.path.join(out_dir, "balance_state", f"at={at}"))


def read_state(spark: SparkSession, out_dir: str, at: int, buckets: list[int] | None = None) -> DataFrame:
    """The balance state after label ``at``, the end of a run, in ``buckets`` (default: all).

    Every bucket is read where it was written last. There is one condition per run that
    some bucket comes from, on partitions alone, so no other files are opened.
    """
    saved = spark.read.parquet(os.path.join(out_dir, "balance_state")).where(F.col("at") <= at)
    newest = {}
    for bucket, written in saved.groupBy("bucket").agg(F.max("at")).collect():
        if buckets is None or bucket in buckets:
            newest.setdefault(written, []).append(bucket)
    wanted = F.lit(False)
    for written, some in newest.items():
        wanted |= (F.col("at") == written) & F.col("bucket").isin(some)
    return saved.where(wanted).select(*S.STATE_COLUMNS)


def pending_range(ctx: LedgerContext, out_dir: str) -> tuple[int | None, int | None]:
    """``(last written label, last label to write now)``; the second is NULL when nothing is pending.

    Pending labels are the processed (closed and priced) labels after the last
    written balance-metrics hour; the processed grid never has gaps, so the
    range is all a run needs. Both bounds come from small aggregates.
    """
    written = read_or_empty(ctx.spark, os.path.join(out_dir, "balance_metrics"), "timestamp long")
    last = written.agg(F.max("timestamp")).first()[0]
    resume = H.resume_labels(ctx.valid, written.select("timestamp"), ctx.cfg)
    pending = ctx.processed.join(resume.select("timestamp"), "timestamp", "left_semi")
    upto = pending.agg(F.max("timestamp")).first()[0]
    return last, upto


def output_tables(ctx: LedgerContext) -> dict[str, DataFrame]:
    """Every output table of the job over the context's processed hours."""
    econ = ctx.economics() if isinstance(ctx, ResumedContext) else E.economics(
        ctx.state_sums, ctx.processed, ctx.trailing(), ctx.cfg)
    return {
        "balance_history": ctx.history,
        "misc_metrics": A.misc_metrics(ctx.ledger_upto("timestamp"), ctx.processed, ctx.cfg),
        "asset_metrics": ctx.asset_rows,
        "transaction_metrics": A.transaction_metrics(ctx.ledger_upto("close_amount"), ctx.processed, ctx.cfg),
        "economics": econ,
        "state_totals": ctx.state_sums,
        "balance_metrics": D.balance_metrics(ctx.state_sums, ctx.cfg),
    }


def run_hourly_job(spark: SparkSession, base_dir: str, out_dir: str, now: int | None = None,
                   cfg: ChainConfig = DEFAULT, clean_ledger: DataFrame | None = None) -> dict[str, int]:
    """Write the pending hours of every output table under ``out_dir``.

    Returns the number of rows appended per table. Running it again without
    new closed hours appends nothing. The first run starts from the genesis
    balances and also writes them as the opening versions of the history.
    """
    probe = LedgerContext(spark, base_dir, now, cfg, clean_ledger=clean_ledger)
    last, upto = pending_range(probe, out_dir)
    if upto is None:
        return {name: 0 for name, _, _ in OUTPUTS}
    if last is None:
        ctx = probe
    else:
        ctx = ResumedContext(spark, base_dir, out_dir, last, now, cfg, clean_ledger=clean_ledger)
    # The new versions and their hourly sums feed several tables, so both are written first.
    # The ledger is not: each table reads only its own columns.
    counts = {}
    if last is None:
        # No version lies after ``upto``, so all belong to the written history, and the other tables read it.
        path = os.path.join(out_dir, "balance_history")
        counts["balance_history"] = append_absent(spark, path, ctx.history, ["address", "hour"])
        ctx.history = read_output(spark, out_dir, "balance_history")
    else:
        ctx.history = materialize(ctx.history)
    ctx.state_sums = materialize(ctx.state_sums)
    tables = output_tables(ctx)
    for name, hour, keys in OUTPUTS:
        if name in counts:
            continue
        h = F.col(hour)
        pending = (h <= upto) if last is None else ((h > last) & (h <= upto))
        rows = tables[name].where(pending)
        if name == "balance_metrics":
            # The state after ``upto`` is saved before the progress record moves.
            write_state(out_dir, S.state_at(ctx.history, upto), upto, cfg)
        counts[name] = append_absent(spark, os.path.join(out_dir, name), rows, keys, among=pending)
    return counts


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One output table of the job."""
    return spark.read.parquet(os.path.join(out_dir, name))
