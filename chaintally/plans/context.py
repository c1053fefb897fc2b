"""Shared building blocks of the jobs: clean ledger, hour grid, prices, state.

A ``LedgerContext`` holds the lazily built DataFrames one job needs, so a job
that reports several tables builds each input plan once. Only small tables that many
others need (the hour grid, the totals of every hour) are computed at once, when first used;
all else waits for an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.config import DEFAULT, ChainConfig
from chaintally.operators import distribution as D
from chaintally.operators import hours as H
from chaintally.operators import legs as L
from chaintally.operators import state as S
from chaintally.operators.activity import asset_metrics, native_volume, trailing_volume
from chaintally.sources import ledger as LG
from chaintally.sources import prices as P
from chaintally.plans.sinks import materialize
from chaintally.sources.tables import Tables


class LedgerContext:
    def __init__(self, spark: SparkSession, base_dir: str, now: int | None = None, cfg: ChainConfig = DEFAULT,
                 clean_ledger: DataFrame | None = None):
        """``clean_ledger`` replaces the raw log when the ledger was already
        cleaned elsewhere (for example by the streaming ledger loader)."""
        self.spark = spark
        self.tables = Tables(spark, base_dir)
        self.cfg = cfg.with_now(now)
        self._clean = clean_ledger

    # Inputs -----------------------------------------------------------------
    @cached_property
    def raw_ledger(self) -> DataFrame:
        return self.tables.ledger_txns

    @cached_property
    def cleaned(self) -> LG.Cleaned:
        if self._clean is not None:
            ok = LG.valid_time(self._clean["timestamp"], self.cfg.now, self.cfg.genesis_time)
            return LG.Cleaned(self._clean.where(ok), self._clean.where(~ok))
        return LG.clean_ledger(self.raw_ledger, cfg=self.cfg, repeated=self.repeated)

    @cached_property
    def repeated(self) -> DataFrame | None:
        """The few rows of the log that were chosen among copies, computed once for all readers of the ledger."""
        return LG.repeated_rows(self.raw_ledger, cfg=self.cfg)

    @property
    def ledger(self) -> DataFrame:
        return self.cleaned.ledger

    def ledger_upto(self, column: str) -> DataFrame:
        """The clean ledger without the columns after ``column``, for jobs that read only the first ones."""
        if self._clean is not None:
            return self.ledger
        return LG.clean_ledger(self.raw_ledger, cfg=self.cfg, last_column=column, repeated=self.repeated).ledger

    @cached_property
    def valid(self) -> DataFrame:
        if self._clean is not None:
            return self.ledger
        return LG.valid_rows(self.raw_ledger, cfg=self.cfg)

    @property
    def accounts(self) -> DataFrame:
        return self.tables.accounts

    @cached_property
    def daily(self) -> P.Parsed:
        return P.load_daily_prices(self.tables.daily_prices)

    @cached_property
    def candles(self) -> P.Parsed:
        return P.parse_price_pages(self.tables.price_pages)

    # Hour grid and prices -----------------------------------------------------
    @cached_property
    def closed(self) -> DataFrame:
        return H.closed_labels(self.valid, self.cfg)

    @cached_property
    def prices(self) -> DataFrame:
        return H.hourly_price(self.closed, self.daily.rows, self.candles.rows, self.cfg)

    @cached_property
    def processed(self) -> DataFrame:
        """Processed labels with ``timestamp``, ``since`` and the unrounded ``price``.

        Nearly every table joins to this grid, often more than once, so it is
        computed once and its lineage cut. It holds one row per hour of the
        span (``ChainConfig.max_labels`` at most), whatever the data volume.
        """
        return materialize(H.processed_labels(self.closed, self.prices))

    @cached_property
    def system(self) -> DataFrame:
        return H.system_balances(self.processed, self.tables.blocks, self.cfg)

    # Balance state ------------------------------------------------------------
    @cached_property
    def leg_versions(self) -> DataFrame:
        return S.hourly_leg_versions(self.ledger, self.accounts, self.processed, self.cfg)

    @cached_property
    def history(self) -> DataFrame:
        return S.balance_history(
            self.leg_versions, self.tables.genesis_balances, self.system, self.processed, self.cfg, self.system_legs
        )

    @cached_property
    def system_legs(self) -> DataFrame:
        return materialize(S.system_leg_versions(self.ledger, self.accounts, self.processed, self.cfg))

    @cached_property
    def state_sums(self) -> DataFrame:
        """Totals over the balance state after every processed label, computed once: a row per hour."""
        return materialize(D.hourly_state_sums(self.history, self.tables.exceptional_list, self.processed, self.cfg))

    def state(self, at: int | None = None) -> DataFrame:
        """Balance state after label ``at``; by default after the last processed label.

        Every version lies at a processed label, so the state after the last
        one is simply the newest version of each address. Earlier ones are not built: a
        system account's version at the last label names its latest payment all the same.
        """
        labels, system = self.processed, self.system
        if at is not None:
            labels, system = labels.where(F.col("timestamp") <= at), system.where(F.col("timestamp") <= at)
        legs = S.hourly_leg_versions(self.ledger, self.accounts, labels, self.cfg, only_newest=True)
        return S.state_at(S.balance_history(legs, self.tables.genesis_balances, system, labels, self.cfg), at)

    # Activity -------------------------------------------------------------------
    @cached_property
    def asset_rows(self) -> DataFrame:
        return asset_metrics(self.ledger_upto("close_amount"), self.processed, self.cfg)

    @cached_property
    def native(self) -> DataFrame:
        return native_volume(self.asset_rows, self.processed, self.cfg)

    def trailing(self, seconds: int | None = None) -> DataFrame:
        return trailing_volume(self.native, seconds, self.cfg)

    # Transfers --------------------------------------------------------------------
    def clean_where(self, predicate) -> DataFrame:
        """Clean-ledger rows passing ``predicate``, deduplicating only candidate copies."""
        if self._clean is not None:
            return self.ledger.where(predicate)
        return LG.clean_where(self.raw_ledger, predicate, cfg=self.cfg)

    def monitored_transfers(self, until: int | None = None, min_coins: int | None = None) -> DataFrame:
        """Native transfers the watch-list monitors need: close-outs, and transfers above ``min_coins``."""
        from chaintally.config import LARGE_OUTFLOW_COINS
        min_coins = LARGE_OUTFLOW_COINS if min_coins is None else min_coins
        keep = L.native_transfer_filter(0, until, self.cfg) & (
            F.col("close_address_index").isNotNull()
            | (F.col("amount") > F.lit(min_coins * self.cfg.unit).cast("decimal(38,0)"))
        )
        rows = materialize(self.clean_where(keep))
        return L.native_transfers(rows, L.accounts_of(rows, self.accounts), 0, until, self.cfg)

    def native_legs(self, until: int | None = None) -> DataFrame:
        return L.native_legs(self.ledger, self.accounts, until, self.cfg)

    def transfers(self, since_index: int = 0, until: int | None = None) -> DataFrame:
        return L.native_transfers(self.ledger, self.accounts, since_index, until, self.cfg)
