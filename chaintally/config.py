"""Chain constants and the frozen configuration every operator takes.

The defaults describe the ledger this library was built for. Operators accept
a ``ChainConfig`` so another chain (other system accounts, other tiers, another
price cutover) is a matter of passing different values, not changing code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# One coin is 1,000,000 base units; ledger amounts and balances are base units.
UNIT = 1_000_000
# Total supply of the native coin, in coins.
TOTAL_SUPPLY_COINS = 10**10
# Asset id of the native coin, and of the two named stable coins (USDT, USDC).
NATIVE_ASSET = -1
USDT_ASSET = 312769
USDC_ASSET = 31566704

# Seconds in an hour label and in a day.
HOUR = 3600
DAY = 86400

# Time of the genesis balances (2019-06-11 00:00 UTC).
GENESIS_TIME = 1560211200
# First hour label processed: the end of 2019-06-15 00:00-01:00 UTC.
FIRST_LABEL = 1560560400
# Default "now" of batch runs (2019-12-15 00:00 UTC).
DEFAULT_NOW = 1576368000

# The daily price file is used for hours whose UTC date is before 2019-09-18,
# candles from then on; a candle is usable for 12 hours.
PRICE_CUTOVER = 1568764800
PRICE_TOLERANCE = 43200
# Pair of the candles that price the native coin.
PRICE_PAIR = "algo-usd"
# The price job starts at 2019-09-01 and requests one day per page.
PRICE_START = 1567296000
PRICE_PAGE_SPAN = 86399

# System accounts whose balances come from block headers, not payments:
# the rewards pool and the fee sink.
REWARDS_POOL = "SYSREWARDSPOOL" + "A" * 40 + "NQ4Y"
FEE_SINK = "SYSFEESINK" + "A" * 44 + "KZ7U"
SPECIAL_TXID = "special_address"

# Wealth tiers, in coins: an address counts when its balance is strictly above.
TIER_COINS = (10**3, 10**4, 10**5, 10**6, 10**7, 10**8)
TIER_NAMES = ("1k", "10k", "100k", "1m", "10m", "100m")
# Balances averaged by the balance metrics, in base units, both ends included.
AVERAGE_MIN_BASE = 10**6
AVERAGE_MAX_BASE = 10**14

# Trailing window of the native volume used by velocity and NVT.
TRAILING_SECONDS = 86400

# Thresholds of the flow monitors, in coins.
EXCHANGE_MIN_COINS = 1_000_000
LARGE_OUTFLOW_COINS = 15_000_000

# Age cohorts, in days, and the time after which each cohort pair is defined.
COHORT_VALID_AFTER = {30: 1569715200, 60: 1574899200}
# The streaming clean ledger is partitioned by index >> this many bits.
INDEX_BLOCK_BITS = 40
# The balance state is stored in so many parts by address; a run writes only those it changes.
STATE_BUCKETS = 32
# First midnight of the daily cohort series (2019-06-16).
COHORT_DAILY_FIRST = 1560643200


@dataclass(frozen=True)
class ChainConfig:
    unit: int = UNIT
    total_supply_coins: int = TOTAL_SUPPLY_COINS
    native_asset: int = NATIVE_ASSET
    usdt_asset: int = USDT_ASSET
    usdc_asset: int = USDC_ASSET
    genesis_time: int = GENESIS_TIME
    first_label: int = FIRST_LABEL
    now: int = DEFAULT_NOW
    price_cutover: int = PRICE_CUTOVER
    price_tolerance: int = PRICE_TOLERANCE
    price_pair: str = PRICE_PAIR
    price_start: int = PRICE_START
    price_page_span: int = PRICE_PAGE_SPAN
    rewards_pool: str = REWARDS_POOL
    fee_sink: str = FEE_SINK
    tier_coins: tuple = TIER_COINS
    tier_names: tuple = TIER_NAMES
    average_min_base: int = AVERAGE_MIN_BASE
    average_max_base: int = AVERAGE_MAX_BASE
    trailing_seconds: int = TRAILING_SECONDS
    cohort_valid_after: dict = field(default_factory=lambda: dict(COHORT_VALID_AFTER))
    index_block_bits: int = INDEX_BLOCK_BITS
    state_buckets: int = STATE_BUCKETS

    def with_now(self, now: int | None) -> "ChainConfig":
        if now is None or now == self.now:
            return self
        return ChainConfig(**{**self.__dict__, "now": now})

    @property
    def max_labels(self) -> int:
        """Upper bound on the number of hour labels between the first label and now.

        The hour grid is the only table this library broadcasts without a
        runtime size check; this bound is what makes that safe.
        """
        return max(0, (self.now - self.first_label) // HOUR + 1)


DEFAULT = ChainConfig()
