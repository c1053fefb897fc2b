"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Times are epoch seconds and every conversion here is plain
arithmetic in UTC, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chaintally.config import DAY, HOUR, UNIT


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_label(ts) -> Column:
    """Label of the hour holding ``ts``: the end of ``[label - 3600, label)``."""
    ts = col(ts)
    return (F.floor(ts / HOUR) + 1).cast("long") * HOUR


def ceil_hour(ts) -> Column:
    """Smallest hour boundary at or after ``ts``."""
    ts = col(ts)
    return (-F.floor(-ts / HOUR)).cast("long") * HOUR


def day_start(ts) -> Column:
    """Epoch seconds of the UTC midnight at or before ``ts``."""
    ts = col(ts)
    return ts - F.pmod(ts, F.lit(DAY))


def utc_date(ts) -> Column:
    """UTC calendar date of an epoch-seconds column."""
    return F.date_from_unix_date(F.floor(col(ts) / DAY).cast("int"))


def date_epoch(d) -> Column:
    """Epoch seconds of the UTC midnight starting a date."""
    return F.unix_date(col(d)).cast("long") * DAY


def ts_text(ts) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` in UTC."""
    ts = col(ts)
    secs = F.pmod(ts, F.lit(DAY))
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        F.floor(secs / HOUR).cast("int"),
        F.floor(F.pmod(secs, F.lit(HOUR)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)).cast("int"),
    )


def day_text(ts) -> Column:
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def day_us(ts) -> Column:
    """Month/day/year without leading zeros, as in the daily price file."""
    return F.date_format(utc_date(ts), "M/d/yyyy")


def to_coins(c, scale: int = 6, precision: int = 30) -> Column:
    """Base units to coins, exactly (NULL stays NULL)."""
    return (col(c).cast(f"decimal({precision},0)") / F.lit(UNIT)).cast(f"decimal({precision},{scale})")


def round_base_to_coins(c, places: int, precision: int = 24) -> Column:
    """``round(c / 10^6, places)`` half-up, computed without losing scale.

    Rounding the base-unit value to a multiple of ``10^(6-places)`` first keeps
    the division exact, whatever scale Spark would give the quotient.
    """
    rounded = F.round(col(c), places - 6)
    return (rounded / F.lit(UNIT)).cast(f"decimal({precision},{places})")


def half_up(c, places: int, precision: int = 38) -> Column:
    return F.round(col(c), places).cast(f"decimal({precision},{places})")


def ratio(num, den, places: int) -> Column:
    """``round(num / den, places)`` half-up as a double; NULL when ``den`` is 0."""
    q = F.try_divide(col(num).cast("decimal(30,6)"), col(den).cast("decimal(30,6)"))
    return F.round(q, places).cast("double")
