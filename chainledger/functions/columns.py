"""Column expressions shared by the operators: week buckets, bytes, exact amounts and rounding.

All are built from `pyspark.sql.functions`, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK = timedelta(days=7)
_WEEK_MICROS = 7 * 86400 * 1_000_000


def _micros(ts: datetime) -> int:
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


def ts_lit(ts: datetime) -> Column:
    """A UTC instant as a timestamp literal."""
    return F.lit(ts).cast("timestamp")


def week_end(ts: Column, anchor: datetime) -> Column:
    """End of the 7-day week holding `ts`: the first instant anchor + 7k days strictly after `ts`.

    Pure integer arithmetic on epoch microseconds, so an event exactly on a boundary opens the
    next week and times before the anchor fall in earlier weeks. A bucket key like this turns
    the range join "start <= ts < end" into an equi join or a plain group key.
    """
    t = F.unix_micros(ts)
    a = F.lit(_micros(anchor))
    w = F.lit(_WEEK_MICROS)
    return F.timestamp_micros(t - F.pmod(t - a, w) + w)


def week_start(end: Column) -> Column:
    return end - F.expr("INTERVAL 7 DAYS")


def on_week_boundary(ts: Column, anchor: datetime) -> Column:
    """True when `ts` is exactly an anchor + 7k days instant."""
    return F.pmod(F.unix_micros(ts) - F.lit(_micros(anchor)), F.lit(_WEEK_MICROS)) == 0


def in_range(ts: Column, start: datetime, end: datetime) -> Column:
    """Half-open time range [start, end); both bounds are literals so they reach the Parquet scan."""
    return (ts >= ts_lit(start)) & (ts < ts_lit(end))


def low_address(word: Column) -> Column:
    """The address in the low 20 bytes of a 32-byte topic word (1-based bytes 13-32)."""
    return F.substring(word, 13, 20)


def word_is_small(word: Column) -> Column:
    """True when a 32-byte word fits in its low 8 bytes."""
    return F.substring(word, 1, 24) == F.lit(bytes(24))


def word_to_number(word: Column) -> Column:
    """A big-endian 32-byte word as decimal(20,0) when it fits in 64 unsigned bits, else NULL."""
    return F.when(word_is_small(word),
                  F.conv(F.hex(F.substring(word, 25, 8)), 16, 10).cast("decimal(20,0)"))


def hex_text(b: Column) -> Column:
    """Binary as '0x' plus upper-case hex; NULL stays NULL."""
    return F.when(b.isNotNull(), F.concat(F.lit("0x"), F.hex(b)))


def units_to_double(units: Column, decimals: int = 18) -> Column:
    """Base units (decimal(38,0)) as whole tokens: the double nearest the exact quotient.

    Goes through the exact decimal(38, decimals) value; amounts too large for that type
    fall back to a double division.
    """
    exact = units_exact(units, decimals)
    return F.coalesce(exact.cast("double"), units.cast("double") / F.lit(float(10 ** decimals)))


def units_rounded(units: Column, places: int, decimals: int = 18) -> Column:
    """Base units rounded half away from zero to `places` decimals of whole tokens, as a double.

    The rounding is done on the exact integer amount, so no binary fraction sneaks in.
    """
    rounded = F.round(units.cast("decimal(38,0)"), places - decimals)
    return (rounded / F.lit(10 ** decimals).cast("decimal(38,0)")).cast("double")


def units_exact(units: Column, decimals: int = 18) -> Column:
    """Base units as exact whole tokens, decimal(38,18), via the digit string (decimal division would drop scale)."""
    mag = F.abs(units.cast("decimal(38,0)")).cast("string")
    # lpad truncates longer strings, so pad only short ones.
    padded = F.when(F.length(mag) <= decimals, F.lpad(mag, decimals + 1, "0")).otherwise(mag)
    n = F.length(padded)
    text = F.concat(F.when(units < 0, F.lit("-")).otherwise(F.lit("")),
                    F.substring(padded, F.lit(1), n - decimals), F.lit("."),
                    F.substring(padded, n - decimals + 1, F.lit(decimals)))
    return text.try_cast(f"decimal(38,{decimals})")
