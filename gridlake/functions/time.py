"""Epoch-number to wall-clock conversions that never depend on the session zone.

Monitoring sources store instants as epoch numbers, some in milliseconds and
some in seconds. The unit is always given by the caller, never guessed: a
millisecond value read as seconds lands tens of thousands of years away
without any error.

All conversions go through ``TIMESTAMP_NTZ`` arithmetic on the epoch, so the
result is the UTC wall clock (or that of an explicit zone) whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def epoch_ntz() -> Column:
    """Wall clock of the Unix epoch, as a zone-less timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# Epoch seconds of 0001-01-01 00:00:00 UTC and 9999-12-31 23:59:59 UTC: the
# range a Spark timestamp can hold. Values outside become null.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799

# Epoch milliseconds of 2000-01-01 and 2100-01-01 UTC: the window a plausible
# monitoring event time falls in. Values in seconds, and zeros, fall outside.
PLAUSIBLE_MIN_MS = 946684800000
PLAUSIBLE_END_MS = 4102444800000

_UNITS = {"s": 1, "ms": 1000, "us": 1000000}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c: str | Column, unit: str) -> Column:
    """Whole epoch seconds of an epoch number, truncated toward zero.

    Text that is not a number gives null instead of failing, whatever the
    session's ANSI setting.
    """
    if unit not in _UNITS:
        raise ValueError(f"unit must be one of {sorted(_UNITS)}, got {unit!r}")
    n = _col(c).try_cast("bigint")
    per_second = _UNITS[unit]
    if per_second == 1:
        return n
    # `div` is integral division truncating toward zero: -1 ms is second 0.
    return F.call_function("div", n, F.lit(per_second))


def epoch_to_time(c: str | Column, unit: str, tz: str | Column = "UTC") -> Column:
    """Wall-clock time (``timestamp_ntz``, one-second resolution) of an epoch number.

    The wall clock is that of ``tz``: a zone name or a column of zone names.
    Seconds outside years 1 to 9999 give null; the row is kept by callers.
    """
    secs = epoch_seconds(c, unit)
    utc = F.when(
        secs.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND),
        F.timestamp_add("SECOND", secs, epoch_ntz()),
    )
    return local_time(utc, tz)


def local_time(utc_wall_clock: Column, tz: str | Column) -> Column:
    """Convert a UTC wall-clock ``timestamp_ntz`` to the wall clock of ``tz``."""
    if isinstance(tz, str):
        if tz.upper() == "UTC":
            return utc_wall_clock
        tz = F.lit(tz)
    return F.convert_timezone(F.lit("UTC"), tz, utc_wall_clock)


def epoch_millis_to_ntz(c: str | Column) -> Column:
    """Exact UTC wall clock (millisecond resolution) of an epoch-millisecond number."""
    n = _col(c).try_cast("bigint")
    ok = n.between(MIN_EPOCH_SECOND * 1000, MAX_EPOCH_SECOND * 1000 + 999)
    return F.when(ok, F.timestamp_add("MILLISECOND", n, epoch_ntz()))


def year_month_columns(c: str | Column, unit: str, tz: str | Column = "UTC") -> dict[str, Column]:
    """``year`` and ``month`` integer columns of an epoch number."""
    t = epoch_to_time(c, unit, tz)
    return {"year": F.year(t).cast("int"), "month": F.month(t).cast("int")}


def with_year_month(df: DataFrame, c: str, unit: str, tz: str | Column = "UTC") -> DataFrame:
    """Append integer ``year`` and ``month`` partition columns from epoch column ``c``.

    Existing columns named year or month (in any case) are replaced in place.
    A null or out-of-range epoch keeps its row with null year and month.
    """
    return df.withColumns(year_month_columns(c, unit, tz))


def plausible_millis(c: str | Column) -> Column:
    """True when an epoch-millisecond value lies in [2000-01-01, 2100-01-01) UTC."""
    n = _col(c)
    return (n >= PLAUSIBLE_MIN_MS) & (n < PLAUSIBLE_END_MS)


def ntz_epoch_micros(c: str | Column) -> Column:
    """Epoch microseconds of a UTC wall-clock ``timestamp_ntz``, computed from its fields.

    Field extraction and date arithmetic on ``timestamp_ntz`` never consult
    a time zone, unlike some timestamp differences, which shift values that
    fall in a daylight-saving gap of the session zone.
    """
    t = _col(c)
    days = F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    micros_of_second = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")
    return (days * 86_400_000_000 + F.hour(t).cast("bigint") * 3_600_000_000
            + F.minute(t).cast("bigint") * 60_000_000 + micros_of_second)
