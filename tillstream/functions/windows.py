"""Tumbling windows and time buckets as plain column arithmetic.

Windows are aligned to 1970-01-01 00:00 and computed with integer arithmetic
on microseconds, so they keep rows whose time is null (bounds become null),
work before 1970, accept both ``timestamp`` and ``timestamp_ntz`` columns and
return the type they were given.  Spark's ``window()`` aligns the same way but
filters out rows with a null time, which a row-preserving assignment cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000



def is_ntz(df: DataFrame, column: str) -> bool:
    """True if ``column`` of ``df`` is ``timestamp_ntz`` (wall-clock time)."""
    return isinstance(df.schema[column].dataType, T.TimestampNTZType)


def epoch_micros(ts: Column, ntz: bool) -> Column:
    """Microseconds since 1970-01-01 00:00 (UTC for ``timestamp``, wall clock for NTZ).

    A wall-clock time is decomposed into its date and time-of-day parts,
    which Spark reads without any time zone; functions such as
    ``timestamp_diff`` would first convert it through the session zone.
    """
    if not ntz:
        return F.unix_micros(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    whole = days * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60
    fraction = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return whole * 1_000_000 + fraction


def window_start(ts: Column, minutes: int, ntz: bool) -> Column:
    """Latest instant at or before ``ts`` that is a whole number of windows after 1970."""
    length = int(minutes) * MICROS_PER_MINUTE
    if length <= 0:
        raise ValueError("window length must be a positive number of minutes")
    offset = F.pmod(epoch_micros(ts, ntz), F.lit(length))
    return F.timestamp_add("MICROSECOND", -offset, ts)


def window_end(start: Column, minutes: int) -> Column:
    """Exclusive end of the window that begins at ``start``."""
    return F.timestamp_add("MINUTE", F.lit(int(minutes)), start)


def with_window(
    df: DataFrame,
    ts_col: str = "event_ts",
    minutes: int = 5,
    start_col: str = "window_start",
    end_col: str | None = "window_end",
) -> DataFrame:
    """Add the bounds of the tumbling window holding ``ts_col`` to every row."""
    ntz = is_ntz(df, ts_col)
    out = df.withColumn(start_col, window_start(F.col(ts_col), minutes, ntz))
    if end_col:
        out = out.withColumn(end_col, window_end(F.col(start_col), minutes))
    return out


def utc_hour(ts: Column) -> Column:
    """The UTC hour an instant falls in, as a ``timestamp``; independent of the session zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_date(ts: Column) -> Column:
    """The UTC date an instant falls on; independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def seconds_between_utc(later: Column, earlier_wall_clock_utc: Column) -> Column:
    """``later`` (an instant) minus a wall-clock NTZ time read as UTC, in seconds."""
    diff = F.unix_micros(later) - epoch_micros(earlier_wall_clock_utc, ntz=True)
    return diff.cast("double") / F.lit(1_000_000.0)
