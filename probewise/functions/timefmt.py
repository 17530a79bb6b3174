"""Time expressions: tumbling window bounds on epoch milliseconds and zone
conversion of local wall-clock times.

Windows are computed with integer arithmetic on the epoch-millisecond column,
so they are exact, independent of the session time zone and cheap to evaluate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone of the source database's wall clock (UTC+8, no daylight saving).
SOURCE_TIME_ZONE = "Asia/Shanghai"


def window_start(ms: Column, size_ms: int = 1000, offset_ms: int = 0) -> Column:
    """Start of the tumbling window holding ``ms``: the largest
    ``k * size + offset`` not after it. The offset shifts windows; it is not a slide.
    A start below the smallest 64-bit number is NULL."""
    into = F.pmod(F.pmod(ms, F.lit(size_ms)) - F.lit(offset_ms % size_ms), F.lit(size_ms))
    return F.try_subtract(ms, into)


def window_end(start: Column, size_ms: int = 1000) -> Column:
    """End of the window that begins at ``start``; NULL above the largest 64-bit number."""
    return F.try_add(start, F.lit(size_ms))


def window_bounds(ms: Column, size_ms: int = 1000, offset_ms: int = 0) -> tuple[Column, Column]:
    """``(start_time, end_time)`` of the half-open window holding ``ms``."""
    start = window_start(ms, size_ms, offset_ms)
    return start.alias("start_time"), window_end(start, size_ms).alias("end_time")


def local_to_epoch_ms(local: Column, zone: str = SOURCE_TIME_ZONE) -> Column:
    """Epoch milliseconds of a wall-clock ``timestamp_ntz`` read in ``zone``.

    ``make_timestamp`` with an explicit zone builds the instant directly, so
    the result does not depend on the session time zone.
    """
    return F.unix_millis(
        F.make_timestamp(
            F.year(local),
            F.month(local),
            F.dayofmonth(local),
            F.hour(local),
            F.minute(local),
            F.extract(F.lit("SECOND"), local),
            F.lit(zone),
        )
    )


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a Spark timestamp, for watermarks."""
    return F.timestamp_millis(ms)


# 0001-01-01 and 9999-12-31, the days between which timestamps are defined.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def fits_timestamp(ms: Column) -> Column:
    """Whether a timestamp can hold the epoch milliseconds ``ms``."""
    return ms.between(FIRST_MS, LAST_MS)
