"""Time conversions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_millis_to_timestamp(ms) -> Column:
    """Epoch milliseconds -> wall-clock TIMESTAMP_NTZ, milliseconds kept.

    Adding to a zone-less epoch keeps the result independent of
    ``spark.sql.session.timeZone``; ``timestamp_millis`` would shift hours and
    ``from_unixtime`` would drop the milliseconds.
    """
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds as a double, microseconds kept."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def calendar_parts(ts) -> list[Column]:
    """hour, day, week, month, year, weekday of a wall-clock timestamp.

    week is the ISO-8601 week (1-53) while year stays the calendar year, and
    weekday counts from Sunday = 0 to Saturday = 6.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return [
        F.hour(ts).cast("int").alias("hour"),
        F.dayofmonth(ts).cast("int").alias("day"),
        F.weekofyear(ts).cast("int").alias("week"),
        F.month(ts).cast("int").alias("month"),
        F.year(ts).cast("int").alias("year"),
        (F.dayofweek(ts) - 1).cast("int").alias("weekday"),
    ]
