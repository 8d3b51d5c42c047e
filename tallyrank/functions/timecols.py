"""Time arithmetic on zone-less timestamps.

All event times are TIMESTAMP_NTZ. Helpers here never consult the session
time zone, so results do not depend on where the job runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ts_lit(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def shift_hours(ts: str | Column, hours: str | Column | int) -> Column:
    """``ts`` moved by a whole number of hours (negative moves back)."""
    h = F.lit(hours) if isinstance(hours, int) else _c(hours)
    return F.timestamp_add("HOUR", h, _c(ts))


def to_utc(local_ts: str | Column, offset_hours: str | Column) -> Column:
    """Local provider time to UTC: the offset is how far local is ahead of UTC."""
    return shift_hours(local_ts, -_c(offset_hours))


def hour_start(ts: str | Column) -> Column:
    """Start of the hour holding ``ts``; a time exactly on the hour starts it."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def hour_end(ts: str | Column) -> Column:
    """End of the hour holding ``ts``."""
    return shift_hours(hour_start(ts), 1)


def in_window(col: str | Column, start, end, closed: str = "right") -> Column:
    """Membership of a time window.

    ``closed="right"`` is (start, end], used for facts stamped with the end of
    their hour; ``closed="left"`` is [start, end), used for raw event times.
    """
    c = _c(col)
    s, e = ts_lit(start), ts_lit(end)
    if closed == "right":
        return (c > s) & (c <= e)
    if closed == "left":
        return (c >= s) & (c < e)
    raise ValueError(f"closed must be 'left' or 'right', not {closed!r}")


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole hours from ``earlier`` to ``later``."""
    return F.timestamp_diff("HOUR", _c(earlier), _c(later))
