"""Clock handling: explicit ``as_of`` instants, trailing windows and the refresh schedule.

Every job takes the instant it runs "as of" instead of reading the wall clock, so a
refresh can be replayed exactly. Instants are timezone-aware UTC datetimes.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc
# Default clock of the stored views: the end of the landed history.
DEFAULT_AS_OF = datetime(2024, 3, 11, 0, 0, 0, tzinfo=UTC)
# Local zone of the landing folders and of the refresh schedule.
LOCAL_ZONE = "America/Chicago"

# Length of each dashboard timescale. A week is 7 days.
TIMESCALES = {
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(days=7),
}
# The dashboard's own spelling of the timescales, matched exactly.
DASHBOARD_TIMESCALES = {"Hour": "hour", "Day": "day", "Week": "week"}

# Local clock times of the scheduled refresh, every six hours.
REFRESH_TIMES = (time(0, 10, 1), time(6, 10, 1), time(12, 10, 1), time(18, 10, 1))


def to_instant(value: datetime | str | None) -> datetime:
    """Normalise an ``as_of`` argument to an aware UTC datetime (naive means UTC)."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def run_instant(value: datetime | str | None) -> datetime:
    """The instant a scheduled job runs as of: the given one, or the current time."""
    return to_instant(value) if value is not None else datetime.now(UTC)


def scale_length(scale: str) -> timedelta:
    """Length of a timescale given as ``hour``/``day``/``week`` or ``Hour``/``Day``/``Week``."""
    key = DASHBOARD_TIMESCALES.get(scale, scale)
    if key not in TIMESCALES:
        raise ValueError(f"unknown timescale {scale!r}; expected one of Hour, Day, Week")
    return TIMESCALES[key]


def window_start(as_of: datetime | str | None, scale: str) -> datetime:
    """First instant of the trailing window: as_of minus the timescale, inclusive."""
    return to_instant(as_of) - scale_length(scale)


def admission_floor(as_of: datetime | str | None, days: int = 7) -> datetime:
    """Midnight UTC of (UTC date of as_of) minus ``days``.

    ``to_date(timestamp) >= date_sub(to_date(as_of), days)`` is the same test as
    ``timestamp >= admission_floor(as_of, days)``; the second form is a plain range
    predicate that reaches the Parquet scan and prunes date partitions.
    """
    day = to_instant(as_of).date() - timedelta(days=days)
    return datetime.combine(day, time(0), tzinfo=UTC)


def since(column: str | Column, start: datetime) -> Column:
    """``column >= start`` with a timestamp literal (NULL never passes)."""
    col = F.col(column) if isinstance(column, str) else column
    return col >= F.lit(start)


def utc_date(column: str | Column) -> Column:
    """UTC calendar date of an instant (the session zone is UTC)."""
    col = F.col(column) if isinstance(column, str) else column
    return F.to_date(col)


def refresh_schedule(start: datetime, end: datetime, zone: str = LOCAL_ZONE) -> list[datetime]:
    """Scheduled refresh instants (UTC) from ``start`` to ``end`` inclusive.

    The schedule is four local clock times a day, so daylight-saving changes move
    the UTC instants.
    """
    tz = ZoneInfo(zone)
    start, end = to_instant(start), to_instant(end)
    day: date = start.astimezone(tz).date() - timedelta(days=1)
    out = []
    while True:
        for clock in REFRESH_TIMES:
            instant = datetime.combine(day, clock, tzinfo=tz).astimezone(UTC)
            if start <= instant <= end:
                out.append(instant)
        if datetime.combine(day, time(0), tzinfo=tz).astimezone(UTC) > end:
            return out
        day += timedelta(days=1)


def next_refresh(instant: str | Column, zone: str = LOCAL_ZONE) -> Column:
    """The first scheduled refresh at or after an instant."""
    col = F.col(instant) if isinstance(instant, str) else instant
    return F.coalesce(*[F.when(t >= col, t) for t in _refreshes_near(col, (0, 1), zone)])


def last_refresh(instant: str | Column, zone: str = LOCAL_ZONE) -> Column:
    """The latest scheduled refresh at or before an instant."""
    col = F.col(instant) if isinstance(instant, str) else instant
    return F.coalesce(*[F.when(t <= col, t) for t in reversed(_refreshes_near(col, (-1, 0), zone))])


def _refreshes_near(col: Column, days: tuple[int, ...], zone: str) -> list[Column]:
    """The scheduled refreshes on the local date of an instant plus each of ``days``, in order."""
    today = F.to_date(F.from_utc_timestamp(col, zone))
    clocks = [F.make_dt_interval(F.lit(0), F.lit(t.hour), F.lit(t.minute), F.lit(t.second)) for t in REFRESH_TIMES]
    local = [F.date_add(today, n).cast("timestamp") + clock for n in days for clock in clocks]
    return [F.to_utc_timestamp(t, zone) for t in local]


def local_instant(year: int, month: int, day: int, clock: time, zone: str = LOCAL_ZONE) -> datetime:
    """A local wall-clock time as a UTC instant."""
    return datetime.combine(date(year, month, day), clock, tzinfo=ZoneInfo(zone)).astimezone(UTC)
