"""Column expressions shared by the operators. All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each observation stands for a quarter hour of watching (the poll cadence).
SAMPLE_MINUTES = 15

# An ISO-8601 instant: date, 'T', time with optional fraction, then Z or an offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hours_watched(viewer_sum: str | Column, sample_minutes: int = SAMPLE_MINUTES) -> Column:
    """Hours watched from a viewer-sample sum: sum x (sample_minutes / 60), rounded once, halves up.

    The product is exact decimal arithmetic and ``round`` rounds half up, so at the
    15-minute cadence sums 1, 2, 6, 10 give 0, 1, 2, 3. NULL stays NULL.
    """
    fraction = Decimal(sample_minutes) / Decimal(60)
    return F.round(_col(viewer_sum) * F.lit(fraction), 0).cast("bigint")


def sum_hours(viewers: str | Column, sample_minutes: int = SAMPLE_MINUTES) -> Column:
    """Aggregate: hours watched over a group of viewer counts."""
    return hours_watched(F.sum(_col(viewers)), sample_minutes)


def parse_started_at(started_at: str | Column) -> Column:
    """Broadcast start as an instant; NULL when the text is not an ISO-8601 instant."""
    text = _col(started_at)
    # A cast wants the seconds, which few texts lack: they follow the first 16 characters.
    whole = F.when(F.substring(text, 17, 1) == ":", text).otherwise(F.regexp_replace(text, r"(T\d{2}:\d{2})(?=[Z+-])", "$1:00"))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), whole.try_cast("timestamp"))


def valid_started_at(started_at: str | Column) -> Column:
    """True when ``started_at`` parses as an instant (never NULL)."""
    return parse_started_at(started_at).isNotNull()


def series_label(ts: str | Column) -> Column:
    """Chart label of a snapshot, such as ``Mar 9 01:02`` (English month, 24-hour clock)."""
    return F.date_format(_col(ts), "MMM d HH:mm")


def has_prefix(name: str | Column, term: str | Column) -> Column:
    """Case-insensitive literal prefix test; ``_``, ``%`` and quotes are plain characters."""
    return F.startswith(F.lower(_col(name)), F.lower(_col(term)))


def format_count(n: str | Column) -> Column:
    """Thousands separators, no fraction: 1234567 -> '1,234,567'. NULL stays NULL."""
    return F.format_number(_col(n), 0)


def ratio(part: str | Column, whole: str | Column) -> Column:
    """part / whole as a double; NULL when whole is 0 or NULL."""
    whole = _col(whole)
    return F.when(whole != 0, _col(part).cast("double") / whole.cast("double"))
