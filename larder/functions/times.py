"""Arithmetic on timezone-naive UTC timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These expressions stay in ``timestamp_ntz``.
"""

from datetime import date, datetime, timedelta

from larder.functions.expressions import literal

# Year range supported by the warehouse calendar, and the end timestamp for open intervals.
FIRST_YEAR = 2022
LAST_YEAR = 2499
OPEN_END_TS = literal(datetime(2099, 12, 31))

_ORIGIN = literal(datetime.min)


def seconds_between(start_ts: str, end_ts: str) -> str:
    """Return the number of seconds from ``start_ts`` to ``end_ts``, rounded down."""
    return f"CAST(floor(CAST({end_ts} - {start_ts} AS decimal(18,6))) AS bigint)"


def time_bucket(ts: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return f"(CAST({ts} - {_ORIGIN} AS bigint) div {bucket_seconds:d})"


def time_bucket_start(bucket: str, bucket_seconds: int) -> str:
    """Return the start timestamp for a bucket index from ``time_bucket``."""
    return f"({_ORIGIN} + CAST(({bucket}) * {bucket_seconds:d} AS INTERVAL SECOND))"


def truncate_to_second(ts: str) -> str:
    """Truncate a timestamp to whole seconds."""
    return time_bucket_start(time_bucket(ts, 1), 1)


def truncate_to_month(ts: str) -> str:
    """Truncate a timestamp or date to the first day of its month."""
    return f"trunc(CAST({ts} AS date), 'month')"


def is_outside_calendar(ts: str) -> str:
    """Build a predicate that is true if a timestamp is outside the calendar's year range."""
    return f"year({ts}) NOT BETWEEN {FIRST_YEAR} AND {LAST_YEAR}"


def calendar_parts(ts: str) -> list[str]:
    """Extract ``year``, ``month``, ``day``, ``time`` and ``date`` from a whole-second timestamp."""
    return [
        f"CAST(year({ts}) AS smallint) AS year",
        f"CAST(month({ts}) AS smallint) AS month",
        f"CAST(day({ts}) AS smallint) AS day",
        f"right(CAST({ts} AS string), 8) AS time",
        f"CAST({ts} AS date) AS date",
    ]


def previous_month(as_of: date) -> date:
    """Return the first day of the previous month, relative to ``as_of``."""
    return (date(as_of.year, as_of.month, 1) - timedelta(days=1)).replace(day=1)
