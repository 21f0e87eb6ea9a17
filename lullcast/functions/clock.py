"""Time arithmetic in epoch microseconds, so results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    when,
)

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR
WEEK = 7 * DAY

# The electricity market's delivery days are calendar days in this time zone.
MARKET_TIME_ZONE = "Europe/Brussels"

LEAD_INTERVAL_SQL = (
    "interval 1 microsecond * (unix_micros(valid_time) - unix_micros(ingest_ts))"
)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def period_index(instant: Column | str, period_micros: int) -> Column:
    """Return the epoch-based index of the fixed-length period containing the timestamp."""
    return floor_div(unix_micros(instant), period_micros)


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def add_micros(instant: Column | str, micros: Column | int) -> Column:
    """Add `micros` microseconds of elapsed time to a timestamp."""
    return timestamp_micros(unix_micros(instant) + micros)


def hour_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(period_index(instant, HOUR) * HOUR)


def time_of_day(instant: Column | str) -> Column:
    """Return the microseconds elapsed since midnight UTC."""
    return pmod(unix_micros(instant), lit(DAY))


def utc_date(instant: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(period_index(instant, DAY).cast("int"))


def market_date(instant: Column | str) -> Column:
    """Return the timestamp's date in the market time zone."""
    return utc_date(from_utc_timestamp(instant, MARKET_TIME_ZONE))


def market_instant(day: Column | str, hour: int = 0) -> Column:
    """Convert `day` and `hour` in the market time zone to a UTC timestamp."""
    wall_clock = timestamp_micros(unix_date(day) * DAY + hour * HOUR)
    return to_utc_timestamp(wall_clock, MARKET_TIME_ZONE)


def lead_micros() -> Column:
    """Return the lead time from `ingest_ts` to `valid_time` in microseconds."""
    return elapsed("ingest_ts", "valid_time")


def lead_seconds() -> Column:
    """Return the lead time floored to whole seconds."""
    return floor_div(lead_micros(), SECOND)


def lead_day() -> Column:
    """Return the lead time floored to whole 24-hour days."""
    return floor_div(lead_micros(), DAY).cast("int")


def lead_interval() -> Column:
    """Return the exact lead time as a day-time interval."""
    return expr(LEAD_INTERVAL_SQL)


def slug(instant: Column | str) -> Column:
    """Format a timestamp as a filename-safe string, such as 2026-10-20T06-00-00Z."""
    epoch = expr("timestamp_ntz '1970-01-01 00:00:00'")
    wall_clock = timestamp_add("SECOND", period_index(instant, SECOND), epoch)
    return date_format(wall_clock, "yyyy-MM-dd'T'HH-mm-ss'Z'")


def parse_slug(text: Column) -> Column:
    """Parse a timestamp formatted by `slug`; return null if invalid."""
    iso = regexp_replace(text, r"T(\d\d)-(\d\d)-(\d\d)Z\z", "T$1:$2:$3+00:00")
    return parse_offset_time(iso)


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format; return null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_utc_minute(text: Column) -> Column:
    """Parse a UTC timestamp in strict yyyy-MM-ddTHH:mm format; return null if invalid."""
    instant = concat(text, lit(":00Z")).try_cast("timestamp")
    return when(text.rlike(rf"\A{_DATE_PATTERN}T\d\d:\d\d\z"), instant)


def parse_offset_time(text: Column) -> Column:
    """Parse a timestamp in strict yyyy-MM-ddTHH:mm:ss[+-]HH:mm format; return null if invalid."""
    pattern = rf"\A{_DATE_PATTERN}T\d\d:\d\d:\d\d[+-]\d\d:\d\d\z"
    return when(text.rlike(pattern), text.try_cast("timestamp"))


def instant_literal(value: datetime, param_name: str) -> Column:
    """Create a timestamp literal. Raises ValueError for a naive datetime, which is ambiguous."""
    if value.utcoffset() is None:
        raise ValueError(
            f"{param_name} has no time zone; pass a timezone-aware datetime"
        )
    return lit(value)
