"""Date parsing, calendar bucketing and age calculations, all independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    date_from_unix_date,
    datediff,
    dayofyear,
    floor,
    lit,
    lpad,
    substring,
    substring_index,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from hirefunnel.functions.text import as_column

MICROS_PER_DAY = 86_400_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def to_utc(value: datetime | date) -> datetime:
    """Convert to a UTC datetime. Naive datetimes are treated as UTC, and dates as midnight UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def timestamp_literal(value: datetime | date) -> Column:
    """Build a timestamp literal from a datetime or date."""
    return timestamp_micros(lit((to_utc(value) - _EPOCH) // timedelta(microseconds=1)))


def iso_timestamp(timestamp: datetime) -> str:
    """Format a run timestamp for reports as ISO 8601 with second precision and a UTC offset."""
    return to_utc(timestamp).isoformat(timespec="seconds")


def date_text(cell: Column | str) -> Column:
    """Strip the time component from a cleaned date cell. Non-ISO values are kept as text rather than nulled."""
    cell = as_column(cell)
    return (
        when(cell.rlike(rf"\A{_ISO_DATE_PATTERN}"), substring(cell, 1, 10))
        .when(cell.contains("00:00:00"), substring_index(cell, " ", 1))
        .otherwise(cell)
    )


def iso_date(text: Column | str) -> Column:
    """Parse a yyyy-mm-dd string as a date. Invalid dates and all other formats return null."""
    text = as_column(text)
    return when(text.rlike(rf"\A(?!0000){_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def month_label(date_col: Column | str) -> Column:
    """Format a date as yyyy-mm."""
    return substring_index(as_column(date_col).cast("string"), "-", 2)


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_col, "week")


def week_label(date_col: Column | str) -> Column:
    """Format the date's Monday-to-Sunday week as yyyy-mm-dd/yyyy-mm-dd."""
    monday = week_start(date_col)
    return concat(monday.cast("string"), lit("/"), date_add(monday, 6).cast("string"))


def week_number(date_col: Column | str) -> Column:
    """Return the week of the year ('00' to '53'), counted as Mondays year to date. This is not the ISO week."""
    monday_count = floor((dayofyear(date_col) + 6 - weekday(date_col)) / 7)
    return lpad(monday_count.cast("string"), 2, "0")


def age_days(date_col: Column | str, as_of: datetime | date) -> Column:
    """Return the number of calendar days from the date to ``as_of``; negative for future dates."""
    return datediff(lit(to_utc(as_of).date()), date_col)


def at_least_days_old(
    date_col: Column | str, days: int, as_of: datetime | date
) -> Column:
    """Check that the date is at least ``days`` old, comparing to a literal to allow Parquet predicate pushdown."""
    return as_column(date_col) <= lit(to_utc(as_of).date() - timedelta(days=days))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the time between two timestamps in fractional days of 86,400 seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_DAY
