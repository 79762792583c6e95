"""Timestamp helpers that use ``timestamp_ntz`` in UTC, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    length,
    lit,
    month,
    regexp_extract,
    substring,
    timestamp_add,
    trunc,
    unix_micros,
    when,
    year,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from bronzemill.errors import ConfigurationError
from bronzemill.functions.columns import column, get_column_type

YEAR_MONTH = ("year", "month")

# Accepted ISO 8601 formats: a date, or a date and time with optional fractional seconds and UTC offset.
_DAY = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME = rf"T{_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,6}})?"
_LOCAL_DATETIME_PATTERN = rf"\A{_DAY}(?:\z|{_TIME}(?=(?:Z|[+-]{_HOUR_MINUTE})?\z))"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string to a UTC timestamp, returning null for other formats and invalid dates.

    A date without a time means midnight, and a time without an offset is UTC. A plain cast would also
    accept surrounding whitespace, short forms such as ``2024-1`` and bare numbers.
    """
    local_time = regexp_extract(text, _LOCAL_DATETIME_PATTERN, 0).try_cast(
        "timestamp_ntz"
    )
    offset_sign = when(length(text) > len("YYYY-MM-DD"), substring(text, -6, 1))
    offset_minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    minutes_to_utc = (
        when(offset_sign == "+", -offset_minutes)
        .when(offset_sign == "-", offset_minutes)
        .otherwise(0)
    )
    return timestamp_add("MINUTE", minutes_to_utc, local_time)


def utc_time(df: DataFrame, name: str) -> Column:
    """Convert a timestamp, date or ISO 8601 string column to ``timestamp_ntz`` in UTC."""
    data_type = get_column_type(df, name)
    value = column(name)
    if isinstance(data_type, StringType):
        return parse_iso_timestamp(value)
    if isinstance(data_type, TimestampType):
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        return timestamp_add("MICROSECOND", unix_micros(value), epoch)
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return value.cast("timestamp_ntz")
    raise ConfigurationError(
        f"{name} is {data_type.simpleString()}, which holds no time"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed between two ``utc_time`` values, rounded down.

    ``timestamp_diff`` would interpret both in the session time zone and be wrong in a daylight saving gap.
    """
    return floor((end - start).cast("decimal(20,6)")).cast("bigint")


def with_year_month(df: DataFrame, name: str) -> DataFrame:
    """Add ``year`` and ``month`` columns derived from a time column, replacing any existing ones.

    Both are null where the time is null or cannot be parsed.
    """
    timestamp = utc_time(df, name)
    return df.withColumns({"year": year(timestamp), "month": month(timestamp)})


def quarter_start(df: DataFrame, name: str) -> Column:
    """Truncate a time column to the first day of its calendar quarter."""
    return trunc(utc_time(df, name).cast("date"), "quarter")


def month_number() -> Column:
    """Combine the ``year`` and ``month`` columns into a chronological month index."""
    return col("year") * 12 + col("month")


def months_spanned(start: date, end: date) -> int:
    """Count the calendar months from ``start`` to ``end``, inclusive."""
    return (end.year - start.year) * 12 + end.month - start.month + 1


def as_utc(value: date | datetime) -> datetime:
    """Convert to a naive UTC datetime. Dates map to midnight, and naive datetimes are assumed to be UTC."""
    if not isinstance(value, datetime):
        return datetime(value.year, value.month, value.day)
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def time_literal(value: date | datetime) -> Column:
    """Build a ``utc_time`` literal. A plain literal would be converted using the system time zone."""
    return lit(as_utc(value).isoformat()).cast("timestamp_ntz")


def from_utc_time(timestamp: Column, data_type: DataType) -> Column:
    """Cast a ``utc_time`` value to ``date``, ``timestamp`` or ``timestamp_ntz``."""
    if isinstance(data_type, TimestampType):
        timestamp = concat(timestamp.cast("string"), lit("Z"))
    return timestamp.cast(data_type)


def in_period(
    df: DataFrame, name: str, start: date | datetime, end: date | datetime
) -> Column:
    """Build the predicate ``start <= name < end`` in a form that Spark can push down to the source."""
    return _between(df, name, time_literal(start), time_literal(end))


def in_months(df: DataFrame, name: str, first_day: date, n_months: int) -> Column:
    """Build an ``in_period`` predicate for whole months. Spark computes the end, which may fall after year 9999."""
    start = time_literal(first_day)
    return _between(df, name, start, timestamp_add("MONTH", lit(n_months), start))


def _between(df: DataFrame, name: str, start: Column, end: Column) -> Column:
    """Build a half-open range predicate, casting the bounds so that a timestamp column is compared as stored."""
    data_type = get_column_type(df, name)
    if isinstance(data_type, TimestampType):
        timestamp = column(name)
        start = from_utc_time(start, data_type)
        end = from_utc_time(end, data_type)
    else:
        timestamp = utc_time(df, name)
    return (timestamp >= start) & (timestamp < end)
