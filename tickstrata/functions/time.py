"""UTC time arithmetic on integer microseconds, so results are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_format,
    date_from_unix_date,
    expr,
    format_string,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The ISO-8601 format that feeds nearly always use, which Spark can cast directly.
_FULL_ISO_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$"
# General ISO-8601. Captures year, month, day, hour, minute, second and zone, with defaults in _ISO_DEFAULTS.
_LENIENT_ISO_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d(?:[.,]\d+)?))?)?(Z|[+-]\d\d(?::?\d\d)?)?)?$"
)
_ISO_DEFAULTS = ("", "", "", "00", "00", "00", "Z")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def to_ordinal(df: DataFrame, column: str) -> Column:
    """Convert a timestamp column to epoch microseconds. Other columns are returned unchanged."""
    return (
        unix_micros(column)
        if isinstance(df.schema[column].dataType, TimestampType)
        else col(column)
    )


def get_ordinal_range(df: DataFrame, column: str) -> tuple[int, int] | None:
    """Return a column's min and max ``to_ordinal`` values, or None if it has no values. Triggers a Spark job."""
    min_value, max_value = df.select(
        F.min(to_ordinal(df, column)), F.max(to_ordinal(df, column))
    ).first()
    return None if min_value is None else (min_value, max_value)


def _period_start(timestamp: Column | str, duration: timedelta) -> Column:
    epoch_micros = unix_micros(timestamp)
    return epoch_micros - pmod(epoch_micros, to_micros(duration))


def floor_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC period of the given duration."""
    return timestamp_micros(_period_start(timestamp, duration))


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of complete periods of the given duration between the Unix epoch and a timestamp."""
    return call_function(
        "div", _period_start(timestamp, duration), lit(to_micros(duration))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def parse_iso_timestamp(column: str) -> Column:
    """Parse an ISO-8601 string as a timestamp, assuming UTC if it has no offset. Any other input gives null.

    A plain cast would also accept a year or time of day alone, and would default to the session time zone.
    """
    text = col(column)
    parts = [
        regexp_replace(regexp_extract(text, _LENIENT_ISO_PATTERN, group), "^$", default)
        for group, default in enumerate(_ISO_DEFAULTS, start=1)
    ]
    normalized = translate(format_string("%s-%s-%sT%s:%s:%s%s", *parts), ",", ".")
    return (
        when(text.rlike(_FULL_ISO_PATTERN), text)
        .when(text.rlike(_LENIENT_ISO_PATTERN), normalized)
        .try_cast("timestamp_ltz")
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as a UTC ISO-8601 string with six fractional digits."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("timestamp_ntz'1970-01-01'")
    )
    return date_format(utc_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
