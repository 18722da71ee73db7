"""Ticket date parsing and conversion, independent of the session time zone. Invalid input yields null."""

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, lit, unix_seconds, weekday, when

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Spark's casts also accept padded and partial dates, so validate the format before casting.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def parse_business_date(business_date: Column) -> Column:
    """Parse a yyyy-MM-dd business date, returning null if it is invalid."""
    return when(
        business_date.rlike(rf"^{_DATE_PATTERN}\z"), business_date.try_cast("date")
    )


def parse_local_time(date_text: Column) -> Column:
    """Parse a yyyy-MM-ddTHH:mm:ss prefix as the site's local time, returning null if it is invalid."""
    return when(
        date_text.rlike(f"^{_DATE_PATTERN}T{_TIME_PATTERN}"),
        date_text.substr(1, 19).try_cast("timestamp_ntz"),
    )


def parse_instant(date_text: Column) -> Column:
    """Parse a timestamp ending in Z or a UTC offset such as -06:00, returning null if it is invalid."""
    return when(
        date_text.rlike(rf"^{_DATE_PATTERN}T{_TIME_PATTERN}{_OFFSET_PATTERN}\z"),
        date_text.try_cast("timestamp"),
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC, truncated to whole seconds."""
    return _epoch() + unix_seconds(timestamp).cast("interval second")


def epoch_seconds(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to whole seconds since 1970-01-01 00:00:00."""
    return (timestamp_ntz - _epoch()).cast("bigint")


def start_of_week(day: Column) -> Column:
    """Return the Monday that starts the date's week."""
    return date_sub(day, weekday(day))


def weekday_name(day: Column) -> Column:
    """Return the English name of the date's weekday."""
    return lit(list(WEEKDAYS))[weekday(day)]


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
