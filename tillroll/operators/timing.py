"""Parse date strings into date, local time or instant columns, dropping rows that fail to parse.

Parsing a date costs more than scanning it. If rows are grouped by `Date` anyway, parse it after aggregating.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from tillroll.functions.dates import (
    parse_business_date,
    parse_instant,
    parse_local_time,
)


def with_day(rows: DataFrame) -> DataFrame:
    """Parse `Date` into `day`, dropping rows without a valid date."""
    return _with_non_null_column(rows, "day", parse_business_date(col("Date")))


def with_clock(rows: DataFrame) -> DataFrame:
    """Add the site's local time as `clock`, dropping rows whose `date_text` does not start with a valid timestamp."""
    return _with_non_null_column(rows, "clock", parse_local_time(col("date_text")))


def with_event_time(rows: DataFrame) -> DataFrame:
    """Parse `date_text` into the instant `time`, dropping rows without a valid timestamp and UTC offset."""
    return _with_non_null_column(rows, "time", parse_instant(col("date_text")))


def _with_non_null_column(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    # Spark inlines a regular column's expression into every filter on it. An exploded column is evaluated only once.
    return rows.withColumn(name, explode(array(expr))).filter(col(name).isNotNull())
