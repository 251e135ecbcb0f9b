"""UTC date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def utc_now() -> Column:
    """Return the current query's start time in UTC."""
    return to_utc_ntz(F.current_timestamp())


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with no time zone and up to six fractional digits; return null for other input."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour. Avoids `date_trunc`, which shifts hours in the session time zone's DST gap."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's calendar week."""
    return F.trunc(timestamp.cast("date"), "week")
