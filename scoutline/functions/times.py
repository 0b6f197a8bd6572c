"""UTC timestamp parsing and arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def parse_utc_seconds(text: Column) -> Column:
    """A time like ``2024-01-31T23:59:59Z``; null for any other form or an impossible date."""
    return F.when(text.rlike(_DATETIME_PATTERN + r"Z\z"), text.try_cast("timestamp"))


def parse_utc_millis(text: Column) -> Column:
    """A time like ``2024-01-31T23:59:59.123Z``; null for any other form or an impossible date."""
    return F.when(
        text.rlike(_DATETIME_PATTERN + r"\.\d{3}Z\z"), text.try_cast("timestamp")
    )


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded towards negative infinity."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function("div", micros - F.pmod(micros, F.lit(1000)), F.lit(1000))
