"""Derived fields of a player record."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def player_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Return the untrimmed full name, or null if either part is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def player_is_active(status: Column | str) -> Column:
    """Check whether the status is exactly ``active``. Never returns null."""
    return F.equal_null(status, F.lit("active"))
