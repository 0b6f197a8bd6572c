"""Aggregate expressions aliased to their input column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def aggregate_columns(agg_func: str, *col_names: str) -> list[Column]:
    """Apply a SQL aggregate function to each of the given columns."""
    return [F.expr(f"{agg_func}({name}) AS {name}") for name in col_names]


def sum_columns(*col_names: str) -> list[Column]:
    return aggregate_columns("sum", *col_names)


def try_sum_columns(*col_names: str) -> list[Column]:
    """Sum raw log amounts, returning null on 64-bit overflow or any null input so overflow propagates to rollups."""
    return [
        F.expr(f"IF(count({name}) = count(*), try_sum({name}), NULL) AS {name}")
        for name in col_names
    ]
