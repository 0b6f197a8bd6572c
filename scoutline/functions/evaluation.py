"""Helpers to prevent repeated evaluation of Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a projection so that downstream filters reuse its result.

    The optimiser inlines a projected expression into every filter that references it, but never does so
    through a generator.
    """
    return F.explode_outer(F.array(expression))
