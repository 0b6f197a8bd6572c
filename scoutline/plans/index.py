"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scoutline.plans.master import queries as master
from scoutline.plans.matches import queries as matches
from scoutline.plans.matches import steps
from scoutline.plans.models import queries as models
from scoutline.plans.rounds import queries as rounds
from scoutline.plans.scouting import queries as scouting
from scoutline.plans.stats import queries as stats

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (matches, steps, master, stats, scouting, rounds, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
