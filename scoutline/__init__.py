"""Match statistics and scouting for a five-a-side esports circuit, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions used in Python tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
