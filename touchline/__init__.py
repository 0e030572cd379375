"""Football match-day data jobs for Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the functions that run in Python workers by value, so the package does not
# have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
