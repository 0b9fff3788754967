"""Build, evaluate and run an SQL injection and cross-site scripting detector on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
