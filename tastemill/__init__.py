"""Collaborative filtering on Spark: ranked recommendations from rating and listening logs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors need NumPy and PyArrow but not this package.
# Any module they reference is serialized in full, so they should only reference pure NumPy modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
