"""Readers and writers for input tables, file formats, web services and persisted results."""

import sys

from pyspark import cloudpickle

# All functions that run in Python workers are defined in this package. Pickle them by value so that
# the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
