"""Microbiome cohort analytics on PySpark, from marker sequences to community growth results."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
