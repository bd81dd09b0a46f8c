"""PySpark jobs for event logs, recommenders and tabular classifiers."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that the NumPy helpers used in tasks are serialized with them
# and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
