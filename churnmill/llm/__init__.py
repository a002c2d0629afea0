"""Operators that turn web pages and documents into training data for language models.

Each operator takes DataFrames and column names, reads only the specified columns and defines its
own output columns, so other input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with the tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
