"""Operators that turn raw documents, pages and vectors into training data.

Functions that run in Python workers are shipped by value, so executors need the
third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
