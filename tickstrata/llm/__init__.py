"""Operators that turn a raw corpus into training data for language models. See this package's README.md for a list."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
