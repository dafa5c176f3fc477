"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code is serialized with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
