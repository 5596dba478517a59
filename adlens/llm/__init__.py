"""Operators that prepare large text corpora for language-model training.

Every module holds one operator with a general interface over DataFrames, and at its end the named
job that applies it to the tables of a data folder.  Functions that run in Spark's Python workers are
sent there by value, so executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
