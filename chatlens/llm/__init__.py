"""Operators that prepare a text corpus for training language models.

Each module holds one operator on plain DataFrames and the query that applies
it to a folder of tables.  Functions that run in tasks are sent to the
executors by value, so the package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
