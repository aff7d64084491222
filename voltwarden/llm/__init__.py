"""Operators that prepare a text corpus for training a language model.

Spark partitions, shuffles and joins the rows; inside a task, Arrow and numpy work on slices of bounded size.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
