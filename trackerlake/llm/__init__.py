"""Operators that prepare a text corpus for training language models.

Each module holds one operator: a function from a DataFrame of texts to a
DataFrame of results. ``jobs`` runs them over a folder of Parquet tables.

Functions of this package travel to the executors with the tasks that call
them, so the package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
