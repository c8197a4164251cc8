"""Operators that prepare large text corpora for training language models.

The package is pickled by value, so Spark ships its functions with each task and workers need not have it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
