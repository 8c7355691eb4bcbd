"""Operators that prepare text corpora for training language models.

Each operator takes DataFrames and returns DataFrames; ``queries`` applies
them to a folder of tables. Functions that run in Python workers travel with
the job by value, so executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
