"""Preparation of text corpora for language-model training.

Each module holds one operator on Spark DataFrames; ``queries`` applies them to the tables
of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel inside the jobs, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
