"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames of documents. A document is one
row; columns an operator does not name pass it by.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
