"""Prepare text for training language models: extract, score, deduplicate, filter and tokenise.

All operators treat null text as empty. Row-wise operators preserve every input row, including
duplicates, and every input column. An existing column with the same name as an output column is
overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
