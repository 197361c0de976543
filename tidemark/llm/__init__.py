"""Preparing language-model training data: filters, deduplication, mixing and output."""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions along with their job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
