"""Operators that prepare large text collections for training language models."""

import sys

from pyspark import cloudpickle

# Tasks carry this code with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
