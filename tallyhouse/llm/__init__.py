"""Operators that prepare text, web pages and embeddings for training language models."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
