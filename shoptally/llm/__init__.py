"""LLM training data preparation: filtering, deduplication, search, tokenization, packing and sharding.

Nothing else in the library depends on this package. Its operators take and return DataFrames. They
pass extra columns through, and any column they add overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
