"""Operators that prepare text corpora for language-model training: filtering, masking,
deduplication, mixing, sharding, formatting, token counting and packing."""

import sys

from pyspark import cloudpickle

# Python functions travel to the executors whole, so this package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
