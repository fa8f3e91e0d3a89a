"""Training-data operators: search, packing, formatting, filtering and deduplication of text."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, which need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
