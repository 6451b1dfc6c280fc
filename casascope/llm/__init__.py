"""Corpus preparation for language-model training: filtering, de-duplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Python functions travel to the executors whole, so these need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
