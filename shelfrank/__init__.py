"""Extract, clean, score and rank crawled product catalogs on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value,
# so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
