"""Prepare text corpora for training: extraction, filtering, deduplication, mixing and sharding.

Nothing else in the library depends on this subpackage. Each operator reads only the columns specified for it,
so other input columns never affect the result, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
