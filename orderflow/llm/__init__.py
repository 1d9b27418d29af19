"""Operators that turn a raw text corpus into training data: scoring, filtering, deduplication, mixing and packing.

The rest of the library does not depend on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
