"""LLM training data preparation: filtering, deduplication, search, mixing and formatting.

Nothing else in the library depends on this package. Operators that score or classify rows return
their input with result columns added. Input columns with the same name as a result column are
overwritten; all others pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
