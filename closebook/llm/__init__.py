"""Text corpus preparation for LLM training: extraction, filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
