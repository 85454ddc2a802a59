"""Text corpus preparation for language-model training: filter, deduplicate, mix, encode, archive.

Spark handles partitioning and shuffling; within a task, row batches are processed with NumPy and
Arrow. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
