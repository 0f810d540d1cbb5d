"""Operators that prepare text corpora for language-model training.

Deduplication, decontamination, filtering, sharding, token counting and packing of a table of
documents, each as a function from DataFrame to DataFrame. Nothing else in the package imports
this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the task, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
