"""Text and embedding preparation for language-model training: deduplicate, filter, mix and tokenize.

Operators that annotate rows return all input columns. An input column with the same name as an output
column is overwritten; unrelated columns are never read or modified, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
