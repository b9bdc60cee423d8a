"""Turn a text corpus into training data: filter, deduplicate, decontaminate, mix, shard and tokenize it.

Operators take DataFrames with ``doc_id`` and ``text`` columns. Operators that return documents preserve
all input columns and add their own, overwriting any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
