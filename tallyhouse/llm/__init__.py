"""Text corpus preparation for language model training. See ``README.md`` in this directory.

* Filtering: ``quality``, ``licenses``.
* Deduplication: ``exact_dedup``, ``jaccard``, ``substring_dedup``, ``suffix_dedup``.
* Tokenization and formatting: ``bpe``, ``packing``, ``chat``.
* Embedding search: ``neighbours``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
