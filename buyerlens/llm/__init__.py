"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Nothing else in the library depends on this package. Unless documented otherwise, its operators
read the ``doc_id`` and ``text`` columns. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
