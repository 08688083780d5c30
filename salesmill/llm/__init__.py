"""Text corpus preparation for language-model training: filtering, deduplication, scans, archives and mixing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they handle edge cases as follows:

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Every input row produces an output row, including duplicates and rows with a null ``doc_id``.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Where they are passed through, an output column
  overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
