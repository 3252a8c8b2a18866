"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. All operators handle edge cases consistently:

- Empty input produces an empty result with the usual schema.
- Texts are never truncated. Null text is treated as empty, and remains null in outputs that include the text.
- IDs may be null or duplicated. Where order matters, documents are sorted by ID (nulls last), then by text hash.
- Other columns may have any name and contain nulls. An output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
