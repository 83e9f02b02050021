"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

All operators follow these conventions:

- A *document* is identified by ``(doc_id, text)``. Duplicate rows count as one document and all receive
  the same result. Rows with the same id but different text are separate documents.
- Null text is treated as an empty string. Null ids are allowed and rank last when choosing rows to keep by id.
- Other columns pass through unchanged, except that an output column overwrites one with the same name.
- Empty input produces an empty result with the normal output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
