"""Operators that turn a raw text corpus into training data for language models.

Most take `docs`, a DataFrame with an integer `doc_id` and a `text`. Unless documented otherwise:

- Null text is treated as empty, and texts of any length are processed without truncation.
- Ties between documents are broken by the smallest id. Null ids sort last, and different texts
  with the same id are ordered by a hash of the text.
- Other columns are never read, regardless of their names. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
