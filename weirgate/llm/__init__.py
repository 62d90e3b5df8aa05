"""Operators that turn raw documents and pages into training data for language models.

They take and return DataFrames with an integer ``doc_id`` and a ``text`` column, and share these conventions:

- Null text is treated as empty, and text is never truncated.
- Other columns pass through, unless a result column of the same name overwrites them.
- Empty input produces empty output with the usual schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
