"""Operators that turn a text corpus into training data for language models.

Documents are rows with a ``doc_id`` (long) and a ``text``. Unless an operator documents otherwise:

- It returns one row per input row, so duplicate rows produce duplicate output and empty input
  produces empty output.
- Null text is treated as empty. Rows with a null ``doc_id`` are kept and sort last.
- Texts are never truncated.
- Extra columns are ignored regardless of their names. Filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
