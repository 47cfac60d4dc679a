"""Operators that prepare a text corpus for language model training.

All operators follow these conventions; see each operator's docstring for specifics:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Texts are processed whole. Task memory scales with the longest text, not with the corpus size.
- Each input row produces one output row, including duplicate rows and rows with null or duplicate ids.
- ``keep`` lists the input columns to pass through (all by default). An output column overwrites any
  input column with the same name.
- Empty input produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
