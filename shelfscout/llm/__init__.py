"""Operators that turn a raw text corpus into training data.

Document operators read the columns ``doc_id`` and ``text``, and handle edge cases consistently:

* Null text is treated as an empty string, and long text is never truncated.
* Where text is decoded to characters, invalid UTF-8 bytes are replaced with U+FFFD.
* A null id is a valid id, and sorts before all others.
* Rows with the same id but different text are distinct documents.
* Other columns are ignored, whatever their names. Reports drop them, and filters pass them
  through unchanged.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
