"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless an
operator documents otherwise:

- Null text is treated as empty, and texts of any length are processed without truncation.
- A word is a sequence of characters delimited by ASCII whitespace.
- Rows with the same ID but different text are distinct documents.
- Other columns pass through, but are overwritten by output columns of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship this code with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
