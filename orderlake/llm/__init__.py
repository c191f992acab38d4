"""Operators that turn a text corpus into training data for language models.

They read documents from the ``doc_id`` and ``text`` columns and ignore all other columns,
regardless of name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
