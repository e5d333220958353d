"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to a table
directory, and ``corpus_pipeline`` in the repository root chains five of them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
