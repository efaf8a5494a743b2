"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library depends on this subpackage. `queries` applies each operator to a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need dependencies such as numpy and pyarrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
