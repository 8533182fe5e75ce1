"""Text corpus preprocessing for language model training: extraction, filtering, deduplication and tokenisation.

Nothing else in the library imports this package. Unless its docstring says otherwise, an operator returns
one row for each input row, with its results added as columns that replace any of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
