"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. Its task functions are pickled by value, so
executors need the third-party dependencies but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
