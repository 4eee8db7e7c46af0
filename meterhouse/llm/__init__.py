"""Operators that prepare a text corpus for language model training.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's functions by value so that executors don't need it installed.
# Functions that run on executors must therefore not reference the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
