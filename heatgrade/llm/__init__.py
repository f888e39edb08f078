"""Operators that turn a raw text corpus into training data.

Nothing else in the library depends on this package. `queries` applies each operator to the
tables in a corpus directory using its production parameters.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only its dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
