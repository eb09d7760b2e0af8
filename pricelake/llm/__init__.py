"""Operators that prepare text and vectors for training language models.

Each module holds one operator on DataFrames.  Their worker functions are sent
to the executors by value, so an executor needs Python and the third-party
libraries but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
