"""NumPy kernels that run inside tasks, each on one bounded-size tile assembled by Spark."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
