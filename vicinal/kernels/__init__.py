"""NumPy kernels that run inside Spark tasks on bounded batches of data."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])
