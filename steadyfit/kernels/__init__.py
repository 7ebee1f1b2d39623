"""NumPy kernels that run inside Spark tasks on blocks of bounded size.

These modules are pickled by value with each task, so executors do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
