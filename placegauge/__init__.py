"""Quality-of-life indices, models and forecasts for millions of places, built on PySpark.

``plans`` and ``streaming`` contain the jobs, ``operators`` and ``models`` the DataFrame transformations they use,
``sources`` the readers and writers, and ``functions`` the column helpers.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so executors can run the few NumPy routines used in tasks without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
