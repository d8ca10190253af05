"""Review search and product recommendation on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so executors do not need this package installed. Broadcast variables
# are pickled differently, so they must not contain instances of this package's classes.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
