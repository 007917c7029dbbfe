"""Credit-risk analytics on Apache Spark: feature mart, default models, scoring and monitoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers by value with each task, so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
