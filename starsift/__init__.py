"""Review analytics on Spark: cleaning, sentiment, text features, classifiers and recommendations."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers used in tasks by value, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
