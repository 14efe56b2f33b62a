"""A bronze, silver and gold weather warehouse on stock Apache Spark and Parquet."""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
