"""Spark jobs that turn monthly company-registry archives into a queryable data lake."""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
