"""Traffic views and anomaly detection for file-transfer logs, built on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize this package's code with task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
