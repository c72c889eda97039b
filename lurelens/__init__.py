"""Threat analytics for web honeypots on Apache Spark.

Access logs are aggregated into per-client time windows, which are grouped into clusters with labels and severities.
New traffic is scored against these clusters, checked for drift and triaged into tickets.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
