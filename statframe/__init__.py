"""statframe: statistics and sampling jobs on Spark DataFrames.

Every operator takes DataFrames and returns DataFrames.  Heavy work (scans,
joins, aggregations) stays inside Spark's JVM engine; Python runs only on
model-sized rows (one row per fitted group), inside Spark tasks.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions handed to Spark's Python workers (mapInPandas solvers) are shipped
# by value, so executors do not need this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["operators", "functions", "sources", "plans", "streaming"]
