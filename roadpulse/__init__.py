"""Road-speed time series, congestion analytics and next-minute forecasts on Apache Spark.

``functions``  column expressions
``operators``  DataFrame to DataFrame transformations
``learning``   model fitting
``sources``    input datasets, message topics and stored tables
``plans``      batch jobs that read, transform and write
``streaming``  streaming jobs that consume the message topic
``queries``    entry points that run each job or report on a folder of input tables
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so the package does not have to
# be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
