"""Market-data analytics on Spark: build candles, indicators and reports from trade streams."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize the few Python helpers that run inside tasks by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
