"""Trip telemetry analytics on Spark: sensor signals, trip features and unsafe-driving models."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the NumPy helpers used in tasks run on executors without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
