"""Catalog pricing on Spark: predict calibrated prices from raw listings and image URLs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers that run in Python workers by value, so they are serialized with their tasks
# and the package only needs to be importable on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
