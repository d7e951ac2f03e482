"""Clickstream analytics for online shops, as Spark batch and streaming jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so the package only has to be
# installed where the job is submitted. Everything they reference is serialized too, so they should
# reference individual constants and functions from this package, not whole modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
