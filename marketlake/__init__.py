"""A Spark data store for prediction markets: batch loads, streaming, maintenance and analytics."""

import sys

from pyspark import cloudpickle

from marketlake.session import build_session
from marketlake.storage.store import Store
from marketlake.storage.tiers import StoreError

__all__ = ["Store", "StoreError", "build_session"]

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
