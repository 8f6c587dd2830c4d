"""Shipping the Python helpers that run inside Spark tasks.

The few operators that need Python on the executors (Unicode normalisation, frequent-item
summaries, shape patterns, the live-audit state function) register their module here so that
their functions travel with the task by value: executors then need only PySpark, pandas and
pyarrow, not an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
