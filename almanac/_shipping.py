"""Executor-side Python functions are shipped with their tasks.

Modules that define functions run by Python workers (UDFs, ``mapInArrow``) are
pickled by value, so the workers need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
