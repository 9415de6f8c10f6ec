"""Making UDF modules usable on executors that do not have this package installed.

Python workers unpickle a UDF by importing its module. Registering a module for
pickling by value sends its functions' code along with the UDF, so a job runs
even when the package was not shipped with ``--py-files``.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    cloudpickle.register_pickle_by_value(module)
