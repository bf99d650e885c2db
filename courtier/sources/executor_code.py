"""Ship the executor-side decoders with the tasks that use them.

Functions passed to ``mapInPandas`` are pickled on the driver.  Registering
their modules for pickling by value sends the code itself, so executors need
no installed copy of this package.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(*modules: ModuleType) -> None:
    for module in modules:
        cloudpickle.register_pickle_by_value(module)
