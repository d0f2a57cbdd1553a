"""Serialize the package's task-side functions so they run on executors that do not have it installed."""

import sys
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle

Function = TypeVar("Function", bound=Callable)


def pickle_by_value(func: Function) -> Function:
    """Register the package so that Spark pickles `func` and its helpers by value instead of by reference."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])
    return func
