"""Finds the plans by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from civiclake.plans import (
    addresses,
    audits,
    catalog,
    dashboard,
    feed,
    loads,
    models,
    places,
    service_levels,
    streams,
    trends,
    yearly,
)

_MODULES = (
    loads,
    feed,
    catalog,
    audits,
    dashboard,
    yearly,
    trends,
    service_levels,
    addresses,
    places,
    streams,
    models,
)


class Plan(NamedTuple):
    """A job over a folder of input tables and, where there is one, the SQL that states its result."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


PLANS = {
    name: Plan(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
