"""Jobs and reports, each defined as a function of ``(spark, data_dir)`` over input tables (see ``inputs``).

Plans that write tables or run a stream use a new scratch lakehouse and return the stored result.
Each plan that can be expressed in SQL has a matching ``*_SQL`` constant with the equivalent DuckDB query.
The tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = ("ingest", "silver", "gold", "marts", "live", "market", "learning")


def catalog() -> dict[str, Plan]:
    """Return all plans by name. Every public function defined in a plan module is a plan."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in _PLAN_MODULES
    ]
    return {
        name: plan
        for module in modules
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
