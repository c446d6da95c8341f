"""Discover the available plans by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tiffin import plans

Plan = Callable[..., DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the public functions of every `queries` module in this package, keyed by name."""
    subpackages = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    )
    modules = (
        importlib.import_module(f"{plans.__name__}.{subpackage}.queries")
        for subpackage in subpackages
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_plan_summary(plan: Plan) -> str:
    return inspect.getdoc(plan).partition("\n")[0]
