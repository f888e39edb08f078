"""Job discovery."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from heatgrade import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all functions decorated with `@job`, keyed by name, in module order."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if getattr(member, "is_job", False) is True
    }
