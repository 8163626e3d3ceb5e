"""Discovery of runnable reports and jobs."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from chartverse import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions exported in `__all__` by the `plans` and `streaming` modules, keyed by name."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }
