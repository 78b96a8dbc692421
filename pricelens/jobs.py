"""Finding the jobs by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from pricelens import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job: the functions that the modules of ``plans`` and ``streaming`` list in ``__all__``."""
    modules = (
        import_module(found.name)
        for package in (plans, streaming)
        for found in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def get_job_summary(job: Callable[..., DataFrame]) -> str:
    """The first line of a job's description."""
    return inspect.getdoc(job).splitlines()[0]


def options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """A job's parameters after the session and the input folder."""
    return list(inspect.signature(job).parameters.values())[2:]
