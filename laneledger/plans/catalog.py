"""Registry of the named reports available to the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from laneledger.plans import (
    billing,
    findings,
    kpis,
    operations,
    predictions,
    publishing,
    quality,
)


def _collect_public_functions(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


# Reports produced by batch jobs, which accept a target store to publish to.
JOBS = _collect_public_functions(publishing)

REPORTS = (
    _collect_public_functions(quality, kpis, findings, billing, operations, predictions)
    | JOBS
)
