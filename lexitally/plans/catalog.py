"""Registry of jobs by name, with reference SQL queries for most of them."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from lexitally.plans import (
    estimates,
    ingest,
    language,
    models,
    reports,
    search,
    statistics,
    steps,
    streams,
    style,
    updates,
    vectors,
)

_COUNTING_MODULES = (
    reports,
    steps,
    ingest,
    updates,
    vectors,
    statistics,
    search,
    streams,
    estimates,
)
_ML_MODULES = (models, language, style)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _COUNTING_MODULES + _ML_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def sql_definitions() -> dict[str, str]:
    """Return the reference DuckDB query for each job with an exact expected result, by job name."""
    files = resources.files(__package__).joinpath("sql").iterdir()
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}
