"""Registry of named queries, used by the CLI and tests."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from residua.plans import (
    cache_advice,
    cache_catalog,
    cache_steps,
    exports,
    link_steps,
    links,
    rule_steps,
    rules,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]


def _get_module_queries(module: ModuleType) -> dict[str, Query]:
    functions = filter(inspect.isfunction, vars(module).values())
    return {
        function.__name__: function
        for function in functions
        if function.__module__ == module.__name__
    }


def get_named_queries() -> dict[str, Query]:
    """Return all queries keyed by name, ordered by topic."""
    modules = (
        traffic,
        cache_advice,
        exports,
        cache_catalog,
        cache_steps,
        rules,
        rule_steps,
        links,
        link_steps,
    )
    return {
        name: query
        for module in modules
        for name, query in _get_module_queries(module).items()
    }
