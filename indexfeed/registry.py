"""Registry of named queries: functions that take a SparkSession and a dataset folder and return a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from indexfeed.models import queries as model_queries
from indexfeed.plans import queries as job_queries
from indexfeed.quality import queries as quality_queries
from indexfeed.reports import queries as report_queries
from indexfeed.streaming import queries as streaming_queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = (
        job_queries,
        quality_queries,
        report_queries,
        streaming_queries,
        model_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
