"""Registry of named queries: functions in each package's ``queries`` module that take a session and a data folder."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lateline.models import queries as models
from lateline.network import queries as network
from lateline.operators import queries as operators
from lateline.plans import queries as plans
from lateline.reports import queries as reports
from lateline.streaming import queries as streaming
from lateline.timetable import queries as timetable

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in (streaming, plans, operators, reports, network, timetable, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
