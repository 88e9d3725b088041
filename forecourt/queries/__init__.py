"""Ready-made queries: functions of a session and a data folder that holds the tables of a crawl.

Each binds the library to those tables with its usual parameters. Jobs that write do so into scratch space
here; call them from ``forecourt.plans``, ``streaming`` or ``models`` to keep what they write. Where SQL can
state a result, a DuckDB statement of it stands beside the query, and the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecourt.queries import (
    crawl,
    exploration,
    feeds,
    history,
    learning,
    market,
    pages,
    records,
    steps,
    streams,
    valuation,
)

MODULES = (
    pages,
    crawl,
    feeds,
    records,
    market,
    exploration,
    valuation,
    history,
    learning,
    streams,
    steps,
)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """All queries by name."""
    return {
        name: query
        for module in MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
