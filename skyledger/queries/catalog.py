"""Catalog of the predefined queries and the reference SQL that defines their results.

Each query's SQL is stored next to its code, in a file named after the query. It targets DuckDB and
favors clarity over speed, and the tests validate every query against it. A ``${name}`` placeholder
expands to the statement in ``name.sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries.dashboard import measures, pages, views
from skyledger.queries.loading import publishing, runs
from skyledger.queries.loading import staged as staged_loads
from skyledger.queries.quality import staged as staged_checks
from skyledger.queries.quality import stored
from skyledger.queries.raw import dumps, payloads, responses
from skyledger.queries.statistics import estimates, models
from skyledger.queries.streams import replays

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    *(responses, dumps, payloads),
    *(runs, staged_loads, publishing),
    *(staged_checks, stored),
    *(views, measures, pages),
    *(replays, estimates, models),
)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return the reference SQL of each query that has one. It reads views named like the tables."""
    sql_files = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}

    def render_sql(name: str) -> str:
        template = sql_files[name].read_text(encoding="utf-8")
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{render_sql(match[1])})", template
        )

    return {name: render_sql(name) for name in all_queries() if name in sql_files}
