"""Registry of built-in queries by name. Each takes a SparkSession and an input data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tunelens.plans.audience import queries as audience
from tunelens.plans.dashboard import queries as dashboard
from tunelens.plans.discovery import queries as discovery
from tunelens.plans.learning import queries as learning
from tunelens.plans.messages import queries as messages
from tunelens.plans.polls import queries as polls
from tunelens.plans.scoring import queries as scoring
from tunelens.plans.sessions import queries as sessions
from tunelens.plans.upkeep import queries as upkeep
from tunelens.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    polls,
    scoring,
    messages,
    streaming,
    upkeep,
    dashboard,
    sessions,
    audience,
    discovery,
    learning,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def describe_query(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]
