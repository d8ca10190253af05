"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reviewlens.plans import (
    corpus,
    embeddings,
    ingest,
    keywords,
    ratings,
    recommend,
    search,
    streams,
    training,
)

_QUERY_MODULES = (
    ingest,
    corpus,
    keywords,
    embeddings,
    search,
    ratings,
    training,
    recommend,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions by name, in typical workflow order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def describe_query(query: Callable[..., DataFrame]) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
