"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tollcast.plans import (
    dashboard,
    ingestion,
    maintenance,
    modelling,
    quality,
    scoring,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        ingestion,
        scoring,
        maintenance,
        quality,
        dashboard,
        modelling,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
