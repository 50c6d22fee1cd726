"""Registry of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tonesift.plans import (
    corpus,
    evaluation,
    forum,
    scoring,
    streams,
    traffic,
    training,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every function in this package with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (corpus, forum, scoring, streams, evaluation, traffic, training)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
