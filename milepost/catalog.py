"""Registry of named queries: functions that take a session and a source table directory and return a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import queries as analytics
from milepost.maintenance import queries as maintenance
from milepost.models import queries as models
from milepost.plans import queries as plans
from milepost.plans import stages
from milepost.quality import queries as quality
from milepost.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name."""
    return {
        name: function
        for module in (
            plans,
            stages,
            quality,
            maintenance,
            analytics,
            streaming,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and "tables_dir" in inspect.signature(function).parameters
    }
