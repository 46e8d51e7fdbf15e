"""Registry of named queries. Each query takes a SparkSession and an extracts directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimloom.jobs import queries as jobs
from claimloom.models import queries as models
from claimloom.plans.current import queries as current
from claimloom.plans.deliveries import queries as deliveries
from claimloom.plans.legacy import queries as legacy
from claimloom.plans.linking import queries as linking
from claimloom.plans.quality import queries as quality
from claimloom.plans.reporting import queries as reporting

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        jobs,
        deliveries,
        legacy,
        current,
        linking,
        quality,
        reporting,
        models,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
