"""Registry of all queries, batch jobs and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.plans.delivery import jobs as delivery_jobs
from tillroll.plans.delivery import queries as delivery_queries
from tillroll.plans.loyalty import jobs as loyalty_jobs
from tillroll.plans.loyalty import queries as loyalty_queries
from tillroll.plans.sales import jobs as sales_jobs
from tillroll.plans.sales import queries as sales_queries
from tillroll.plans.sequences import queries as sequence_queries
from tillroll.streaming import loads, pickups, status, totals

Plan = Callable[..., DataFrame]


def _discover_plans(*modules: object) -> dict[str, Plan]:
    """Return the functions defined in ``modules`` that take ``(spark, data_dir, ...)``, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


QUERIES = _discover_plans(
    loyalty_queries, delivery_queries, sales_queries, sequence_queries
)
JOBS = _discover_plans(loyalty_jobs, delivery_jobs, sales_jobs)
STREAMS = _discover_plans(totals, loads, pickups, status)
PLANS = QUERIES | JOBS | STREAMS
