"""Reading physical plans."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def get_physical_plan(result: DataFrame) -> str:
    """The physical plan: the final one if ``result`` has been collected."""
    plan = result._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


def get_shuffle_row_counts(plan) -> Iterator[list[int]]:
    """For every shuffle of an executed plan, the number of rows that each task reads from it."""
    name = plan.nodeName()
    if name in ("AQEShuffleRead", "ShuffleQueryStage"):
        yield [len(rows) for rows in plan.execute().glom().collect()]
    if name == "AQEShuffleRead":
        below = [plan.child().plan()]
    elif name.endswith("QueryStage"):
        below = [plan.plan()]
    elif name == "AdaptiveSparkPlan":
        below = [plan.executedPlan()]
    else:
        below = [
            plan.children().apply(place) for place in range(plan.children().size())
        ]
    for child in below:
        yield from get_shuffle_row_counts(child)


def find_skewed_shuffles(result: DataFrame) -> list[list[int]]:
    """The sizeable shuffles of a collected result in which one task read over a quarter."""
    shuffles = get_shuffle_row_counts(result._jdf.queryExecution().executedPlan())
    return [tasks for tasks in shuffles if max(tasks) > max(sum(tasks) / 4, 1000)]
