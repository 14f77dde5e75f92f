"""Shared relational operations, designed to handle data skew."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

# Maximum number of copies of a row generated per chunk.
PIECE_ROWS = 100_000

# An operator's strategy for joining two large tables: skew_join or bucket_join.
Join = Callable[..., DataFrame]


def skew_join(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join whose hot keys adaptive query execution can split across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no
    downstream step relies on the join's partitioning. A plain join before or after an aggregation
    on the same key violates those conditions, leaving the hot key in one task. A null-safe
    comparison hashes differently from the raw key, so this join always gets its own shuffles.
    Spark still broadcasts a side that is small enough.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def bucket_join(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Equi-join on non-null ``keys``, with no shuffle if both sides are bucketed alike on them."""
    return left.join(right, list(keys), how)


def select_with_pushdown_barrier(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns`` and block predicate pushdown, so later filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projection's expressions. For
    parsed text, that doubles the work without skipping any data. For an aggregate that is used
    twice, it makes the two plans differ, so they cannot share a scan and a shuffle. Filters on a
    generator's output are not pushed below it.
    """
    return df.select(inline(array(struct(*columns))))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its ``count_col`` value (at least 1), with a zero-based ``copy`` index.

    This is the inverse of a group-by count. Large counts are chunked to spread them across tasks.
    """
    chunk_start = col("_first")
    last_index = col(count_col) - 1
    chunks = df.withColumn(
        "_first", explode(sequence(lit(0), last_index, lit(PIECE_ROWS)))
    )
    # Chunks are small until exploded, so their size must not determine the partition count.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        chunks.repartition(num_partitions, *chunks.columns)
        .withColumn(
            "copy",
            explode(
                sequence(chunk_start, least(chunk_start + PIECE_ROWS - 1, last_index))
            ),
        )
        .drop("_first", count_col)
    )


def get_top_k_names(
    counts: DataFrame, name_col: str, count_col: str, k: int
) -> DataFrame:
    """Return the ``k`` names with the highest total count, breaking ties by name, nulls last."""
    totals = counts.groupBy(name_col).agg(F.sum(count_col).alias(count_col))
    return totals.orderBy(desc(count_col), asc_nulls_last(name_col)).limit(k)


def join_reports(reports: Sequence[DataFrame], *key: str) -> DataFrame:
    """Combine reports with one row per ``key`` and disjoint value columns into one wide report."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reports)
    agg_exprs = (F.max(name).alias(name) for name in unioned.columns if name not in key)
    return unioned.groupBy(*key).agg(*agg_exprs)
