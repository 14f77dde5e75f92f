"""Lookups against small tables, such as toppings and recipes, without shuffling the fact table.

Table size is checked eagerly by collecting rows up to a limit. Tables over the limit fall back to
a regular join.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    explode_outer,
    from_json,
    lit,
    sort_array,
    transform,
)

from tillroll.operators.relational import skew_join

# Maximum table rows and map entries to inline as constants in the query plan.
# Map lookups in Spark are linear scans, so the map limit must be much lower.
MAX_INLINE_ROWS = 20_000
INLINE_ENTRIES = 500


def inline_if_small(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a local relation of known size if small; otherwise return it unchanged.

    Spark overestimates the output size of joins and aggregates, and starts shuffling the other
    side of a join before it detects that this side could have been broadcast.
    """
    head = df.limit(MAX_INLINE_ROWS + 1).toArrow()
    if len(head) > MAX_INLINE_ROWS:
        return df
    return df.sparkSession.createDataFrame(head, df.schema)


class ArrayMapper:
    """Maps array elements using a lookup table of two string columns: a unique key and a value."""

    def __init__(self, lookup_df: DataFrame):
        self._dictionary = lookup_df.toDF("_entry", "_meaning").dropna()
        self._head = self._dictionary.take(INLINE_ENTRIES + 1)

    def translate(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace each array in ``columns`` with the sorted lookup values of its elements.

        Duplicates are preserved. Elements that are unmatched or map to null are dropped.
        """
        if len(self._head) <= INLINE_ENTRIES:
            return df.withColumns(
                {column: self._in_place(column) for column in columns}
            )
        mapped_df = df
        for column in columns:
            mapped_df = skew_join(mapped_df, self._distinct_lists(df, column), column)
            mapped_df = mapped_df.withColumn(column, col("_meanings")).drop("_meanings")
        return mapped_df

    def _in_place(self, column: str) -> Column:
        lookup_map = from_json(lit(json.dumps(dict(self._head))), "map<string,string>")
        return sort_array(array_compact(transform(column, lambda key: lookup_map[key])))

    def _distinct_lists(self, df: DataFrame, column: str) -> DataFrame:
        return (
            df.select(column)
            .distinct()
            .withColumn("_entry", explode_outer(column))
            .join(self._dictionary, "_entry", "left")
            .groupBy(column)
            .agg(sort_array(collect_list("_meaning")).alias("_meanings"))
        )
