"""Aggregations, sorting, inserts and deletes over many integer sequences.

``seqs`` has one row per element: ``seq_id``, the zero-based ``pos`` and ``value``, all non-null.
A single sequence may be far too long for one task, so sequences are never collected into arrays.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
)

from tillroll.functions.numbers import sum_where
from tillroll.operators.relational import (
    select_with_pushdown_barrier,
    repeat_rows,
    skew_join,
)
from tillroll.sources.workspace import materialize

# Caps each window partition in the sort at 2 ** BLOCK_BITS rows, regardless of sequence length.
BLOCK_BITS = 16


def sequence_statistics(seqs: DataFrame, max_prime: int = 9) -> DataFrame:
    """Return each sequence's sum, odd sum, prime sum (primes up to ``max_prime``), min and max."""
    value = col("value")
    primes = [
        n for n in range(2, max_prime + 1) if all(n % d for d in range(2, isqrt(n) + 1))
    ]
    return seqs.groupBy("seq_id").agg(
        F.sum(value).alias("total"),
        sum_where(value.bitwiseAND(1) == 1, "value").alias("odd_total"),
        sum_where(value.isin(primes), "value").alias("prime_total"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def sequence_sum(seqs: DataFrame) -> DataFrame:
    """Return the sum of each sequence."""
    return sequence_statistics(seqs).select("seq_id", "total")


def sequence_odd_sum(seqs: DataFrame) -> DataFrame:
    """Return the sum of each sequence's odd values, or 0 if it has none."""
    return sequence_statistics(seqs).select("seq_id", col("odd_total").alias("total"))


def sequence_prime_sum(seqs: DataFrame, max_prime: int = 9) -> DataFrame:
    """Return the sum of each sequence's prime values up to ``max_prime``, or 0 if it has none."""
    statistics = sequence_statistics(seqs, max_prime)
    return statistics.select("seq_id", col("prime_total").alias("total"))


def sequence_extremes(seqs: DataFrame) -> DataFrame:
    """Return the minimum and maximum value of each sequence."""
    return sequence_statistics(seqs).select("seq_id", "min_value", "max_value")


def sequence_mode(seqs: DataFrame) -> DataFrame:
    """Return each sequence's mode and its count, breaking ties by earliest position."""
    sort_key = struct(
        (-col("occurrences")).alias("rarity"), "first_pos", "value", "occurrences"
    )
    return (
        seqs.groupBy("seq_id", "value")
        .agg(count("*").alias("occurrences"), F.min("pos").alias("first_pos"))
        .groupBy("seq_id")
        .agg(F.min(sort_key).alias("mode"))
        .select("seq_id", "mode.value", "mode.occurrences")
    )


def sequence_sort(seqs: DataFrame) -> DataFrame:
    """Sort each sequence in ascending order and reindex its positions from 0.

    Uses a counting sort: group equal values into runs, compute each run's start offset, then
    expand the runs back into rows. The value range is computed eagerly and determines only the
    number of passes: one per ``BLOCK_BITS`` bits.
    """
    bounds = seqs.agg(F.min("value"), F.max("value")).first()
    key_bits = 1 + max((bound or 0).bit_length() for bound in bounds)
    runs = seqs.groupBy("seq_id", col("value").alias("key")).agg(
        count("*").alias("length")
    )
    return repeat_rows(_add_start_offsets(runs, key_bits), "length").select(
        "seq_id", (col("start") + col("copy")).alias("pos"), col("key").alias("value")
    )


def sequence_delete_at(seqs: DataFrame, index: int) -> DataFrame:
    """Delete position ``index`` from every sequence that has it, shifting later elements left."""
    return _delete(_add_edit_index(seqs, index))


def sequence_insert_at(seqs: DataFrame, index: int, element: int) -> DataFrame:
    """Insert ``element`` before position ``index`` in every sequence that has that position."""
    return _insert(_add_edit_index(seqs, index).withColumn("element", lit(element)))


def sequence_delete_each(seqs: DataFrame, edits: DataFrame) -> DataFrame:
    """Like :func:`sequence_delete_at`, with at most one ``(seq_id, idx)`` edit per sequence."""
    return _delete(_join_edits(seqs, edits))


def sequence_insert_each(seqs: DataFrame, edits: DataFrame) -> DataFrame:
    """Like :func:`sequence_insert_at`, with at most one ``(seq_id, idx, element)`` per sequence.

    Edits with a null ``element`` are ignored.
    """
    return _insert(_join_edits(seqs, edits.dropna(subset=["element"])))


def _add_start_offsets(runs: DataFrame, key_bits: int) -> DataFrame:
    """Add ``start``, the number of elements in the same sequence with a smaller key.

    ``runs`` has columns ``(seq_id, key, length)``. Keys with the same high bits form a block. A
    run's offset is its block's offset plus the total length of the preceding runs in that block.
    Block offsets are computed recursively on the high bits.
    """

    def exclusive_prefix_sum(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("key")
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("length").over(cumulative_window) - col("length")

    if key_bits <= BLOCK_BITS:
        return runs.withColumn("start", exclusive_prefix_sum("seq_id"))
    runs = select_with_pushdown_barrier(
        runs, "*", shiftright("key", BLOCK_BITS).alias("block")
    )
    blocks = runs.groupBy("seq_id", col("block").alias("key")).agg(
        F.sum("length").alias("length")
    )
    block_starts = _add_start_offsets(blocks, key_bits - BLOCK_BITS).select(
        "seq_id", col("key").alias("block"), col("start").alias("block_start")
    )
    start = col("block_start") + exclusive_prefix_sum("seq_id", "block")
    return runs.join(block_starts, ["seq_id", "block"]).select(
        "seq_id", "key", "length", start.alias("start")
    )


def _add_edit_index(seqs: DataFrame, index: int) -> DataFrame:
    """Add an ``idx`` column set to ``index``, or null for sequences with a gap at that position.

    Gaps are rare, so joining against only the sequences that have one usually avoids shuffling
    ``seqs``. That side of the join is materialized so that Spark has size statistics for it.
    """
    gaps = (
        seqs.filter(col("pos") >= index)
        .groupBy("seq_id")
        .agg(F.min("pos").alias("resumes_at"))
        .filter(col("resumes_at") > index)
    )
    joined = skew_join(
        seqs, materialize(gaps, "skipping-sequences"), "seq_id", how="left"
    )
    return joined.withColumn("idx", when(col("resumes_at").isNull(), index))


def _join_edits(seqs: DataFrame, edits: DataFrame) -> DataFrame:
    """Left join each sequence to its edit, ignoring edits whose position does not exist."""
    valid_edits = edits.join(
        seqs.withColumnRenamed("pos", "idx"), ["seq_id", "idx"], "left_semi"
    )
    return skew_join(seqs, valid_edits, "seq_id", how="left")


def _delete(seqs: DataFrame) -> DataFrame:
    remaining = seqs.filter(~col("pos").eqNullSafe(col("idx")))
    return remaining.select(
        "seq_id", (col("pos") - _shift_after_edit()).alias("pos"), "value"
    )


def _insert(seqs: DataFrame) -> DataFrame:
    is_insert_pos = col("pos") == col("idx")
    values = when(is_insert_pos, array("element", "value")).otherwise(array("value"))
    exploded = seqs.select(
        "seq_id", "pos", "idx", posexplode(values).alias("offset", "value")
    )
    pos = col("pos") + _shift_after_edit() + col("offset")
    return exploded.select("seq_id", pos.alias("pos"), "value")


def _shift_after_edit() -> Column:
    """Return 1 for elements after position ``idx``, and 0 otherwise or if ``idx`` is null."""
    return when(col("pos") > col("idx"), 1).otherwise(0)
