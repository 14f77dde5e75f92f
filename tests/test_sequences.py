"""Test the sequence operators against equivalent Python list operations."""

from collections import Counter
from unittest.mock import patch

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import sorted_rows
from tillroll.operators import relational, sequences

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def lists_of(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(
        st.lists(elements, min_size=1, max_size=12), min_size=10, max_size=20
    )


def to_sequence_rows(lists: list[list[int]]) -> list[tuple]:
    return [
        (seq_id, pos, value)
        for seq_id, seq in enumerate(lists)
        for pos, value in enumerate(seq)
    ]


@few_examples
@given(lists_of(st.integers(-12, 14)))
def test_statistics(raw, lists):
    stats_df = sequences.sequence_statistics(
        raw("seq_values", to_sequence_rows(lists)), max_prime=11
    )
    assert sorted_rows(stats_df) == [
        (
            seq_id,
            sum(seq),
            sum(value for value in seq if value % 2),
            sum(value for value in seq if value in (2, 3, 5, 7, 11)),
            min(seq),
            max(seq),
        )
        for seq_id, seq in enumerate(lists)
    ]


@few_examples
@given(lists_of(st.integers(0, 3)))
@example([[7, 2, 2, 7, 9, 4], [8, 0]])
def test_mode_breaks_ties_by_first_occurrence(raw, lists):
    modes_df = sequences.sequence_mode(raw("seq_values", to_sequence_rows(lists)[::-1]))
    assert sorted_rows(modes_df) == [
        (seq_id, *Counter(seq).most_common(1)[0]) for seq_id, seq in enumerate(lists)
    ]


@few_examples
@given(lists_of(st.integers(-2, 2) | st.integers(-(2**63), 2**63 - 1)))
@example([[2**63 - 1, -(2**63), 2**48, 2**48 - 1, 2**16, 2**16 - 1, -1, 0, 0, 0, 0, 0]])
@example([[7, 2, 2, 7, 9, 4], [8, 0], [5]])
def test_sort(raw, lists):
    with patch.object(relational, "PIECE_ROWS", 2):
        result = sequences.sequence_sort(raw("seq_values", to_sequence_rows(lists)))
    assert sorted_rows(result) == to_sequence_rows(list(map(sorted, lists)))


def test_sort_spreads_skewed_value_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(relational, "PIECE_ROWS", 100)
    skewed_df = spark.range(20_000).select(
        lit(1).alias("seq_id"), col("id").alias("pos"), lit(5).alias("value")
    )
    counts_df = sequences.sequence_sort(skewed_df).groupBy(spark_partition_id()).count()
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 5_000


@pytest.mark.parametrize("index", [-1, 0, 3])
def test_edits_skip_sequences_when_index_is_out_of_range(raw, index):
    lists = [list(range(10, 10 + length)) for length in range(1, 7)]
    sequences_df = raw("seq_values", to_sequence_rows(lists))
    after_delete = [
        seq[:index] + seq[index + 1 :] if 0 <= index else seq for seq in lists
    ]
    after_insert = [
        [*seq[:index], 7, *seq[index:]] if 0 <= index < len(seq) else seq
        for seq in lists
    ]
    assert sorted_rows(
        sequences.sequence_delete_at(sequences_df, index)
    ) == to_sequence_rows(after_delete)
    assert sorted_rows(
        sequences.sequence_insert_at(sequences_df, index, 7)
    ) == to_sequence_rows(after_insert)


def test_applies_per_sequence_edits(spark, raw):
    lists = [[7, 2, 2, 9], [8, 0], [5], [1, 3], [4]]
    sequences_df = raw("seq_values", to_sequence_rows(lists))
    edits_df = spark.createDataFrame(
        [(0, 1, 6), (1, 2, 6), (2, 0, 6), (3, -1, 6), (9, 0, 6)],
        "seq_id long, idx long, element long",
    )
    deleted_df = sequences.sequence_delete_each(sequences_df, edits_df)
    assert sorted_rows(deleted_df) == to_sequence_rows(
        [[7, 2, 9], [8, 0], [], [1, 3], [4]]
    )
    inserted_df = sequences.sequence_insert_each(sequences_df, edits_df)
    assert sorted_rows(inserted_df) == to_sequence_rows(
        [[7, 6, 2, 2, 9], [8, 0], [6, 5], [1, 3], [4]]
    )
    assert sorted_rows(
        sequences.sequence_delete_each(inserted_df, edits_df)
    ) == to_sequence_rows(lists)
