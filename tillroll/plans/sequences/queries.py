"""Statistics and edits over the table of integer sequences."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sequences
from tillroll.plans.feeds import Feeds


def sequence_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, odd sum, prime sum, minimum and maximum of each sequence."""
    return sequences.sequence_statistics(Feeds(spark, data_dir).seqs)


def sequence_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the values in each sequence."""
    return sequences.sequence_sum(Feeds(spark, data_dir).seqs)


def sequence_odd_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the odd values in each sequence."""
    return sequences.sequence_odd_sum(Feeds(spark, data_dir).seqs)


def sequence_prime_sum(
    spark: SparkSession, data_dir: str, max_prime: int = 9
) -> DataFrame:
    """Sum the prime values in each sequence (single-digit primes by default)."""
    return sequences.sequence_prime_sum(Feeds(spark, data_dir).seqs, max_prime)


def sequence_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum of each sequence."""
    return sequences.sequence_extremes(Feeds(spark, data_dir).seqs)


def sequence_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent value in each sequence and its count."""
    return sequences.sequence_mode(Feeds(spark, data_dir).seqs)


def sequence_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the values of each sequence in ascending order."""
    return sequences.sequence_sort(Feeds(spark, data_dir).seqs)


def sequence_delete_at(spark: SparkSession, data_dir: str, index: int = 3) -> DataFrame:
    """Delete the element at ``index`` from each sequence."""
    return sequences.sequence_delete_at(Feeds(spark, data_dir).seqs, index)


def sequence_insert_at(
    spark: SparkSession, data_dir: str, index: int = 3, element: int = 7
) -> DataFrame:
    """Insert ``element`` before ``index`` in each sequence."""
    return sequences.sequence_insert_at(Feeds(spark, data_dir).seqs, index, element)


def sequence_delete_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the element at the index specified for each sequence in ``seq_edits``."""
    feeds = Feeds(spark, data_dir)
    return sequences.sequence_delete_each(feeds.seqs, feeds.edits)


def sequence_insert_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each element from ``seq_edits`` into its sequence, before the specified index."""
    feeds = Feeds(spark, data_dir)
    return sequences.sequence_insert_each(feeds.seqs, feeds.edits)
