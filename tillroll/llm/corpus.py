"""Document normalisation and block-wise processing shared by all operators."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)

from tillroll.llm.arrays import find_runs

# Approximate amount of text a task processes at once, which bounds its intermediate arrays.
BLOCK_BYTES = 3 << 20
# Per-document overhead added to the text size, so that a block has fewer than 2**16 documents.
ROW_BYTES = 64


@dataclass(frozen=True)
class Corpus:
    """Documents with a unique ``doc_id``, and their measured size in bytes."""

    docs: DataFrame
    size: int

    @classmethod
    def of(cls, docs: DataFrame, *columns: str | Column) -> Self:
        """Build a corpus from ``docs``, selecting only ``doc_id``, ``text`` and ``columns``.

        Rows with a null ``doc_id`` cannot be referenced and are dropped. The rest are
        deduplicated by ``doc_id``, keeping the row whose text sorts last.
        """
        df = docs.select(
            col("doc_id").cast("long"), col("text").cast("string"), *columns
        )
        df = df.filter(col("doc_id").isNotNull())
        row_size = coalesce(octet_length("text"), lit(0)) + ROW_BYTES
        sizes_df = df.select(
            "doc_id", row_size.alias("size"), spark_partition_id().alias("task")
        )
        doc_stats_df = sizes_df.groupBy("doc_id").agg(
            count("*").alias("rows"),
            F.max("size").alias("size"),
            F.max("task").alias("task"),
        )
        totals_df = doc_stats_df.agg(
            F.max("rows"), F.sum("size"), approx_count_distinct("task", 0.2)
        )
        max_rows_per_id, size, num_partitions = totals_df.first()
        if max_rows_per_id and max_rows_per_id > 1:
            max_row = F.max(struct(*df.columns[1:])).alias("last")
            df = df.groupBy("doc_id").agg(max_row).select("doc_id", "last.*")
        corpus = cls(df, size or 0)
        # Without repartitioning, unsplittable files would leave most cores idle on every scan.
        parallelism = min(
            docs.sparkSession.sparkContext.defaultParallelism, corpus.pieces()
        )
        return (
            cls(df.repartition(parallelism, "doc_id"), size)
            if 0 < 3 * num_partitions < parallelism
            else corpus
        )

    def pieces(self, blocks_each: int = 1) -> int:
        """Return how many chunks of ``blocks_each`` blocks the corpus splits into (at least 1)."""
        return max(1, math.ceil(self.size / (blocks_each * BLOCK_BYTES)))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into blocks of whole documents, each about ``BLOCK_BYTES`` or less."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        for offset, length in zip(
            *find_runs(np.cumsum(row_sizes) // BLOCK_BYTES), strict=True
        ):
            yield batch.slice(offset, length)


def map_blocks(
    docs: DataFrame, transform: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Apply ``transform`` to each block of ``docs`` without a shuffle."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield from (batch for batch in transform(block).to_batches() if len(batch))

    return docs.mapInArrow(process_partition, schema)
