"""Count tokens per document in flat, unindexed token files.

Each file contains only fixed-width token ids, with an end-of-document id after each document.
Files are split into blocks that tasks search for that id independently. A document can span many
blocks, so a prefix scan gives each block the number of documents that ended before it and the end
position of the last one.
"""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    posexplode,
    when,
)

from tillroll.llm.scratch import ScratchDir
from tillroll.operators.relational import repeat_rows

_BLOCKS_PER_STRETCH = 1024


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of matching files without opening them."""
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    return reader.load(folder, pathGlobFilter=pattern).select("path", "length")


def document_lengths(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return each document's ``path``, ``ordinal``, ``start``, ``n_tokens`` and ``terminated``.

    ``files`` contains each file's ``path``, as reported by Spark, and ``length`` in bytes.
    ``dtype`` is the NumPy type of a token id. Positions are zero-based token offsets, and
    ``n_tokens`` excludes the separator.

    Consecutive separators delimit an empty document. Tokens after a file's last separator form a
    document with ``terminated`` set to false; trailing bytes too short for an id are ignored.
    Document length is unlimited, and files are deduplicated by path. Empty files, rows with a null
    path or length, and empty input produce no rows. Extra columns are ignored.
    """
    by_path = files.filter("path IS NOT NULL").groupBy("path")
    sizes = by_path.agg(expr(f"max(length) div {np.dtype(dtype).itemsize} AS size"))
    sizes = sizes.filter("size > 0").withColumn(
        "blocks", ceil(col("size") / block_tokens)
    )
    blocks = repeat_rows(sizes, "blocks").withColumnRenamed("copy", "block")
    # Each row represents megabytes of I/O, so row size must not determine the partition count.
    n_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks.repartition(n_partitions, "path", "block")

    with ScratchDir(files.sparkSession, "token-counts") as scratch:
        block_summaries = scratch.store(
            _find_document_ends(blocks, separator, np.dtype(dtype), block_tokens)
        )
        ends = block_summaries.join(
            _exclusive_prefix_scan(block_summaries), ["path", "block"]
        ).select(
            *("path", "size", "ended_before", "last_end_before"),
            posexplode(arrays_zip("ends", "gaps")).alias("number", "document"),
        )
        end = col("document.ends")
        is_first_in_block = col("number") == 0
        cross_block_length = end - col("last_end_before") - 1
        n_tokens = when(is_first_in_block, cross_block_length).otherwise(
            col("document.gaps")
        )
        documents = ends.select(
            "path",
            (col("ended_before") + col("number")).alias("ordinal"),
            (end - n_tokens).alias("start"),
            n_tokens.alias("n_tokens"),
            (end < col("size")).alias("terminated"),
        )
        return scratch.keep(documents)


def _find_document_ends(
    blocks: DataFrame, separator: int, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Return document end offsets and the token counts between them, per block that has any."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            start = block["block"] * block_tokens
            count = min(block_tokens, block["size"] - start)
            filesystem, path = FileSystem.from_uri(quote(block["path"], safe="/:@"))
            with filesystem.open_input_file(path) as file:
                content = file.read_at(count * dtype.itemsize, start * dtype.itemsize)
            tokens = np.frombuffer(content, dtype, count)
            ends = start + np.flatnonzero(tokens == separator)
            if start + count == block["size"] and tokens[-1] != separator:
                ends = np.append(ends, block["size"])
            if len(ends):
                gaps = np.diff(ends, prepend=start - 1) - 1
                summary = {
                    "ended": len(ends),
                    "last_end": ends[-1],
                    "ends": ends,
                    "gaps": gaps,
                }
                yield pa.RecordBatch.from_pylist([block | summary])

    schema = "path string, size long, block long, ended long, last_end long"
    schema += ", ends array<long>, gaps array<long>"
    return blocks.select("path", "size", "block").mapInArrow(scan_blocks, schema)


def _exclusive_prefix_scan(block_summaries: DataFrame) -> DataFrame:
    """Run an exclusive prefix scan per file, in two levels so no task handles all its blocks."""

    def scan(window: WindowSpec) -> tuple[Column, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        n_ended = F.sum("ended").over(preceding)
        last_end = F.max("last_end").over(preceding)
        return coalesce(n_ended, lit(0)), coalesce(last_end, lit(-1))

    block_group = expr(f"block div {_BLOCKS_PER_STRETCH} AS stretch")
    blocks = block_summaries.select("path", block_group, "block", "ended", "last_end")
    group_totals = blocks.groupBy("path", "stretch").agg(
        F.sum("ended").alias("ended"), F.max("last_end").alias("last_end")
    )
    n_ended, last_end = scan(Window.partitionBy("path").orderBy("stretch"))
    group_offsets = group_totals.select(
        "path", "stretch", n_ended.alias("carry"), last_end.alias("carry_end")
    )
    n_ended, last_end = scan(Window.partitionBy("path", "stretch").orderBy("block"))
    return blocks.join(group_offsets, ["path", "stretch"]).select(
        *("path", "block"),
        (col("carry") + n_ended).alias("ended_before"),
        greatest("carry_end", last_end).alias("last_end_before"),
    )
