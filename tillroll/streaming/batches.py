"""Micro-batch execution of streaming queries with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.folders import HadoopDirectory
from tillroll.sources.inputs import RawTable
from tillroll.sources.tables import Table

FILES_PER_BATCH = 1000


class FeedStream:
    """A streaming query over one or more feeds in a data directory."""

    def __init__(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._files_per_batch = files_per_batch
        self._feeds: list[RawTable] = []

    def feed(self, table_name: str) -> DataFrame:
        """Register a raw table as a source and return it as a streaming DataFrame."""
        self._feeds.append(RawTable(self._spark, self._data_dir, table_name))
        return self._feeds[-1].stream(self._files_per_batch)

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_dir: str,
        table_name: str,
        interval: str | None,
        mode: str = "append",
    ) -> None:
        """Pass each micro-batch and its ID to ``process_batch``, which must be idempotent.

        ``table_name`` is the main table that ``process_batch`` writes in ``output_dir``. With an
        ``interval`` such as ``'1 minute'``, the query runs until stopped. Otherwise it processes
        the available files and returns. A file that fails schema validation stops the stream.
        """

        def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
            for feed in self._feeds:
                feed.read()
            process_batch(batch_df, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        query = (
            stream_df.writeStream.outputMode(mode)
            .option(
                "checkpointLocation",
                _resolve_checkpoint_dir(self._spark, output_dir, table_name),
            )
            .trigger(**trigger)
            .foreachBatch(validate_and_process)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def format_batch_label(batch_id: int) -> str:
    """Return the commit label that makes a batch's write idempotent on replay."""
    return f"batch-{batch_id}"


def _resolve_checkpoint_dir(
    spark: SparkSession, output_dir: str, table_name: str
) -> str:
    """Return the checkpoint directory for the stream that writes ``table_name``.

    Only the checkpoint records which files have been ingested. Without it, batch IDs would restart
    at 0 and be mistaken for replays, so this raises if the table has writes but no checkpoint.
    """
    checkpoint_dir = f"{output_dir}/_checkpoints/{table_name}"
    if not (
        HadoopDirectory(spark, checkpoint_dir).names()
        or Table(spark, f"{output_dir}/{table_name}").is_new()
    ):
        raise FileNotFoundError(
            f"{output_dir}/{table_name} has been written to, but there is no checkpoint at {checkpoint_dir}. "
            "Restore it, or start over in a new output folder."
        )
    return checkpoint_dir
