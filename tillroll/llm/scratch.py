"""Job-scoped temporary storage for intermediate tables that must survive executor loss."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import corpus
from tillroll.sources.workspace import materialize, make_scratch_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class ScratchDir:
    """A new folder under ``spark.checkpoint.dir`` that lasts for a ``with`` block.

    Inside the block Spark frees a step's shuffle files as soon as its table is written, rather
    than at some later garbage collection. A job then needs the disk of its largest step, not of
    all its steps together. Spark also hands Python under one block of rows at a time, because a
    batch is held several times over in memory that lies outside the executor's heap.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._purpose = purpose
        self._folder = make_scratch_path(spark, f"{purpose}-steps")

    def __enter__(self) -> Self:
        overrides = {
            _SHUFFLE_CLEANUP_KEY: "true",
            _ARROW_BATCH_BYTES_KEY: str(corpus.BLOCK_BYTES * 9 // 10),
        }
        self._before = {key: self._spark.conf.get(key) for key in overrides}
        self._apply(overrides)
        return self

    def __exit__(self, *_: object) -> None:
        self._apply(self._before)
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        path.getFileSystem(hadoop_conf).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back. The files are deleted on context exit."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` like :meth:`store`, but keep it readable after the context exits."""
        return materialize(df, self._purpose)

    def _apply(self, settings: dict[str, str]) -> None:
        for key, value in settings.items():
            self._spark.conf.set(key, value)
