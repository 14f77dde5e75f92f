"""Schema-validating readers for the raw tables.

Table ``NAME`` is stored in the data directory as ``NAME.parquet``, either a single Parquet file or
a directory of them.
"""

import math
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.schemas import SCHEMAS

# Read up to this many Parquet footers on the driver, which is faster than launching a Spark job.
FOOTERS_WITHOUT_A_JOB = 32
_FOOTERS_PER_TASK = 256


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def check_schema(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise :class:`SchemaError` listing any expected columns that are missing or mistyped."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


class RawTable:
    """Reader for one raw table. Undeclared data and partition columns are ignored."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self._spark = spark
        self._path = f"{data_dir}/{name}.parquet"
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        self._pattern = f"{data_dir}/{{{name}.parquet}}"
        self._schema = SCHEMAS[name]
        self._checked: set[str] = set()

    def read(self) -> DataFrame:
        """Read the table's current files, raising :class:`SchemaError` on any schema mismatch.

        Spark alone inspects only one file and fills columns missing from the others with nulls.
        Each file is validated once, by the first call that discovers it.
        """
        df = self._spark.read.schema(self._schema).parquet(self._path)
        new_files = sorted(set(df.inputFiles()) - self._checked)
        for file in map(unquote, _select_one_file_per_schema(self._spark, new_files)):
            options = {"basePath": self._path} if self._has_column_in_path(file) else {}
            check_schema(
                file,
                self._spark.read.options(**options).parquet(file).schema,
                self._schema,
            )
        self._checked.update(new_files)
        return df.select(self._schema.names)

    def stream(self, files_per_batch: int) -> DataFrame:
        """Read the table as a file stream. Its directory may initially be empty."""
        self.read()
        # By default, Spark skips files more than a week older than the newest one.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        reader = self._spark.readStream.schema(self._schema).options(**options)
        if any(map(self._has_column_in_path, self._checked)):
            return reader.parquet(self._path).select(self._schema.names)
        # Treat partitions on undeclared columns as plain directories, even if they appear later.
        return reader.parquet(self._pattern, recursiveFileLookup=True)

    def _has_column_in_path(self, file: str) -> bool:
        return any(f"/{name}=" in file for name in self._schema.names)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema after validating all its files."""
    return RawTable(spark, data_dir, name).read()


def _select_one_file_per_schema(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """Return one file for each distinct Parquet schema in ``files``.

    The functions that run in tasks are nested so that they are pickled by value and executors
    do not need this package installed.
    """

    def read_fingerprint(file: str) -> str:
        try:
            filesystem, path = FileSystem.from_uri(file)
            columns = pq.read_metadata(path, filesystem=filesystem).schema
        except (pa.ArrowException, OSError):
            # PyArrow cannot read this file. Use its path as a unique fingerprint so Spark tries it.
            return file
        return repr([(c.path, c.physical_type, str(c.logical_type)) for c in columns])

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "layout", pa.array(map(read_fingerprint, batch["file"].to_pylist()))
            )

    if len(files) <= FOOTERS_WITHOUT_A_JOB:
        return list({read_fingerprint(file): file for file in files}.values())
    files_df = spark.createDataFrame(pa.table({"file": files}))
    files_df = files_df.repartition(math.ceil(len(files) / _FOOTERS_PER_TASK))
    fingerprints_df = files_df.mapInArrow(
        add_fingerprints, "file string, layout string"
    )
    return [
        file
        for _, file in fingerprints_df.groupBy("layout").agg(F.min("file")).collect()
    ]
