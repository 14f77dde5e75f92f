"""Versioned Parquet tables with atomic writes.

Spark's ``overwrite`` deletes a table before its replacement exists, and ``append`` duplicates rows
when a job is rerun. To avoid both, each write goes to its own directory and becomes visible only
once a commit marker containing its schema is published::

    ratings/_data/version=1/part-....parquet
    ratings/_data/version=2/part-....parquet
    ratings/_commits/1.replace
    ratings/_commits/2.append.batch-7

The current snapshot is the latest ``replace`` plus all later commits. Nothing is overwritten or
deleted, so an interrupted job leaves the previous snapshot readable. Concurrent writers to a table
are not supported.

Parquet readers skip names that start with an underscore, so reading the table directory directly
fails with no files found instead of returning a mix of replaced and current rows.
"""

from collections.abc import Callable, Mapping, Sequence, Set
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import NamedTuple, Self
from urllib.parse import quote, unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from tillroll.sources.folders import HadoopDirectory
from tillroll.sources.inputs import check_schema

COMPACT_AFTER = 16

_DELETED_COLUMN = "_deleted"
_VERSION = "version"
_COMMITS_DIR = "_commits"
_DATA_DIR = "_data"

RowFilter = Callable[[DataFrame], DataFrame]


class _Commit(NamedTuple):
    version: int
    mode: str
    label: str = ""

    @classmethod
    def from_marker(cls, filename: str) -> Self:
        version, *rest = filename.split(".", 2)
        return cls(int(version), *map(unquote, rest))

    @property
    def marker(self) -> str:
        label_suffix = f".{quote(self.label, safe='')}" if self.label else ""
        return f"{_COMMITS_DIR}/{self.version}.{self.mode}{label_suffix}"

    @property
    def folder(self) -> str:
        return f"{_DATA_DIR}/{_VERSION}={self.version}"


_INITIAL_COMMIT = _Commit(0, "replace")


class Table:
    """A versioned Parquet table stored at ``path``.

    A write's ``label`` is an idempotency key: it commits at most once, so batch replays are safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._folder = HadoopDirectory(spark, path)
        self._partitions = cache(
            lambda version_dir: set(self._folder.names(version_dir))
        )

    def create(self, schema: StructType) -> Self:
        """Create an empty table if it does not exist."""
        if not self._commits():
            self._publish(_INITIAL_COMMIT, schema)
        return self

    def is_new(self) -> bool:
        """Return True if nothing has been written since the table was created."""
        return self._live() == [_INITIAL_COMMIT]

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Replace the table's contents with ``df`` and read back the written rows."""
        return self._write(df, "replace", label)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df`` to an existing table and read back only the appended rows."""
        schema = self._schema(self._live()[0])
        check_schema(self.path, df.schema, schema)
        return self._write(df.select(schema.names), "append", label)

    def upsert(
        self,
        changes_df: DataFrame,
        key: Sequence[str],
        label: str = "",
        delete_where: Column | bool = False,
    ) -> None:
        """Insert or update one row per ``key``; rows matching ``delete_where`` delete their key.

        Only the changes are written, and they are merged on read. After ``COMPACT_AFTER`` change
        sets, the table is compacted into a single version, sorted by key so that :meth:`lookup`
        can skip most of the data.
        """
        live_commits = self._live()
        schema = self._schema(live_commits[0])
        check_schema(self.path, changes_df.schema, schema)
        is_deleted = lit(delete_where).eqNullSafe(True)
        if live_commits == [_INITIAL_COMMIT]:
            inserts_df = changes_df.filter(~is_deleted).select(schema.names)
            self.replace(inserts_df.sortWithinPartitions(*key), label)
            return
        self._write(
            changes_df.select(*schema.names, is_deleted.alias(_DELETED_COLUMN)),
            "upsert",
            label,
            key,
        )
        if len(live_commits) >= COMPACT_AFTER:
            self.replace(self.read().orderBy(*key))

    def compact(self) -> None:
        """Rewrite the table as a single version with the same rows."""
        self.replace(self.read())

    def read(self, row_filter: RowFilter = lambda df: df) -> DataFrame:
        """Return the current snapshot, which is unaffected by later writes.

        ``row_filter`` must evaluate each row independently. It is applied before pending changes
        are merged into the base rows, so excluded base rows are never shuffled.
        """
        commits = self._live()
        if commits == [_INITIAL_COMMIT]:
            # limit(0) tells the optimizer that the table is empty, so it can eliminate joins to it.
            return self._scan(commits).drop(_VERSION).limit(0)
        first_upsert = next(
            (i for i, c in enumerate(commits) if c.mode == "upsert"), len(commits)
        )
        base_df = row_filter(self._scan(commits[:first_upsert]).drop(_VERSION))
        if first_upsert == len(commits):
            return base_df
        key = self._folder.read_json(commits[first_upsert].marker)["key"]
        return _apply_changes(
            base_df, self._scan(commits[first_upsert:]), key, row_filter
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, a single column of distinct, non-null keys.

        The min/max key range is pushed down to the Parquet scan.
        """
        if self.is_new():
            return self.read()
        (key_col,) = keys_df.columns
        in_range = col(key_col).between(
            *keys_df.agg(F.min(key_col), F.max(key_col)).first()
        )
        return self.read(
            lambda df: df.filter(in_range).join(keys_df, key_col, "left_semi")
        )

    def read_partitions(self, values: Set[int]) -> DataFrame:
        """Read the rows whose first partition column is in ``values``.

        The table must have no upserts. Unlike a filter on :meth:`read`, this avoids listing the
        files of appended versions that contain none of the requested partitions.
        """
        column = self.partition_by[0]
        partition_dirs = {f"{column}={value}" for value in values}
        base, *appends = self._live()
        matching = [c for c in appends if partition_dirs & self._partitions(c.folder)]
        return (
            self._scan([base, *matching])
            .drop(_VERSION)
            .filter(col(column).isin(*values))
        )

    def obsolete_folders(self) -> list[str]:
        """List superseded or abandoned version directories that can be cleaned up."""
        live_versions = {commit.version for commit in self._live()}
        return [
            f"{self.path}/{_DATA_DIR}/{_VERSION}={version}"
            for version in sorted(self._versions())
            if version not in live_versions and version < max(live_versions)
        ]

    def _write(
        self, df: DataFrame, mode: str, label: str, key: Sequence[str] = ()
    ) -> DataFrame:
        commit = next((c for c in self._commits() if label and c.label == label), None)
        if commit is None:
            commit = _Commit(max(self._versions(), default=0) + 1, mode, label)
            df.write.partitionBy(self.partition_by).parquet(
                f"{self.path}/{commit.folder}"
            )
            self._publish(commit, df.schema, key)
        return self._scan([commit]).drop(_VERSION)

    def _publish(
        self, commit: _Commit, schema: StructType, key: Sequence[str] = ()
    ) -> None:
        temp_marker = f"{commit.folder}/_marker"
        self._folder.write_json(
            temp_marker, {"schema": schema.jsonValue(), "key": list(key)}
        )
        self._folder.rename(temp_marker, commit.marker)

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = self._schema(commits[0]).add(_VERSION, "long")
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{_DATA_DIR}"
        )
        return reader.parquet(*(f"{self.path}/{c.folder}" for c in commits)).select(
            schema.names
        )

    def _schema(self, commit: _Commit) -> StructType:
        return StructType.fromJson(self._folder.read_json(commit.marker)["schema"])

    def _versions(self) -> list[int]:
        prefix = f"{_VERSION}="
        names = self._folder.names(_DATA_DIR)
        return [
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        ]

    def _commits(self) -> list[_Commit]:
        return sorted(map(_Commit.from_marker, self._folder.names(_COMMITS_DIR)))

    def _live(self) -> list[_Commit]:
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"No table is stored at {self.path}")
        last_replace = max(
            i for i, commit in enumerate(commits) if commit.mode == "replace"
        )
        return commits[last_replace:]


def _apply_changes(
    base_df: DataFrame, changes_df: DataFrame, key: Sequence[str], row_filter: RowFilter
) -> DataFrame:
    """Merge the latest change for each key into ``base_df``, including deletes."""
    latest_first = Window.partitionBy(*key).orderBy(desc(_VERSION))
    latest_df = changes_df.withColumn("_age", row_number().over(latest_first)).filter(
        "_age = 1"
    )
    join_condition = [base_df[name].eqNullSafe(changes_df[name]) for name in key]
    return base_df.join(changes_df, join_condition, "left_anti").unionByName(
        row_filter(
            latest_df.filter(~col(_DELETED_COLUMN).eqNullSafe(True)).select(
                base_df.columns
            )
        )
    )


def store_tables(
    spark: SparkSession,
    output_dir: str,
    tables: Mapping[str, DataFrame],
    max_workers: int = 8,
) -> dict[str, DataFrame]:
    """Write each DataFrame to the table ``output_dir/name`` and read them all back.

    Writes run concurrently so that one job's straggler tasks do not leave the cluster idle.
    """

    def write_table(name: str) -> DataFrame:
        return Table(spark, f"{output_dir}/{name}").replace(tables[name])

    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(write_table), name)
            for name in tables
        }
        try:
            return {name: future.result() for name, future in futures.items()}
        finally:
            pool.shutdown(cancel_futures=True)
