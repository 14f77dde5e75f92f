"""Shared test helpers for writing small tables and comparing results regardless of row order."""

import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tillroll.crosscheck import duckdb_sql
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.tables import Table

Tables = Mapping[str, Sequence[tuple]]


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the declared schema of the raw table ``name``."""
    schema = to_arrow_schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_parquet_files(data_dir: Path | str, tables: Tables) -> str:
    """Append one Parquet file with the given rows to each named raw table."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Spark skips hidden files, so a running stream never reads a partially written file.
        pq.write_table(make_arrow_table(name, rows), table_dir / ".arriving")
        (table_dir / ".arriving").rename(table_dir / f"{uuid.uuid4()}.parquet")
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a canonical order, so results can be compared with ``==``."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()

    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [[value is None for value in row], floats_last]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as the DuckDB reference query ``name``."""
    expected = connect_duckdb(data_dir).sql(duckdb_sql(name)).to_arrow_table()
    actual_schema = result.schema.simpleString()
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert actual_schema == expected_schema, (actual_schema, expected_schema)
    assert_same_rows(result, zip(*expected.to_pydict().values(), strict=True))


class Stopped(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def fail_before_commit(table: str) -> Iterator[None]:
    """Make writes to ``table`` fail after the data files are written but before the commit."""
    original_publish = Table._publish

    def fail_or_publish(self: Table, commit, *args) -> None:
        if Path(self.path).name == table and commit.version > 0:
            raise Stopped(table)
        original_publish(self, commit, *args)

    with patch.object(Table, "_publish", fail_or_publish):
        yield


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
