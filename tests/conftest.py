from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.odd_rows import make_edge_case_tables
from tests.support import append_parquet_files, make_arrow_table
from tillroll.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with DST transitions, which must not affect wall-clock timestamps.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def raw(spark: SparkSession) -> Callable[[str, Sequence[tuple]], DataFrame]:
    """Return a factory that builds a raw DataFrame from a table name and rows."""
    return lambda name, rows: spark.createDataFrame(
        make_arrow_table(name, rows), SCHEMAS[name]
    )


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of a test."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with nulls, duplicates, ties and malformed text."""
    return append_parquet_files(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory in which every table is empty."""
    return append_parquet_files(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ())
    )


@pytest.fixture(scope="module")
def outcomes(request) -> Iterator[Callable[..., None]]:
    """Run a check concurrently for all selected cases of a test, reporting each separately.

    A single case is too small to use all available cores.
    """
    pool, futures = ThreadPoolExecutor(4), {}

    def run_check(test: pytest.Function, check: Callable[..., None]) -> None:
        for case in request.session.items:
            if case not in futures and getattr(case, "function", None) is test.function:
                futures[case] = pool.submit(check, **case.callspec.params)
        futures[test].result()

    yield run_check
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def written() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written to Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield written_dfs
