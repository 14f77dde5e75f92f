from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame

from tillroll.llm import corpus


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    """Reduce shuffle partitions so that scheduling empty tasks does not dominate small tests."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def small_blocks(monkeypatch) -> None:
    """Reduce the block size so that test data spans many blocks and shards, like a real corpus."""
    monkeypatch.setattr(corpus, "BLOCK_BYTES", 6000)


@pytest.fixture
def data_folder(tmp_path) -> Callable[..., str]:
    """Return a function that writes named tables to Parquet and returns their directory."""

    def write_tables(**tables: DataFrame) -> str:
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables
