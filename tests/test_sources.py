"""Tests for schema-validating readers and the shared working directory."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import sorted_rows
from tillroll.sources import inputs
from tillroll.sources.inputs import RawTable, SchemaError, read_input
from tillroll.sources.workspace import materialize, make_scratch_path, get_shared_dir


class FakeSparkContext:
    def __init__(self, master: str):
        self.master = master
        self.folder = None

    def getCheckpointDir(self) -> str | None:
        return self.folder

    def setCheckpointDir(self, checkpoint_dir: str) -> None:
        self.folder = checkpoint_dir


def fake_session(master: str, **conf: str) -> SimpleNamespace:
    return SimpleNamespace(conf=conf, sparkContext=FakeSparkContext(master))


@pytest.mark.parametrize("read", [read_input, lambda *args: RawTable(*args).stream(1)])
def test_missing_and_mistyped_columns_raise_schema_error(spark, tmp_path, read):
    pq.write_table(
        pa.table({"product_id": [1], "price": ["8"]}), tmp_path / "menu.parquet"
    )
    expected_error = "product_name should be string but is missing; price should be int but is string"
    with pytest.raises(SchemaError, match=expected_error):
        read(spark, str(tmp_path), "menu")


@pytest.mark.parametrize("without_a_job", [0, 32])
@pytest.mark.parametrize("last", [{}, {"value": ["3"]}, {"value": [3]}])
def test_validates_schema_of_every_file(
    spark, tmp_path, monkeypatch, without_a_job, last
):
    monkeypatch.setattr(inputs, "FOOTERS_WITHOUT_A_JOB", without_a_job)
    table_dir = tmp_path / "raw data" / "seq_values.parquet"
    table_dir.mkdir(parents=True)
    for index, value_column in enumerate([{"value": [3]}, {"value": [3]}, last]):
        arrow_table = pa.table({"seq_id": [1], "pos": [index]} | value_column)
        pq.write_table(arrow_table, table_dir / f"{index}.parquet")
    if last == {"value": [3]}:
        assert read_input(spark, str(table_dir.parent), "seq_values").count() == 3
    else:
        with pytest.raises(SchemaError, match="2.parquet: value should be bigint"):
            read_input(spark, str(table_dir.parent), "seq_values")


def test_ignores_column_order_and_extra_columns(spark, tmp_path):
    arrow_table = pa.table({"value": [3], "note": ["x"], "pos": [2], "seq_id": [1]})
    pq.write_table(arrow_table, tmp_path / "seq_values.parquet")
    assert sorted_rows(read_input(spark, str(tmp_path), "seq_values")) == [(1, 2, 3)]


def test_shared_dir_comes_from_session_config():
    session = fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_dir(session) == "hdfs:///shared"
    assert make_scratch_path(session, "report").startswith("hdfs:///shared/")
    assert make_scratch_path(session, "report") != make_scratch_path(session, "report")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_session(master))


def test_local_session_reuses_one_temp_dir():
    session = fake_session("local[2]")
    assert (
        get_shared_dir(session)
        == get_shared_dir(session)
        == session.sparkContext.folder
    )


def test_materialized_rows_are_read_from_shared_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
