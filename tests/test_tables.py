"""Tests for versioned tables: atomic writes, idempotent replays and no file deletion."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when

from tests.support import sorted_rows
from tillroll.sources.inputs import SchemaError
from tillroll.sources.tables import Table, store_tables

TABLE_SCHEMA = "name string, amount int"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), TABLE_SCHEMA).coalesce(2)


@pytest.fixture
def table(spark, tmp_path, rows) -> Table:
    return Table(spark, str(tmp_path / "stock")).create(rows().schema)


def fail_on_negative_amount(rows: DataFrame) -> DataFrame:
    amount = col("amount")
    return rows.withColumn(
        "amount", when(amount < 0, raise_error("stop")).otherwise(amount)
    )


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("name", "string"), ("amount", "int")]
    assert sorted_rows(table.read()) == []


def test_append_adds_rows_and_replace_overwrites(table, rows):
    table.append(rows(("a", 1)))
    assert sorted_rows(table.append(rows(("a", 1), ("b", 2)))) == [("a", 1), ("b", 2)]
    snapshot_df = table.create(rows().schema).read()
    table.replace(rows(("c", 3)))
    assert sorted_rows(snapshot_df) == [("a", 1), ("a", 1), ("b", 2)]
    assert sorted_rows(table.read()) == [("c", 3)]


def test_direct_parquet_read_fails_instead_of_returning_stale_rows(spark, table, rows):
    table.replace(rows(("a", 1)))
    table.replace(rows(("a", 1)))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.path)


def test_filtered_read_returns_only_latest_state(table, rows):
    table.upsert(rows(("a", 1), ("b", 1), ("c", 1), ("d", 1)), ["name"])
    table.upsert(rows(("a", 2), ("b", 0)), ["name"], delete_where=col("amount") == 0)
    keys_df = rows(("a", 0), ("b", 0), ("d", 0), (None, 0)).select("name")
    assert sorted_rows(table.lookup(keys_df)) == [("a", 2), ("d", 1)]
    assert sorted_rows(table.lookup(keys_df.limit(0))) == []
    assert sorted_rows(table.read(lambda df: df.filter("amount = 1"))) == [
        ("c", 1),
        ("d", 1),
    ]


def test_labelled_write_is_idempotent_after_compaction(table, rows):
    label = "loads/2021.03: north"
    table.append(rows(("a", 1)), label)
    table.compact()
    assert sorted_rows(table.append(rows(("a", 1)), label)) == [("a", 1)]
    assert sorted_rows(table.read()) == [("a", 1)]


def test_append_rejects_schema_mismatch(table, rows):
    with pytest.raises(SchemaError, match="amount should be int but is bigint"):
        table.append(rows(("a", 1)).withColumn("amount", col("amount").cast("long")))


@pytest.mark.parametrize(
    "write", [Table.replace, Table.append, lambda table, df: table.upsert(df, ["name"])]
)
def test_failed_write_leaves_table_unchanged(table, rows, write):
    table.append(rows(("a", 5)))
    with pytest.raises(PySparkException, match="stop"):
        write(table, fail_on_negative_amount(rows(("b", 2), ("c", -1))))
    assert sorted_rows(table.read()) == [("a", 5)]
    table.append(rows(("d", 4)))
    assert sorted_rows(table.read()) == [("a", 5), ("d", 4)]


@pytest.mark.parametrize("compact_after", [2, 16])
def test_upserts_insert_update_and_delete(table, rows, monkeypatch, compact_after):
    monkeypatch.setattr("tillroll.sources.tables.COMPACT_AFTER", compact_after)

    def upsert(*changes: tuple) -> None:
        table.upsert(rows(*changes), ["name"], delete_where=col("amount") == 0)

    upsert(("a", 1), ("b", 1), (None, 1), ("z", 0))
    upsert(("a", 2), ("c", 2), (None, 2))
    upsert(("a", 3), ("b", 0), ("c", 0))
    assert sorted_rows(table.read()) == [("a", 3), (None, 2)]
    upsert(("b", 4))
    assert sorted_rows(table.read()) == [("a", 3), ("b", 4), (None, 2)]


def test_upsert_writes_only_changed_rows(spark, table, rows):
    table.replace(rows(*((str(i), i) for i in range(50))))
    table.upsert(rows(("7", 70)), ["name"])
    assert spark.read.parquet(f"{table.path}/_data/version=2").count() == 1
    assert table.read().count() == 50


def test_partitioned_table_preserves_column_order_types_and_nulls(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path), partition_by=["name"])
    assert sorted_rows(table.replace(rows())) == []
    table.append(rows(("01", 1), (None, 2)))
    assert sorted_rows(Table(spark, str(tmp_path)).read()) == [("01", 1), (None, 2)]


def test_read_partitions_prunes_unrelated_versions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), partition_by=["amount"]).create(rows().schema)
    for batch in ([("a", 1), ("b", 2)], [("c", 3)], [("d", -1)]):
        table.append(rows(*batch))
    pruned_df = table.read_partitions({2, -1})
    assert sorted_rows(pruned_df) == [("b", 2), ("d", -1)]
    assert not any("version=2" in path for path in pruned_df.inputFiles())
    assert sorted_rows(table.read_partitions(set())) == []


def test_obsolete_folders_are_listed_but_not_deleted(table, rows):
    unrelated_file = Path(table.path) / "notes.txt"
    unrelated_file.write_text("not ours")
    table.replace(rows(("a", 1)))
    table.replace(rows(("a", 2)))
    table.append(rows(("a", 3)))
    obsolete_dirs = list(map(Path, table.obsolete_folders()))
    assert [path.name for path in obsolete_dirs] == ["version=0", "version=1"]
    assert all(path.exists() for path in [*obsolete_dirs, unrelated_file])


def test_store_tables_propagates_write_failure(spark, tmp_path, rows):
    tables = {"good": rows(("a", 1)), "bad": fail_on_negative_amount(rows(("a", -1)))}
    with pytest.raises(PySparkException, match="stop"):
        store_tables(spark, str(tmp_path), tables)
    assert sorted_rows(Table(spark, str(tmp_path / "good")).read()) == [("a", 1)]
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "bad")).read()
