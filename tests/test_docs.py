"""Check that the query documentation matches each query's output schema."""

import re
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support import connect_duckdb
from tillroll.catalog import PLANS
from tillroll.crosscheck import duckdb_sql, sql_files

SECTIONS = (
    (Path(__file__).parent.parent / "docs" / "queries.md")
    .read_text()
    .split("\n### ")[1:]
)
DOCUMENTED_COLUMNS = {
    section.split()[0]: re.findall(r"`(\w+) ([^`]+)`", section) for section in SECTIONS
}


def test_every_query_is_documented():
    assert set(DOCUMENTED_COLUMNS) == set(PLANS)


@pytest.mark.parametrize("name", PLANS)
def test_documented_columns_match_output_schema(spark, empty_dir, name):
    if name in sql_files():
        # The DuckDB schema is faster to get, and the cross-checks verify that the query matches it.
        table = connect_duckdb(empty_dir).sql(duckdb_sql(name)).to_arrow_table()
        schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    else:
        schema = PLANS[name](spark, empty_dir).schema
    assert DOCUMENTED_COLUMNS[name] == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
