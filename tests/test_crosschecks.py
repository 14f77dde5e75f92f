"""Check every query with an exact result against its DuckDB reference query."""

import pytest

from tests.support import assert_matches_sql, sample_dir
from tillroll.catalog import PLANS
from tillroll.crosscheck import sql_files


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", [name for name in PLANS if name in sql_files()])
def test_query_matches_reference_sql(
    request, outcomes, spark, odd_dir, empty_dir, tables, name
):
    data_dirs = {"sample": sample_dir("sf0.01"), "odd": odd_dir, "empty": empty_dir}

    def compare(tables: str, name: str) -> None:
        assert_matches_sql(
            PLANS[name](spark, data_dirs[tables]), name, data_dirs[tables]
        )

    outcomes(request.node, compare)
