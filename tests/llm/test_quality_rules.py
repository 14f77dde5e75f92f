"""Test text statistics against reference SQL, and outlier detection on heavily polluted data."""

import re

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_documents_df,
    make_prose,
    add_dirty_data,
    words,
)
from tests.plans import get_physical_plan
from tests.support import sorted_rows
from tillroll.llm import quality_rules


def make_uppercase_text(seed: int) -> str:
    return "!! ".join(words(seed, 80)).upper()


def menu(seed: int) -> str:
    return " | ".join(words(seed, 60))


CLEAN = range(60)
JUNK = range(60, 90)
TABLES = range(100, 160)
TIED = range(200, 260)
ROWS = [
    *(
        (n, make_prose(n, 40 + 9 * n) + ".\n" + make_prose((n, "end"), 9), "en", "web")
        for n in CLEAN
    ),
    *((n, menu(n) if n % 6 else make_uppercase_text(n), "en", "web") for n in JUNK),
    *((n, menu(n), "de", "tables") for n in TABLES),
    *((n, make_prose("tie", 50), "en", None) for n in TIED),
    (300, make_prose(300, 70), "en", "rare"),
    (301, menu(301), "en", "rare"),
    (
        302,
        "same line\n \n \nsame line\nsame line \n" + "a b c d e f g h i, " * 2,
        "en",
        "web",
    ),
    (
        303,
        make_prose(303, 15) + " - " + make_prose(-303, 69) + " " + make_prose(303, 15),
        "en",
        "web",
    ),
    (
        304,
        make_prose(304, 15) + " - " + make_prose(-304, 68) + " " + make_prose(304, 15),
        "en",
        "web",
    ),
    *EDGE_CASE_TEXTS.items(),
]


@pytest.fixture(scope="module")
def verdicts(spark) -> dict:
    rows = quality_rules.evaluate_quality(
        add_dirty_data(make_documents_df(spark, ROWS))
    ).collect()
    assert len(rows) == len(ROWS)
    return {row.doc_id: row for row in rows}


def test_text_statistics_match_reference_sql(verdicts):
    expected = run_reference_sql("text_statistics", dict(row[:2] for row in ROWS))
    assert sorted_rows(row[:7] for row in verdicts.values()) == sorted_rows(expected)
    assert (verdicts[303].base_failed, verdicts[304].base_failed) == (False, True)


def test_rejects_documents_that_fail_base_rules(verdicts):
    failed_rows = [row for row in verdicts.values() if row.base_failed]
    assert {(row.kept, row.distance) for row in failed_rows} == {(False, None)}


def test_detects_outliers_that_make_up_a_third_of_a_source(verdicts):
    assert [n for n in [*CLEAN, *JUNK] if verdicts[n].kept] == [*CLEAN]


def test_uses_per_cohort_baseline_even_with_zero_variance(verdicts):
    assert all(verdicts[n].kept for n in [*TABLES, *TIED])


def test_small_cohort_falls_back_to_broader_baseline(verdicts):
    assert [verdicts[n].kept for n in (300, 301, -1)] == [True, False, True]


def test_single_document_is_kept_and_plans_have_no_python_udfs(spark, written):
    result_df = quality_rules.evaluate_quality(
        make_documents_df(spark, [(1, make_prose(1, 30))])
    )
    assert sorted_rows(result_df.select("kept")) == [(True,)]
    assert not re.search(
        "Python|Pandas|InArrow", "".join(map(get_physical_plan, written))
    )


def test_matrix_inversion_matches_numpy(spark):
    factor = np.random.default_rng(0).normal(size=(len(quality_rules.FEATURES), 9))
    matrix = factor @ factor.T
    sql_literals = ", ".join(f"{value}D" for value in matrix.ravel())
    inverse_col = quality_rules._invert_matrix(f"array({sql_literals})")
    ((inverse, log_det),) = spark.range(1).select(inverse_col).first()
    assert inverse == pytest.approx(np.linalg.inv(matrix).ravel())
    assert log_det == pytest.approx(np.linalg.slogdet(matrix).logabsdet)


def test_chi_squared_quantile_approximates_tabulated_value():
    assert quality_rules.chi_squared_quantile(0.999, 6) == pytest.approx(
        22.458, rel=0.02
    )
