"""Test budget allocation by weight and available tokens, and seeded per-epoch sampling."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, expr, lit

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    split,
    add_dirty_data,
)
from tests.support import sorted_rows
from tillroll.llm.mixing import (
    LEVELS,
    MixtureConfig,
    allocate_leaf_budgets,
    mix_sources,
)

WEIGHTS = {"domain": {"web": 3, "spam": 0}, "lang": {"en": 2}}


@pytest.mark.parametrize(
    ("stocks", "budgets"),
    [
        ((900, 900, 900, 900), (300, 300, 300, 300)),
        (
            (50, 900, 900, 900),
            (100, 500, 300, 300),
        ),  # shortfall reallocated to the sibling source
        ((50, 100, 900, 900), (100, 200, 600, 300)),  # then to the sibling language
        (
            (50, 100, 150, 250),
            (100, 200, 300, 500),
        ),  # then to the other domain, up to its capacity
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, stocks, budgets):
    leaf_keys = [
        ("web", "en", "a"),
        ("web", "en", "b"),
        ("web", None, "c"),
        (None, "en", "d"),
    ]
    columns = [*zip(*leaf_keys, ("spam", "en", "e")), (*stocks, 900)]
    leaves_df = spark.createDataFrame(pa.table(columns, [*LEVELS, "stock"]))
    result_df = allocate_leaf_budgets(
        leaves_df, MixtureConfig(WEIGHTS, tokens=1200, max_epochs=2)
    )
    assert sorted_rows(result_df.select("source", "budget")) == [
        *zip("abcde", (*budgets, 0))
    ]


def test_fills_each_leaf_budget_in_seeded_epoch_order(spark):
    rows = [
        (n, make_prose(n, 5 + n % 30), "en", "small" if n < 12 else "large")
        for n in range(200)
    ]
    rows += [(n, text, "en", None) for n, text in EDGE_CASE_TEXTS.items()]
    docs = make_documents_df(spark, rows)
    mixture_df = mix_sources(
        add_dirty_data(docs).withColumn("domain", lit(None)),
        MixtureConfig(tokens=900, seed=5),
    )

    candidates_df = docs.withColumn("epoch", explode(lit([0, 1, 2, 3])))
    candidates_df = candidates_df.orderBy(
        "epoch", expr("shiftrightunsigned(xxhash64(5, epoch, doc_id), 32)")
    )
    tokens_used, expected = Counter(), []
    for doc_id, text, source, epoch in candidates_df.select(
        "doc_id", "text", "source", "epoch"
    ).collect():
        if tokens_taken := min(n_tokens := len(split(text)), 300 - tokens_used[source]):
            expected.append(
                (
                    doc_id,
                    None,
                    "en",
                    source,
                    epoch,
                    tokens_used[source],
                    n_tokens,
                    tokens_taken,
                )
            )
            tokens_used[source] += tokens_taken
    assert sorted_rows(mixture_df) == sorted_rows(expected)
    assert {row[4] for row in expected if row[3] == "small"} == {0, 1, 2}


@pytest.mark.parametrize("weights", [{"topic": {}}, {"lang": {"en": -1}}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixtureConfig(weights)
