"""Test that repeated passages are removed from all but the first document containing them."""

from random import Random

import numpy as np

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_documents_df,
    make_prose,
    add_dirty_data,
    words,
)
from tests.support import sorted_rows
from tillroll.llm import queries, substrings
from tillroll.llm.substrings import remove_repeated_passages


def test_query_matches_reference_sql(spark, data_folder, small_blocks):
    rng, texts = Random(2), dict(EDGE_CASE_TEXTS)
    passages = [words(n, 60) for n in range(4)] + [
        ["again"] * 60,
        ["tick", "tock"] * 30,
    ]
    for doc_id in rng.sample(range(10**6), 120):
        tokens = []
        for passage in rng.choices(passages, k=rng.randint(0, 4)):
            start = rng.randrange(30)
            tokens += passage[start : start + rng.choice([12, 13, 14, 30])]
            tokens += words(rng.random(), rng.randint(0, 15))
        texts[doc_id] = "".join(
            word + rng.choice([" ", " ", "\n", "\t "]) for word in tokens
        )
    texts[10**7] = texts[-1]
    data_dir = data_folder(
        documents=add_dirty_data(make_documents_df(spark, texts.items()))
    )
    assert sorted_rows(queries.repeated_passages(spark, data_dir)) == sorted_rows(
        run_reference_sql("repeated_passages", texts)
    )


def test_preserves_whitespace_and_reports_span_sources(spark):
    rows = [
        (1, "x a b c d a b c", "en"),
        (2, " p\n\na  b c\td q\tr d a b\n", "de"),
        (3, None),
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), window=3, carry=["lang"]
    )
    assert sorted(result_df.collect()) == [
        (1, "x a b c d a b c", 8, 0, [], "en"),
        (2, " p\n\nq\tr", 10, 7, [(1, 4, 1, 1), (7, 3, 1, 4)], "de"),
        (3, None, 0, 0, [], None),
    ]


def test_hash_collision_does_not_remove_text(spark, monkeypatch):
    # Simulate the false-positive edge that a hash collision would produce.
    collision_edge_df = spark.sql(
        "SELECT 2L AS doc_id, 0L AS node, 1L AS source_id, 0L AS shift"
    )
    monkeypatch.setattr(substrings, "_repeated_edges", lambda *_: collision_edge_df)
    result_df = remove_repeated_passages(
        make_documents_df(spark, [(1, make_prose(1, 20)), (2, make_prose(2, 20))])
    )
    assert not np.any(result_df.select("n_removed").collect())
