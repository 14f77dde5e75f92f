"""Test that the Jaccard similarity join matches brute force without comparing all pairs."""

from random import Random

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_documents_df,
    make_prose,
    split,
    add_dirty_data,
    words,
)
from tests.support import sorted_rows
from tillroll.llm import queries
from tillroll.llm.jaccard import SimilarityConfig, cluster_near_duplicates
from tillroll.llm.scratch import ScratchDir


def make_similar_texts() -> dict[int, str | None]:
    rng = Random(1)
    texts = [make_prose(n, 60) for n in range(15)]
    for cluster in range(4):
        for variant in range(18):
            edited = words(("family", cluster), 50 + 40 * cluster)
            for _ in range(rng.randint(0, 2 + cluster)):
                edited[rng.randrange(len(edited))] = f"edit{variant % 3}"
            texts.append(" ".join(edited))
    # Add a transitive chain with disjoint endpoints, and texts dominated by one shared passage.
    texts += [" ".join(words("chain", 200)[n : n + 64]) for n in range(0, 90, 6)]
    texts += [make_prose("passage", 60) + " " + make_prose(n, 3 * n) for n in range(14)]
    # Boundary cases: sharing 4/5 shingles meets the threshold exactly, while 7/9 falls below it.
    texts += [
        "a b c d e f g h",
        "A b c d e f g h i",
        make_prose("edge", 11),
        make_prose("edge", 13),
    ]
    rng.shuffle(texts)
    return EDGE_CASE_TEXTS | dict(enumerate(texts))


def brute_force_clusters(texts: dict, similarity: SimilarityConfig) -> list[tuple]:
    size, shingles = similarity.shingle_words, {}
    for doc_id, text in texts.items():
        tokens = split(text, lower=True)
        starts = range(max(len(tokens) - size + 1, 1) if tokens else 0)
        shingles[doc_id] = {tuple(tokens[i : i + size]) for i in starts}
    neighbors = {
        a: [
            b
            for b, y in shingles.items()
            if x and 100 * len(x & y) >= similarity.percent * len(x | y)
        ]
        for a, x in shingles.items()
    }
    component_ids = {doc_id: doc_id for doc_id in texts}
    for _ in texts:
        component_ids = {
            a: min(component_ids[b] for b in [a, *neighbors[a]]) for a in texts
        }
    return [
        (a, len(shingles[a]), component_ids[a], max(len(neighbors[a]) - 1, 0))
        for a in texts
    ]


def test_query_matches_reference_sql_and_brute_force(spark, data_folder):
    texts = make_similar_texts()
    data_dir = data_folder(
        documents=add_dirty_data(make_documents_df(spark, texts.items()))
    )
    result_df = queries.near_duplicates(spark, data_dir)
    expected = [row[:3] for row in brute_force_clusters(texts, SimilarityConfig())]
    assert (
        sorted_rows(result_df)
        == sorted_rows(expected)
        == sorted_rows(run_reference_sql("near_duplicates", texts))
    )


@pytest.mark.parametrize(
    ("similarity", "count_links"),
    [(SimilarityConfig(), True), (SimilarityConfig(2, 55), False)],
)
def test_small_groups_and_blocks_preserve_all_edges(
    spark, small_blocks, similarity, count_links
):
    texts = make_similar_texts()
    result_df = cluster_near_duplicates(
        make_documents_df(spark, texts.items()), similarity, 4, count_links
    )
    expected = brute_force_clusters(texts, similarity)
    assert sorted_rows(result_df) == sorted_rows(
        row if count_links else row[:3] for row in expected
    )


def test_large_cluster_avoids_pairwise_group_comparisons(spark, monkeypatch):
    base_words = words("flood", 120)
    row_counts = []
    original_store = ScratchDir.store

    def store_and_count(scratch: ScratchDir, df):
        stored_df = original_store(scratch, df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(ScratchDir, "store", store_and_count)
    variants = [
        [*base_words[: n % 120], f"edit{n}", *base_words[n % 120 + 1 :]]
        for n in range(2000)
    ]
    result_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(map(" ".join, variants))), group_size=8
    )
    assert sorted_rows(result_df.groupBy("component_id").count()) == [(0, 2000)]
    assert max(row_counts) <= 3 * len(variants)


@pytest.mark.parametrize("settings", [(0, 80), (5, 0), (5, 101)])
def test_rejects_invalid_similarity_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(*settings)
