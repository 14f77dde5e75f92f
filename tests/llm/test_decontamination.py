"""Test that verbatim and paraphrased benchmark items are detected without false positives."""

from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    add_dirty_data,
    words,
)
from tests.support import sorted_rows
from tillroll.llm.decontamination import (
    SearchConfig,
    find_benchmark_matches,
    common_subsequence_length,
)

BENCHMARK_SCHEMA = pa.schema(
    [("item_id", "int64"), ("text", "utf8"), ("answer", "utf8")]
)


def make_benchmark_df(spark, rows: list[tuple]):
    items = [dict(zip(BENCHMARK_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(items, BENCHMARK_SCHEMA))


def embed_in_prose(passage: str, seed: object) -> str:
    return f"{make_prose((seed, 1), Random(str(seed)).randrange(90))} {passage} {make_prose((seed, 2), 70)}"


def test_detects_matches_with_more_items_than_latent_dimensions(spark, small_blocks):
    items = {n: words(("item", n), 15 + n % 45) for n in range(300)}
    texts = {n: embed_in_prose(" ".join(item), n) for n, item in items.items()}
    for n, item in items.items():
        paraphrased = [
            f"other{n}" if i % 5 == 2 else word for i, word in enumerate(item)
        ]
        texts[1000 + n] = embed_in_prose(", ".join(paraphrased).upper(), -n)
        texts[2000 + n] = embed_in_prose(
            " ".join(sorted(item)) + " and " + " ".join(item[3:8]), n
        )
    items = make_benchmark_df(spark, [(n, " ".join(item)) for n, item in items.items()])
    matches_df = find_benchmark_matches(make_documents_df(spark, texts.items()), items)
    contaminated = matches_df.filter("contaminated").collect()

    assert all(
        [match.item_id for match in row.matches] == [row.doc_id % 1000]
        for row in contaminated
    )
    verbatim, paraphrased, shuffled = (
        [r for r in contaminated if r.doc_id // 1000 == k] for k in range(3)
    )
    assert [row.matches[0].overlap for row in verbatim] == [1] * 300
    assert len(paraphrased) >= 0.95 * 300
    assert shuffled == []


def test_handles_answers_long_items_and_dirty_data(spark):
    question = words("question", 20)
    long_item = words("long", 300)
    paraphrased = " ".join(
        "changed" if i % 5 < 2 else word for i, word in enumerate(question)
    )
    items = [
        (1, " ".join(question), "forty two"),
        (2, " ".join(long_item)),
        (None, make_prose("x", 20)),
    ]
    items += [*items, (3, None), (4, ""), (5, "one")]
    texts = EDGE_CASE_TEXTS | {
        -1: EDGE_CASE_TEXTS[-1] + " " + make_prose("x", 20),
        1: embed_in_prose(f"{paraphrased}? Forty-two!", 1),
        2: embed_in_prose(f"{paraphrased}? Seventeen!", 1),
        3: embed_in_prose(" ".join(long_item[100:250]), 3),
        4: embed_in_prose(" ".join(long_item[:27]), 4),
    }
    docs = add_dirty_data(make_documents_df(spark, texts.items()))
    chunked_config = SearchConfig(benchmark_part_bytes=1500)
    matches_df = find_benchmark_matches(
        docs, make_benchmark_df(spark, items), chunked_config
    )
    assert sorted_rows(matches_df.select("doc_id")) == sorted_rows(zip(texts))
    contaminated_df = matches_df.filter("contaminated").select(
        "doc_id", "matches.item_id"
    )
    assert dict(contaminated_df.collect()) == {-1: [None], 1: [1], 3: [2], 4: [2]}


def test_empty_benchmark_flags_no_documents(spark):
    docs = make_documents_df(spark, [(1, make_prose(1, 50)), (2, None)])
    matches_df = find_benchmark_matches(docs, make_benchmark_df(spark, []))
    assert sorted_rows(matches_df) == [(1, False, []), (2, False, [])]


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 4), max_size=70)] * 2)
def test_bit_parallel_lcs_matches_dynamic_programming(first, second):
    row = [0] * (len(second) + 1)
    for a in first:
        prev_row, row = row, [0]
        for j, b in enumerate(second):
            row.append(prev_row[j] + 1 if a == b else max(prev_row[j + 1], row[j]))
    assert common_subsequence_length(first, second) == row[-1]
