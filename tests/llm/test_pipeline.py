"""Test that each pipeline stage takes effect and that all operators handle empty input."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    add_dirty_data,
)
from tillroll.llm import queries
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.token_files import document_lengths

ITEM = make_prose("item", 30)
PASSAGE = make_prose("passage", 60)


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(pa.table({"item_id": [1], "text": [ITEM]}))


def test_each_stage_drops_expected_documents(
    spark, data_folder, benchmark, monkeypatch
):
    texts = EDGE_CASE_TEXTS | {n: make_prose(n, 100) for n in range(60)}
    texts |= {
        100: " | ".join(make_prose(100, 50).upper().split()),
        101: texts[1],
        102: texts[2] + " more",
        103: f"{make_prose(103, 90)} {PASSAGE}",
        104: f"{make_prose(104, 90)} {PASSAGE}",
        105: PASSAGE,
        106: f"{make_prose(106, 90)} {ITEM}",
    }
    docs = make_documents_df(
        spark, [(n, text, "en", f"src{n % 2}") for n, text in texts.items()]
    )
    stage_inputs = []

    def capture_input(stage):
        return lambda *args: stage_inputs.append(args[1].collect()) or stage(*args)

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    mixture_df = corpus_pipeline.run(
        spark, data_folder(documents=add_dirty_data(docs), benchmark=benchmark)
    )

    input_ids = [{row.doc_id for row in rows} for rows in stage_inputs]
    dropped_ids = [before - after for before, after in zip(input_ids, input_ids[1:])]
    assert dropped_ids == [
        {None, 100, *EDGE_CASE_TEXTS} - {-1},
        {101, 102},
        {105},
        {106},
    ]
    assert all(
        list(rows[0].asDict()) == DOCUMENT_SCHEMA.names for rows in stage_inputs[1:]
    )
    texts[104] = make_prose(104, 90)
    assert all(row.text == texts[row.doc_id] for row in stage_inputs[-1])
    assert all(row.n_chars == len(row.text) for row in stage_inputs[-1])
    samples = mixture_df.collect()
    assert all(row.text == texts[row.doc_id] for row in samples)
    total_tokens = sum(len(row.text.split()) for row in stage_inputs[-1])
    assert sum(row.tokens_taken for row in samples) == total_tokens


def test_downstream_stages_handle_dirty_data(spark, data_folder, benchmark):
    docs = add_dirty_data(make_documents_df(spark, EDGE_CASE_TEXTS.items()))
    data_dir = data_folder(benchmark=benchmark)
    for stage in (
        corpus_pipeline.strip_repeated_passages,
        corpus_pipeline.drop_contaminated,
    ):
        output_rows = stage(spark, docs, data_dir).select("doc_id", "text").collect()
        assert sorted(output_rows) == sorted(EDGE_CASE_TEXTS.items())


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.language_model_scores,
        queries.perplexity_quality,
        queries.toxicity_scores,
    ],
)
def test_empty_documents_table_returns_no_rows(spark, data_folder, benchmark, query):
    labels_df = spark.sql("SELECT 1L AS doc_id, 1 AS quality, 1 AS toxic")
    data_dir = data_folder(
        documents=make_documents_df(spark, []), labels=labels_df, benchmark=benchmark
    )
    assert query(spark, data_dir).collect() == []


def test_empty_file_list_returns_no_rows(spark):
    empty_df = make_documents_df(spark, []).withColumns(
        {"path": col("text"), "length": col("n_chars")}
    )
    assert (
        scan_licenses(empty_df).collect()
        == document_lengths(empty_df, 0).collect()
        == []
    )
