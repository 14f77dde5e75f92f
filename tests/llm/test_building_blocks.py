"""Tests for the utilities shared by the corpus operators."""

import re
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import make_documents_df, split
from tests.plans import get_shuffle_row_counts
from tests.support import sorted_rows
from tillroll.llm import parcels, selection
from tillroll.llm.arrays import argsort_hashes
from tillroll.llm.components import find_connected_components
from tillroll.llm.corpus import Corpus
from tillroll.llm.scratch import ScratchDir
from tillroll.llm.tfidf import SparseRows
from tillroll.llm.words import TokenizedTexts

TEXT = st.text("aAbÉ \n\x0b\x00\x1c\xa0🙂.”", max_size=40)
TEXTS = st.lists(st.none() | TEXT, min_size=1, max_size=6)
LONGS = st.integers(-(2**63), 2**63 - 1)
NO_DEADLINE_SETTINGS = settings(deadline=None, max_examples=60)


@NO_DEADLINE_SETTINGS
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, size):
    tokenized = TokenizedTexts(pa.array(["cut off", *texts], pa.string())[1:], "lower")
    expected = [split(text, lower=True) for text in texts]
    assert tokenized.counts.tolist() == list(map(len, expected))
    windows = [
        tuple(tokens[i : i + size]) for tokens in expected for i in range(len(tokens))
    ]
    hashes = tokenized.windows(size).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@NO_DEADLINE_SETTINGS
@given(TEXTS)
def test_plain_tokenization_lowercases_and_strips_punctuation(texts):
    expected = [
        word for text in texts for word in re.findall("[abé🙂]+", (text or "").lower())
    ]
    assert (
        TokenizedTexts(pa.array(texts, pa.string()), "plain").strings().to_pylist()
        == expected
    )


@NO_DEADLINE_SETTINGS
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)))
def test_argsort_hashes_is_stable_and_respects_low_bits(values):
    hashes = np.array(values, np.uint64)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()


@NO_DEADLINE_SETTINGS
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 3), st.integers(-9, 300) | LONGS)), min_size=1
    )
)
def test_packed_messages_round_trip_in_order_for_any_integer_width(batches):
    columns = [np.array(records, np.int64).reshape(-1, 2).T for records in batches]
    messages = pa.concat_tables(
        parcels.pack_messages(address, value=value) for address, value in columns
    )
    for address in range(4):
        received = messages.filter(messages["address"].to_numpy() == address)
        expected = [
            value for records in batches for dest, value in records if dest == address
        ]
        assert parcels.unpack_field(received, "value").tolist() == expected


def test_sparse_matmul_matches_dense():
    rng = np.random.default_rng(0)
    terms = rng.integers(0, 9, 60)
    offsets = np.arange(0, 40, 4)
    lengths = np.arange(10) % 7 * 3
    dense = np.array(
        [np.bincount(terms[i : i + n], minlength=9) for i, n in zip(offsets, lengths)]
    )
    sparse = SparseRows.of_counts(terms, offsets, lengths)
    other = rng.random((10, 3))
    assert np.allclose(sparse @ other[:9], dense @ other[:9])
    assert np.allclose(sparse.transposed(9) @ other, dense.T @ other)


def test_corpus_deduplicates_by_doc_id(spark):
    docs = make_documents_df(
        spark, [(1, "a", "en"), (1, "b", "de"), (1, None), (2, None), (None, "c")]
    )
    assert sorted_rows(Corpus.of(docs, "lang").docs) == [
        (1, "b", "de"),
        (2, None, None),
    ]


@pytest.mark.parametrize(("bitmap_words", "most_shuffled"), [(1, 3000), (1000, 320)])
def test_doc_id_joins_are_exact_despite_bitmap_collisions(
    spark, set_conf, monkeypatch, bitmap_words, most_shuffled
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(selection, "BITMAP_WORDS", bitmap_words)
    docs, ids_df = (spark.range(-1500, 1500, step).toDF("doc_id") for step in (1, 10))
    for join_fn, keeps_matches in (
        (selection.join_on_doc_id, True),
        (selection.anti_join_on_doc_id, False),
    ):
        result_df = join_fn(docs, ids_df)
        assert sorted_rows(result_df) == [
            (n,) for n in range(-1500, 1500) if (n % 10 == 0) == keeps_matches
        ]
        shuffle_counts = get_shuffle_row_counts(
            result_df._jdf.queryExecution().executedPlan()
        )
        assert max(map(sum, shuffle_counts)) <= most_shuffled


def test_chain_and_star_each_form_one_connected_component(spark):
    chain = [(n * 37 % 101, (n + 1) * 37 % 101) for n in range(24)]
    star = [(n, 300) for n in range(200, 230)]
    with ScratchDir(spark, "test") as scratch:
        edges_df = spark.createDataFrame(
            pa.table([*zip(*chain, *star, (400, 400))], ["a", "b"])
        )
        roots = dict(find_connected_components(edges_df, scratch).collect())
    assert roots == {b: 0 for _, b in chain} | dict.fromkeys(
        [*range(201, 230), 300], 200
    )


def test_scratch_dir_cleans_up_temp_tables_on_error(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    with pytest.raises(KeyError), ScratchDir(spark, "test") as scratch:
        temp_files = scratch.store(spark.range(3)).inputFiles()
        retained_df = scratch.keep(spark.range(2))
        raise KeyError
    assert not any(Path(urlparse(file).path).exists() for file in temp_files)
    assert (retained_df.count(), spark.conf.get(conf_key)) == (2, original_value)
