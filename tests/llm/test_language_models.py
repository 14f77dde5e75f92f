"""Test both n-gram models against dictionary-based implementations of the textbook definitions."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    run_reference_sql,
    make_documents_df,
    make_prose,
    split,
    add_dirty_data,
)
from tests.support import assert_same_rows, sorted_rows
from tillroll.llm import queries
from tillroll.llm.interpolation import compute_interpolated_scores, fit_mixture_weights
from tillroll.llm.perplexity import estimate_kneser_ney_discounts, perplexity_filter


def make_markov_text(seed: int, n_words: int = 80) -> str:
    """Generate text from a Markov chain in which each word strongly predicts the next."""
    rng, state, tokens = Random(seed), 0, []
    for _ in range(n_words):
        state = (
            (7 * state + rng.randrange(2)) % 60
            if rng.random() < 0.8
            else rng.randrange(400)
        )
        tokens.append(VOCABULARY[state])
    return " ".join(tokens)


def trigrams(text: str | None) -> list[tuple]:
    tokens = ["start", "start", *split(text, lower=True), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams(texts: list) -> Counter:
    """Count all n-grams and their contexts. Context keys end with a ``*`` wildcard."""
    ngrams = [
        ngram[-n:] for text in texts for ngram in trigrams(text) for n in (1, 2, 3)
    ]
    return Counter(ngrams) + Counter((*ngram[:-1], "*") for ngram in ngrams)


def reference_interpolation_scores(training_texts: list, texts: list) -> list[float]:
    counts = count_ngrams(training_texts)
    uniform_prob = 1 / sum(len(ngram) == 1 for ngram in counts)

    def get_bucket_and_estimates(
        ngram: tuple, excluded: Counter
    ) -> tuple[tuple, list[float]]:
        levels = [(ngram[-n:], (*ngram[-n:-1], "*")) for n in (1, 2, 3)]
        levels = [(counts[g] - excluded[g], counts[c] - excluded[c]) for g, c in levels]
        levels = [(count, total) for count, total in levels if total]
        return (len(levels), levels[-1][1].bit_length()), [
            uniform_prob,
            *(n / total for n, total in levels),
        ]

    events = defaultdict(list)
    for text in training_texts:
        doc_counts = count_ngrams([text])
        for bucket, estimates in (
            get_bucket_and_estimates(ngram, doc_counts) for ngram in trigrams(text)
        ):
            events[bucket].append(estimates)
    weights = {
        key: fit_mixture_weights(np.array(e).T, np.ones(len(e)))
        for key, e in events.items()
    }

    def log_probability(ngram: tuple) -> float:
        bucket, estimates = get_bucket_and_estimates(ngram, Counter())
        return math.log10(np.average(estimates, weights=weights.get(bucket)))

    return [sum(map(log_probability, trigrams(text))) for text in texts]


def reference_kneser_ney_perplexities(trusted_texts: list, texts: list) -> list[float]:
    counts_by_order = [
        Counter(ngram for text in trusted_texts for ngram in trigrams(text))
    ]
    for _ in range(2):
        lower_order_counts = Counter()
        for ngram, count in counts_by_order[0].items():
            lower_order_counts[ngram[1:]] += count if ngram[1] == "start" else 1
        counts_by_order.insert(0, lower_order_counts)
    discounted_counts = {}
    context_totals = Counter()
    backoff_mass = Counter()
    for counts in counts_by_order:
        discounts = estimate_kneser_ney_discounts(Counter(counts.values()))
        for ngram, count in counts.items():
            discounted_counts[ngram] = count - discounts[min(count, 3) - 1]
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += count - discounted_counts[ngram]

    def probability(ngram: tuple) -> float:
        backoff_prob = (
            probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(counts_by_order[0]) + 1)
        )
        context = ngram[:-1]
        if not context_totals[context]:
            return backoff_prob
        return (
            discounted_counts.get(ngram, 0) + backoff_mass[context] * backoff_prob
        ) / context_totals[context]

    context = trigrams(trusted_texts[0])[3][:2]
    continuations = [context + word for word in [*counts_by_order[0], ("unknown",)]]
    assert sum(map(probability, continuations)) == pytest.approx(1)
    return [
        np.exp(-np.log([*map(probability, trigrams(text))]).mean()) for text in texts
    ]


def test_interpolated_scores_match_reference_and_beat_baseline(
    spark, data_folder, small_blocks
):
    texts = (
        EDGE_CASE_TEXTS
        | {-1: make_markov_text(-1, 21_000)}
        | {n: make_markov_text(n) for n in range(2, 150)}
    )
    held_out_ids = [n for n in texts if zlib.crc32(str(n).encode()) % 7 == 2]
    data_dir = data_folder(
        documents=add_dirty_data(make_documents_df(spark, texts.items()))
    )
    results = {
        row.doc_id: row
        for row in queries.language_model_scores(spark, data_dir).collect()
    }

    baseline = run_reference_sql(
        "add_one_scores", texts, held_out=pa.table({"doc_id": held_out_ids})
    )
    assert_same_rows((row[:-1] for row in results.values()), baseline)
    training_texts = [text for n, text in texts.items() if n not in held_out_ids]
    sample_ids = [*held_out_ids, *range(2, 9)]
    expected = reference_interpolation_scores(
        training_texts, [texts[n] for n in sample_ids]
    )
    assert [results[n].score for n in sample_ids] == pytest.approx(expected, rel=0.01)
    baseline_score, score = np.sum([results[n][-2:] for n in held_out_ids], axis=0)
    assert score > 0.7 * baseline_score


def test_scores_are_zero_without_training_data(spark):
    scores_df = compute_interpolated_scores(
        make_documents_df(spark, [(1, "a b"), (2, None)]), lit(True), order=2
    )
    assert sorted_rows(scores_df) == [
        (1, True, 3, 0, 0, 0, 0),
        (2, True, 1, 0, 0, 0, 0),
    ]


def test_em_recovers_mixture_weights():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]])
    assert fit_mixture_weights(components, [3e5, 7e5] @ components) == pytest.approx(
        [0.3, 0.7], abs=1e-3
    )


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_kneser_ney_discounts({1: 60, 2: 20, 3: 10, 4: 5}) == pytest.approx(
        (0.6, 1.1, 1.8)
    )
    assert estimate_kneser_ney_discounts({1: 60}) == (0.5, 1.0, 1.5)


def test_perplexity_matches_reference_and_uses_per_language_thresholds(
    spark, data_folder, small_blocks
):
    rows = [
        (n, make_markov_text(n) if n % 10 else make_prose(n, 80), "en")
        for n in range(1, 101)
    ]
    rows += [
        (n, make_prose(n, 80) if n % 10 else f"#{n} " * 30, "de")
        for n in range(101, 121)
    ]
    rows += [(n, "all the same", "fr") for n in range(121, 141)]
    rows += [(n, text, None) for n, text in EDGE_CASE_TEXTS.items()]
    trusted_ids = [n for n in range(1, 60) if n % 10]
    labels = pa.table(
        {"doc_id": [*trusted_ids, 1, 10, 20, None], "quality": [1] * 55 + [0, None, 1]}
    )
    docs = add_dirty_data(make_documents_df(spark, rows))
    data_dir = data_folder(documents=docs, labels=spark.createDataFrame(labels))
    results = {
        row.doc_id: row for row in queries.perplexity_quality(spark, data_dir).collect()
    }

    texts = {n: text for n, text, _ in rows if split(text)}
    expected = reference_kneser_ney_perplexities(
        [texts[n] for n in trusted_ids], [*texts.values()]
    )
    assert [results[n].perplexity for n in texts] == pytest.approx(expected, rel=1e-3)
    assert [n for n in range(1, 141) if not results[n].kept] == [*range(10, 121, 10)]
    assert [results[n][3::2] for n in results if n not in texts] == [(None, False)] * 4


def test_empty_trusted_set_keeps_all_documents_with_words(spark):
    docs = make_documents_df(spark, [(1, "a b"), (2, "")])
    result_df = perplexity_filter(docs, trusted=make_documents_df(spark, []), order=1)
    assert sorted_rows(result_df) == [
        (1, None, 3, 1, 1, True),
        (2, None, 1, None, 1, False),
    ]
