"""Scores texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood
estimates of every order. The weights are bucketed by the length of the longest context seen in
training and the binary exponent of its count. They are fitted by expectation-maximisation on
leave-one-out counts: each training document is excluded from the counts used to predict it.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tillroll.llm import parcels
from tillroll.llm.arrays import argsort_hashes, mix64, find_runs, assign_shards
from tillroll.llm.corpus import Corpus
from tillroll.llm.ngrams import (
    MAX_ORDER,
    START,
    NGrams,
    validate_order,
    assign_blocks,
    get_context_values,
)
from tillroll.llm.scratch import ScratchDir

_POWERS = 64
# Held-out tokens are pooled by their estimates, quantised to half a bit; the last level means zero.
_LEVELS, _LEVELS_PER_BIT = 128, 2
_MIN_BLOCKS_PER_PASS = 32


@dataclass(frozen=True)
class _TrainingStats:
    """The model order and the total and distinct training token counts."""

    order: int
    tokens: int
    types: int

    def estimates(
        self, counts: np.ndarray, n_tokens: int | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's bucket and its maximum-likelihood estimate for every order."""
        context_counts = get_context_values(counts, n_tokens)
        max_seen_order = (context_counts > 0).sum(axis=0)
        longest_context_count = context_counts[
            max_seen_order - 1, np.arange(len(max_seen_order))
        ]
        return max_seen_order * _POWERS + np.frexp(longest_context_count)[
            1
        ], counts / np.maximum(context_counts, 1)

    def even_weights(self) -> np.ndarray:
        """Return equal weights per bucket for the uniform distribution and each observed order."""
        component_mask = np.repeat(np.tri(self.order + 1), _POWERS, axis=0)
        return component_mask / component_mask.sum(axis=1, keepdims=True)


def compute_interpolated_scores(
    docs: DataFrame, held_out: Column, order: int = 3, passes: int = 3
) -> DataFrame:
    """Train on all documents that are not ``held_out``, then score every document.

    Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (from an add-one unigram model) and ``score``; scores are log10 probabilities.
    The n-grams are counted in up to ``passes`` passes to reduce peak disk usage.

    A null text is treated as empty and scored on its end token, long texts are not truncated, and
    a null ``held_out`` is false. Without training data every score is 0, and empty ``docs`` returns
    no rows. See :meth:`Corpus.of` for the handling of null ids, duplicate ids and extra columns.
    """
    validate_order(order)
    corpus = Corpus.of(docs, coalesce(held_out, lit(False)).alias("held_out"))
    blocks = assign_blocks(corpus)
    n_shards = corpus.pieces()
    passes = min(passes, corpus.pieces(_MIN_BLOCKS_PER_PASS))
    with ScratchDir(docs.sparkSession, "interpolation") as scratch:
        shard_ranges = [
            range(n_shards * i // passes, n_shards * (i + 1) // passes)
            for i in range(passes)
        ]
        count_dfs = [
            scratch.store(_count_ngrams(blocks, order, n_shards, shard_range))
            for shard_range in shard_ranges
        ]
        counts = reduce(DataFrame.union, count_dfs)
        n_tokens, vocab_size = counts.agg(F.sum("tokens"), F.sum("types")).first()
        stats = _TrainingStats(order, n_tokens or 0, vocab_size or 0)
        weights = _fit_bucket_weights(
            _compute_held_out_counts(blocks, counts, stats), stats
        )
        return scratch.keep(_score_documents(blocks, counts, stats, weights))


def _count_ngrams(
    blocks: DataFrame, order: int, n_shards: int, shard_range: range
) -> DataFrame:
    """Return corpus-wide training counts for each block's n-grams that fall in ``shard_range``."""

    def count_block(block: pa.Table) -> pa.Table:
        ngrams = NGrams(block["text"], order)
        shard_ids = assign_shards(ngrams.keys, n_shards)
        in_range = (shard_ids >= shard_range.start) & (shard_ids < shard_range.stop)
        keys, counts = np.unique(ngrams.keys[in_range], return_counts=True)
        is_held_out = in_range & block["held_out"].to_numpy()[ngrams.owners]
        held_out_keys, held_out_counts = np.unique(
            ngrams.keys[is_held_out], return_counts=True
        )
        counts[np.searchsorted(keys, held_out_keys)] -= held_out_counts
        return parcels.pack_messages(
            assign_shards(keys, n_shards), block["block"][0].as_py(), key=keys, n=counts
        )

    def aggregate_shard(messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("sender")
        keys = parcels.unpack_field(messages, "key", np.uint64)
        counts = parcels.unpack_field(messages, "n")
        sort_idx = argsort_hashes(mix64(keys))
        run_starts, run_lengths = find_runs(keys[sort_idx])
        keys = keys[sort_idx[run_starts]]
        totals = np.add.reduceat(counts[sort_idx], run_starts)
        counts[sort_idx] = np.repeat(totals, run_lengths)
        replies = parcels.pack_replies(messages, n=counts)
        # Only the first reply carries this shard's training token count and vocabulary size.
        unigram_counts = totals[(keys & MAX_ORDER == 1) & (keys != START)]
        is_first = np.arange(len(replies)) == 0
        replies = replies.append_column("tokens", [is_first * unigram_counts.sum()])
        return replies.append_column(
            "types", [is_first * np.count_nonzero(unigram_counts)]
        )

    partial_counts = blocks.groupBy("block").applyInArrow(
        count_block, parcels.schema("key", "n")
    )
    schema = f"{parcels.schema('n')}, tokens long, types long"
    return partial_counts.groupBy("address").applyInArrow(aggregate_shard, schema)


def _compute_held_out_counts(
    blocks: DataFrame, counts: DataFrame, stats: _TrainingStats
) -> DataFrame:
    """Pool training tokens by bucket and quantised leave-one-document-out estimates.

    Each pool has its token count ``n`` and the sum of its estimates for each order.
    """
    sum_columns = ["n", *(f"order{length}" for length in range(1, stats.order + 1))]

    def aggregate_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        ngrams = NGrams(block["text"], stats.order)
        other_doc_counts = ngrams.spread(replies, "n") - ngrams.counts_in_own_text()
        other_doc_tokens = (stats.tokens - ngrams.n_tokens)[ngrams.owners]
        bucket, estimates = stats.estimates(other_doc_counts, other_doc_tokens)
        is_train_token = ngrams.predicted & ~block["held_out"].to_numpy()[ngrams.owners]
        bucket = bucket[is_train_token]
        estimates = estimates[:, is_train_token]
        bits = -np.log2(np.maximum(estimates, np.finfo(float).tiny))
        levels = np.minimum(np.rint(bits * _LEVELS_PER_BIT), _LEVELS - 1).astype(
            np.int64
        )
        pool_keys = reduce(lambda acc, level: acc * _LEVELS + level, levels, bucket)
        sort_idx = argsort_hashes(mix64(pool_keys))
        run_starts, sizes = find_runs(pool_keys[sort_idx])
        totals = np.add.reduceat(estimates.take(sort_idx, axis=1), run_starts, axis=1)
        pools = [
            bucket[sort_idx[run_starts]],
            pool_keys[sort_idx[run_starts]],
            sizes,
            *totals,
        ]
        return pa.table(pools, ["bucket", "pool", *sum_columns])

    schema = "bucket long, pool long, n long" + "".join(
        f", {name} double" for name in sum_columns[1:]
    )
    partial_sums = (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("address"))
        .applyInArrow(aggregate_block, schema)
    )
    return partial_sums.groupBy("bucket", "pool").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )


def _fit_bucket_weights(
    held_out_counts: DataFrame, stats: _TrainingStats
) -> np.ndarray:
    """Fit one row of mixture weights per bucket, with the uniform component in column 0."""

    def fit_bucket(pools: pa.Table) -> pa.Table:
        bucket = pools["bucket"][0].as_py()
        sizes = pools["n"].to_numpy()
        uniform = np.full(len(pools), 1 / (stats.types + 1))
        totals = [
            pools[f"order{length + 1}"].to_numpy()
            for length in range(bucket // _POWERS)
        ]
        weights = fit_mixture_weights(
            np.vstack([uniform, *(total / sizes for total in totals)]), sizes
        )
        return pa.table({"bucket": [bucket], "weights": [weights]})

    weights = stats.even_weights()
    schema = "bucket long, weights array<double>"
    for bucket, fitted in (
        held_out_counts.groupBy("bucket").applyInArrow(fit_bucket, schema).collect()
    ):
        weights[bucket, : len(fitted)] = fitted
    return weights


def fit_mixture_weights(
    probabilities: np.ndarray,
    counts: np.ndarray,
    tolerance: float = 1e-6,
    max_iter: int = 500,
) -> np.ndarray:
    """Fit mixture weights by expectation-maximisation.

    Each row of ``probabilities`` is a component, and column ``j`` is an event observed
    ``counts[j]`` times. Each component gets a pseudocount of one so that no weight becomes zero.
    """
    weights = np.full(len(probabilities), 1 / len(probabilities))
    for _ in range(max_iter):
        expected_counts = (
            weights * (probabilities @ (counts / (weights @ probabilities))) + 1
        )
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < tolerance:
            break
    return weights


def _score_documents(
    blocks: DataFrame, counts: DataFrame, stats: _TrainingStats, weights: np.ndarray
) -> DataFrame:
    def score_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        ngrams = NGrams(block["text"], stats.order)
        train_counts = ngrams.spread(replies, "n")
        bucket, estimates = stats.estimates(train_counts, stats.tokens)
        interpolated_probs = weights[bucket, 0] / (stats.types + 1)
        for length, estimate in enumerate(estimates, start=1):
            interpolated_probs += weights[bucket, length] * estimate
        add_one_probs = (train_counts[0] + 1) / (stats.tokens + stats.types + 1)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                "n_tokens": ngrams.n_tokens,
                "n_known": ngrams.sum_per_text(train_counts[0] > 0),
                "train_tokens": np.full(len(block), stats.tokens),
                "base_score": ngrams.sum_per_text(np.log10(add_one_probs)),
                "score": ngrams.sum_per_text(np.log10(interpolated_probs)),
            }
        )

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long"
    )
    schema += ", base_score double, score double"
    return (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("address"))
        .applyInArrow(score_block, schema)
    )
