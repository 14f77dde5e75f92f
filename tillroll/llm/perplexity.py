"""Score document quality by perplexity under a language model trained on trusted text.

The model is interpolated modified Kneser-Ney (Chen and Goodman, 1998). Its counts stay sharded by
n-gram and are joined with the n-grams of each block of documents, as described in ``ngrams``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    least,
    lit,
    log10,
    stack,
    when,
)

from tillroll.llm import parcels
from tillroll.llm.arrays import (
    distinct,
    find_sorted_indices,
    argsort_hashes,
    find_runs,
    assign_shards,
)
from tillroll.llm.corpus import Corpus, map_blocks
from tillroll.llm.ngrams import (
    NGrams,
    validate_order,
    assign_blocks,
    get_context_values,
)
from tillroll.llm.scratch import ScratchDir
from tillroll.operators.relational import skew_join

_EMPTY_CONTEXT_KEY = 0
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_NGRAMS_PER_SHARD = 1 << 20
_MIN_BLOCKS_PER_PASS = 11
# Fixed-point scale factor, so that a context's discounts can be shuffled as integers.
_PARTS = 1 << 16
_BINS_PER_DECADE = 1000


@dataclass(frozen=True)
class _KneserNeyModel:
    """A trained model, made up of distributed n-gram counts and a few constants.

    ``counts`` has one row per n-gram ``key`` with its count ``n`` and, for its use as a context,
    the ``total`` count of its continuations and the ``discounted`` mass taken from that total.
    """

    counts: DataFrame
    discounts: np.ndarray
    types: int
    unigram_total: int
    unigram_discounted: int


def perplexity_filter(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.9,
    order: int = 3,
    num_passes: int = 8,
) -> DataFrame:
    """Mark documents as kept if their perplexity is at or below their language's ``quantile``.

    The model is trained on all of ``trusted`` (``doc_id``, ``text``). For each document in
    ``docs``, returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, the language's
    ``threshold`` and ``kept``. Thresholds are computed from all documents and rounded up to a
    multiple of 0.001 in log10 space; ties are all kept. The corpus is scored in up to
    ``num_passes`` passes, which reduces peak disk usage accordingly.

    Texts that are null or have no words get a null perplexity, are not kept and do not affect
    thresholds. Long texts are not truncated. A null ``lang`` forms its own group. Without trusted
    text every perplexity is 1. Empty input returns no rows. See :meth:`Corpus.of` for null ids,
    duplicate ids and extra columns.
    """
    validate_order(order)
    corpus = Corpus.of(docs, col("lang").cast("string"))
    num_passes = min(num_passes, corpus.pieces(_MIN_BLOCKS_PER_PASS))
    with ScratchDir(docs.sparkSession, "perplexity") as scratch:
        with ScratchDir(docs.sparkSession, "kneser-ney") as training_scratch:
            model = _train_model(Corpus.of(trusted), order, training_scratch)
            num_shards = (
                corpus.pieces(blocks_each=num_passes)
                + model.counts.count() // _NGRAMS_PER_SHARD
            )
            shards_df = scratch.store(_shard_counts(model.counts, num_shards))
        blocks_df = assign_blocks(corpus)
        pass_dfs = [
            blocks_df.filter(col("block") % num_passes == i) for i in range(num_passes)
        ]
        scored_dfs = [
            scratch.store(_score_documents(df, model, shards_df, num_shards))
            for df in pass_dfs
        ]
        return scratch.keep(
            _apply_thresholds(reduce(DataFrame.union, scored_dfs), quantile)
        )


def estimate_kneser_ney_discounts(
    counts_of_counts: dict[int, int],
) -> tuple[float, ...]:
    """Estimate the discounts D1, D2 and D3+ from the number of n-grams with counts 1 to 4.

    Falls back to the default discounts if the data is too sparse for a valid estimate.
    """
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _DEFAULT_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(k - (k + 1) * scale * n[k + 1] / n[k] for k in (1, 2, 3))
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


def _train_model(trusted: Corpus, order: int, scratch: ScratchDir) -> _KneserNeyModel:
    ngrams_df = reduce(
        DataFrame.union, _compute_adjusted_counts(trusted, order, scratch)
    )
    counts_of_counts = ngrams_df.groupBy("length", least("n", lit(5))).count().collect()
    discounts = np.zeros((order, 4), np.int64)
    for length in range(1, order + 1):
        estimates = estimate_kneser_ney_discounts(
            {n: count for size, n, count in counts_of_counts if size == length}
        )
        discounts[length - 1, 1:] = np.ceil(np.multiply(estimates, _PARTS))

    discount = lit(discounts.ravel().tolist())[
        expr("int(4 * (length - 1) + least(n, 3))")
    ]
    stacked_counts = stack(
        *(lit(2), "key", "n", lit(None), lit(None)),
        *("context", lit(None), "n", discount),
    )
    fields = ["n", "total", "discounted"]
    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in fields]
    counts_df = scratch.store(
        ngrams_df.select(stacked_counts.alias("key", *fields))
        .groupBy("key")
        .agg(*sum_exprs)
    )
    _, total, discounted = (
        counts_df.filter(col("key") == _EMPTY_CONTEXT_KEY).agg(*sum_exprs).first()
    )
    vocab_size = sum(count for length, _, count in counts_of_counts if length == 1)
    return _KneserNeyModel(counts_df, discounts, vocab_size, total, discounted)


def _compute_adjusted_counts(
    trusted: Corpus, order: int, scratch: ScratchDir
) -> Iterator[DataFrame]:
    """Yield a ``(length, key, context, n)`` DataFrame for each n-gram length, longest first.

    Highest-order n-grams and those that start a text use raw counts. The rest use continuation
    counts: the number of distinct tokens that precede them.
    """
    key_cols = [
        f"{prefix}{length}"
        for length in range(1, order + 1)
        for prefix in ("key", "context")
    ]

    def count_highest_order(block: pa.RecordBatch) -> pa.Table:
        ngrams = NGrams(block["text"], order)
        indices = np.flatnonzero(ngrams.predicted)
        indices = indices[argsort_hashes(ngrams.keys[-1, indices])]
        starts, counts = find_runs(ngrams.keys[-1, indices])
        indices = indices[starts]
        keys = ngrams.keys.view(np.int64)
        suffixes = np.stack(
            [
                keys[:, indices],
                get_context_values(keys, _EMPTY_CONTEXT_KEY)[:, indices],
            ],
            axis=1,
        )
        positions = np.minimum(indices - ngrams.starts[ngrams.owners[indices]], order)
        return pa.table(
            [*suffixes.reshape(2 * order, -1), positions, counts],
            [*key_cols, "place", "n"],
        )

    schema = ", ".join(f"{name} long" for name in [*key_cols, "place", "n"])
    counts_df = map_blocks(trusted.docs, count_highest_order, schema)
    for length in range(order, 0, -1):
        use_raw_count = lit(length == order) | (col("place") < length)
        adjusted_count = F.sum(when(use_raw_count, col("n")).otherwise(1)).alias("n")
        by_ngram = counts_df.groupBy(*key_cols[: 2 * length])
        counts_df = scratch.store(
            by_ngram.agg(adjusted_count, F.max("place").alias("place"))
        )
        ngrams_df = counts_df.select(
            lit(length), f"key{length}", f"context{length}", "n"
        )
        yield ngrams_df.toDF("length", "key", "context", "n")


def _shard_counts(counts_df: DataFrame, num_shards: int) -> DataFrame:
    fields = counts_df.columns[1:]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch[name].to_numpy() for name in ["key", *fields]}
            shard_ids = assign_shards(columns["key"].view(np.uint64), num_shards)
            yield from parcels.pack_messages(shard_ids, **columns).to_batches()

    return counts_df.sortWithinPartitions("key").mapInArrow(
        pack_batches, parcels.schema("key", *fields)
    )


def _score_documents(
    blocks_df: DataFrame, model: _KneserNeyModel, shards_df: DataFrame, num_shards: int
) -> DataFrame:
    """Compute ``n_tokens`` and ``perplexity`` for each document."""
    fields = model.counts.columns[1:]
    discounts = model.discounts
    vocab_size = model.types
    unigram_total = model.unigram_total
    unigram_discounted = model.unigram_discounted

    def build_requests(block: pa.Table) -> pa.Table:
        keys = distinct(NGrams(block["text"], len(discounts)).keys.ravel())
        return parcels.pack_messages(
            assign_shards(keys, num_shards), block["block"][0].as_py(), key=keys
        )

    def look_up_counts(requests: pa.Table, shard: pa.Table) -> pa.Table:
        requests = requests.sort_by("sender")
        shard_keys = parcels.unpack_field(shard, "key", np.uint64)
        sort_order = np.argsort(shard_keys, kind="stable")
        indices = find_sorted_indices(
            shard_keys[sort_order], parcels.unpack_field(requests, "key", np.uint64)
        )
        # Missing keys get index -1, which selects the appended zero.
        values = {
            name: np.append(parcels.unpack_field(shard, name)[sort_order], 0)[indices]
            for name in fields
        }
        return parcels.pack_replies(requests, **values)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams = NGrams(block["text"], len(discounts))
        counts = ngrams.spread(responses, "n")
        totals = get_context_values(ngrams.spread(responses, "total"), unigram_total)
        backoff_masses = get_context_values(
            ngrams.spread(responses, "discounted"), unigram_discounted
        )
        probability = np.full(counts.shape[1], 1 / (vocab_size + 1))
        for n, total, backoff_mass, discount in zip(
            counts, totals, backoff_masses, discounts, strict=True
        ):
            smoothed_count = (
                n + (backoff_mass * probability - discount[np.minimum(n, 3)]) / _PARTS
            )
            np.divide(smoothed_count, total, out=probability, where=total > 0)
        perplexity = 10 ** (
            -ngrams.sum_per_text(np.log10(probability)) / ngrams.n_tokens
        )
        columns = {
            "doc_id": block["doc_id"],
            "lang": block["lang"],
            "n_tokens": ngrams.n_tokens,
        }
        return pa.table(
            columns | {"perplexity": pa.array(perplexity, mask=ngrams.n_tokens == 1)}
        )

    by_block = blocks_df.groupBy("block")
    requests_by_shard = by_block.applyInArrow(
        build_requests, parcels.schema("key")
    ).groupBy("address")
    cogrouped = requests_by_shard.cogroup(shards_df.groupBy("address"))
    responses_df = cogrouped.applyInArrow(look_up_counts, parcels.schema(*fields))
    schema = "doc_id long, lang string, n_tokens long, perplexity double"
    return by_block.cogroup(responses_df.groupBy("address")).applyInArrow(
        score_block, schema
    )


def _apply_thresholds(scored_df: DataFrame, quantile: float) -> DataFrame:
    """Apply per-language quantile thresholds, using a histogram so no task sorts a whole language."""
    scored_df = scored_df.withColumn(
        "step", ceil(log10("perplexity") * _BINS_PER_DECADE)
    )
    histogram_df = scored_df.filter("step IS NOT NULL").groupBy("lang", "step").count()
    lang_window = Window.partitionBy("lang")
    cdf = F.sum("count").over(lang_window.orderBy("step")) / F.sum("count").over(
        lang_window
    )
    upper_bins_df = histogram_df.withColumn("share", cdf).filter(
        col("share") >= quantile
    )
    thresholds_df = upper_bins_df.groupBy("lang").agg(F.min("step").alias("limit"))
    return skew_join(scored_df, thresholds_df, "lang", how="left").select(
        *("doc_id", "lang", "n_tokens", "perplexity"),
        F.pow(lit(10), col("limit") / _BINS_PER_DECADE).alias("threshold"),
        coalesce(col("step") <= col("limit"), lit(False)).alias("kept"),
    )
