"""Detects verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

1. Split documents and benchmark items into passages and convert them to TF-IDF vectors.
2. Build the latent space with a randomised SVD (Halko, Martinsson and Tropp, 2011) of all passages.
   Each pass multiplies the passage matrix by a thin dense matrix within each partition, so only
   partial sums are transferred. Corpus and benchmark are weighted equally regardless of size.
3. Compare every corpus passage with the item passages by cosine similarity in that space.
4. Accept a candidate if the longest common subsequence (LCS) of words covers most of the item
   passage, covers about half of it with the item's answer nearby, or has a long contiguous run.

No text is shuffled. The benchmark is the query set and is processed in partitions of bounded size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.llm.arrays import distinct, expand_segments
from tillroll.llm.corpus import ROW_BYTES, Corpus, blocks, map_blocks
from tillroll.llm.parcels import sum_over_tasks
from tillroll.llm.scratch import ScratchDir
from tillroll.llm.tfidf import SparseRows, smoothed_idf
from tillroll.llm.words import TokenizedTexts

_TERM_BITS = 20
_MAX_COLUMNS = 1 << 15
_SVD_OVERSAMPLING = 16
_EPSILON = 1e-6
_SUFFIX_WORDS = 4
_SCORES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Settings for passage splitting, candidate retrieval and match verification.

    Documents are split into passages of ``passage_words`` with 50% overlap, and items into passages
    of up to twice that length. A match requires a common subsequence of at least ``min_words``
    words covering ``min_overlap`` of the item passage, or ``min_overlap_with_answer`` if the answer
    is nearby. An excerpt of ``excerpt_words`` consecutive words matches regardless of coverage.
    """

    passage_words: int = 32
    rank: int = 128
    svd_passes: int = 1
    min_cosine: float = 0.3
    min_words: int = 8
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    excerpt_words: int = 13
    benchmark_part_bytes: int = 1 << 20
    seed: int = 0

    def overlap(
        self, item_words: list[int], context: list[int], answer_found: bool
    ) -> float | None:
        """Return the fraction of ``item_words`` covered by the LCS, or None if there is no match."""
        lcs_length = common_subsequence_length(item_words, context)
        if lcs_length < self.min_words:
            return None
        coverage = lcs_length / len(item_words)
        if coverage >= (
            self.min_overlap_with_answer if answer_found else self.min_overlap
        ):
            return coverage
        item_ngrams, context_ngrams = (
            zip(*(words[offset:] for offset in range(self.excerpt_words)))
            for words in (item_words, context)
        )
        return None if set(item_ngrams).isdisjoint(context_ngrams) else coverage


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` (best first) for each document.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``; a missing answer defaults to
    the item's last few words. Each match contains the LCS ``overlap``, ``answer_found``, the
    latent-space ``cosine``, ``item_id`` and its approximate word offset (``start``). Matching
    ignores case and punctuation.

    Null and empty texts are never flagged, and long texts are not truncated. An item that is null
    or shorter than ``min_words`` matches nothing; rows that share an ``item_id``, even a null one,
    are variants of one item. An empty benchmark flags no documents, and empty ``docs`` returns no
    rows. See :meth:`Corpus.of` for the handling of null ids, duplicate ids and extra columns.
    """
    corpus = Corpus.of(docs)
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"), col("text").cast("string"), answer.cast("string")
    )
    items = items.toDF("item_id", "text", "answer").distinct()
    item_bytes = octet_length(concat_ws("", "text", "answer")) + ROW_BYTES
    (total_bytes,) = items.agg(F.sum(item_bytes)).first()
    n_partitions = max(1, math.ceil((total_bytes or 0) / config.benchmark_part_bytes))

    with ScratchDir(docs.sparkSession, "decontamination") as scratch:
        n_passages, idf = _compute_term_statistics(corpus, config)
        match_dfs = []
        for partition in range(n_partitions):
            partition_items = items.filter(
                pmod(xxhash64(*items.columns), lit(n_partitions)) == partition
            )
            queries = partition_items.toArrow().sort_by(
                [(name, "ascending") for name in items.columns]
            )
            index = _build_latent_index(corpus, n_passages, idf, queries, config)
            match_dfs.append(scratch.store(_search_corpus(corpus, index, config)))

        match = struct("overlap", "answer_found", "cosine", "item_id", "start")
        per_item = reduce(DataFrame.union, match_dfs).groupBy("doc_id", "item_id")
        best_matches = per_item.agg(F.max(match).alias("match"))
        per_doc = (
            corpus.docs.select("doc_id")
            .join(best_matches, "doc_id", "left")
            .groupBy("doc_id")
        )
        result = per_doc.agg(
            (count("match") > 0).alias("contaminated"),
            sort_array(collect_list("match"), asc=False).alias("matches"),
        )
        return scratch.keep(result)


def common_subsequence_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm (one bit per element of ``first``)."""
    position_masks: dict[int, int] = {}
    for position, element in enumerate(first):
        position_masks[element] = position_masks.get(element, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for mask in filter(None, map(position_masks.get, second)):
        match_bits = unmatched & mask
        unmatched = (unmatched + match_bits | unmatched - match_bits) & full_mask
    return len(first) - unmatched.bit_count()


def _split_passages(
    words: TokenizedTexts, width: int, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start offset and length of passages that together cover every word."""
    n_extra_passages = (np.maximum(words.counts - width, 0) + stride - 1) // stride
    text_idx, passage_idx = expand_segments(
        np.where(words.counts > 0, 1 + n_extra_passages, 0)
    )
    starts = words.offsets[text_idx] + passage_idx * stride
    return text_idx, starts, np.minimum(width, words.offsets[text_idx + 1] - starts)


def _count_terms(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> SparseRows:
    return SparseRows.of_counts(
        (words.hashes >> 64 - _TERM_BITS).view(np.int64), starts, lengths
    )


def _iter_disjoint_passages(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[SparseRows]:
    for block in blocks(batches):
        words = TokenizedTexts(block["text"], "plain")
        yield _count_terms(words, *_split_passages(words, width, width)[1:])


def _compute_term_statistics(
    corpus: Corpus, config: SearchConfig
) -> tuple[float, np.ndarray]:
    """Return the number of passages in the corpus and the IDF of each hashed term."""
    n_terms = 1 << _TERM_BITS

    def count_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for counts in _iter_disjoint_passages(batches, config.passage_words):
            yield np.append(
                np.bincount(counts.columns, minlength=n_terms), counts.n_rows
            )

    sums = sum_over_tasks(corpus.docs.select("text"), count_frequencies, (n_terms + 1,))
    return sums[-1], smoothed_idf(sums[:-1], sums[-1])


def _build_latent_index(
    corpus: Corpus,
    n_passages: float,
    idf: np.ndarray,
    items: pa.Table,
    config: SearchConfig,
) -> dict:
    """Build the search index for ``items``, containing the projection and the item passages."""
    words = TokenizedTexts(items["text"], "plain")
    answers = TokenizedTexts(items["answer"], "plain")
    passage_counts = -(-words.counts // (2 * config.passage_words)) * (
        words.counts >= config.min_words
    )
    item_idx, passage_idx = expand_segments(passage_counts)
    starts = (
        words.offsets[item_idx]
        + words.counts[item_idx] * passage_idx // passage_counts[item_idx]
    )
    ends = (
        words.offsets[item_idx]
        + words.counts[item_idx] * (passage_idx + 1) // passage_counts[item_idx]
    )
    counts = _count_terms(words, starts, ends - starts)

    # Terms absent from all items affect a passage's norm but no dot product, so need no column.
    terms = distinct(counts.columns)
    term_to_column = np.full(len(idf), -1, np.int32)
    term_to_column[terms] = np.arange(len(terms)) % _MAX_COLUMNS
    vectors = counts.tfidf(idf).renumbered(term_to_column)
    projection = _randomised_svd(
        corpus, n_passages, idf, term_to_column, vectors, config
    )

    def encode_answer(row: int) -> bytes:
        answer_hashes = answers.hashes[answers.offsets[row] : answers.offsets[row + 1]]
        suffix_hashes = words.hashes[words.offsets[row] : words.offsets[row + 1]][
            -_SUFFIX_WORDS:
        ]
        return (answer_hashes if len(answer_hashes) else suffix_hashes).tobytes()

    return {
        "idf": idf,
        "columns": term_to_column,
        "projection": projection,
        "latent": vectors @ projection,
        "item_ids": items["item_id"].take(item_idx).to_pylist(),
        "words": [
            words.hashes[start:end].tolist()
            for start, end in zip(starts, ends, strict=True)
        ],
        "answers": [encode_answer(row) for row in item_idx],
    }


def _randomised_svd(
    corpus: Corpus,
    n_passages: float,
    idf: np.ndarray,
    term_to_column: np.ndarray,
    item_vectors: SparseRows,
    config: SearchConfig,
) -> np.ndarray:
    """Return the top right singular vectors of the passage matrix, down-weighting dominant ones.

    Components with a larger singular value than a single item's capture common words and the
    language itself. Without scaling, any two passages in the same language would look similar.
    """
    n_columns = int(term_to_column.max()) + 1
    if not n_columns:
        return np.zeros((0, 0), np.float32)

    def multiply_by_gram_matrix(basis: np.ndarray) -> np.ndarray:
        broadcast_arrays = corpus.docs.sparkSession.sparkContext.broadcast(
            (idf, term_to_column, basis)
        )

        def compute_partial_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            local_idf, local_term_to_column, local_basis = broadcast_arrays.value
            for counts in _iter_disjoint_passages(batches, config.passage_words):
                vectors = counts.tfidf(local_idf).renumbered(local_term_to_column)
                yield vectors.transposed(n_columns) @ (vectors @ local_basis)

        corpus_product = sum_over_tasks(
            corpus.docs.select("text"), compute_partial_products, basis.shape
        )
        broadcast_arrays.unpersist()
        item_product = item_vectors.transposed(n_columns) @ (item_vectors @ basis)
        return item_product + corpus_product * item_vectors.n_rows / max(n_passages, 1)

    sketch_size = min(config.rank + _SVD_OVERSAMPLING, n_columns)
    # Initialise with random combinations of the items to avoid spending a pass finding their span.
    gaussian = np.random.default_rng(config.seed).standard_normal(
        (item_vectors.n_rows, sketch_size), np.float32
    )
    sketch = item_vectors.transposed(n_columns) @ gaussian
    for _ in range(config.svd_passes):
        basis = np.linalg.qr(sketch).Q.astype(np.float32)
        sketch = multiply_by_gram_matrix(basis)
    # The Nystrom factor of the Gram matrix gains an extra power iteration from the last pass.
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > _EPSILON * eigenvalues[-1]
    factor = (
        sketch @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    vectors, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
    return np.ascontiguousarray(
        (vectors / np.maximum(singular_values, 1))[:, : config.rank], np.float32
    )


def _find_candidate_pairs(
    passage_vectors: np.ndarray, item_vectors: np.ndarray, min_cosine: float
) -> Iterator[tuple[int, int, float]]:
    """Yield (passage index, item passage index, cosine) for pairs that reach ``min_cosine``.

    The passage's latent norm is clamped to at least the item's. Otherwise a single shared word
    could make a passage with a tiny norm a perfect match.
    """
    item_norms = np.maximum(np.linalg.norm(item_vectors, axis=1), 1e-9)
    unit_vectors = item_vectors / item_norms[:, None]
    batch_size = max(1, _SCORES_PER_BATCH // max(1, len(item_vectors)))
    for start in range(0, len(passage_vectors), batch_size):
        dot_products = passage_vectors[start : start + batch_size] @ unit_vectors.T
        rows, columns = np.divmod(
            np.flatnonzero(dot_products >= min_cosine * item_norms), len(item_vectors)
        )
        passage_norms = np.linalg.norm(passage_vectors[start + rows], axis=1)
        cosines = dot_products[rows, columns] / np.maximum(
            passage_norms, item_norms[columns]
        )
        is_similar = cosines >= min_cosine
        yield from zip(
            start + rows[is_similar],
            columns[is_similar],
            cosines[is_similar].tolist(),
            strict=True,
        )


def _search_corpus(corpus: Corpus, index: dict, config: SearchConfig) -> DataFrame:
    broadcast_index = corpus.docs.sparkSession.sparkContext.broadcast(index)

    def find_block_matches(block: pa.RecordBatch) -> pa.Table:
        local_index = broadcast_index.value
        words = TokenizedTexts(block["text"], "plain")
        text_idx, starts, lengths = _split_passages(
            words, config.passage_words, config.passage_words // 2
        )
        vectors = _count_terms(words, starts, lengths).tfidf(local_index["idf"])
        latent = vectors.renumbered(local_index["columns"]) @ local_index["projection"]
        matches = []
        for passage_idx, query_idx, cosine in _find_candidate_pairs(
            latent, local_index["latent"], config.min_cosine
        ):
            item_words = local_index["words"][query_idx]
            row = text_idx[passage_idx]
            doc_words = words.hashes[words.offsets[row] : words.offsets[row + 1]]
            start = starts[passage_idx] - words.offsets[row]
            context = doc_words[
                max(0, start - len(item_words)) : start
                + lengths[passage_idx]
                + len(item_words)
            ]
            answer_found = local_index["answers"][query_idx] in context.tobytes()
            if overlap := config.overlap(item_words, context.tolist(), answer_found):
                matches.append(
                    {
                        "doc_id": block["doc_id"][row].as_py(),
                        "item_id": pa.scalar(
                            local_index["item_ids"][query_idx], pa.int64()
                        ),
                        "start": start,
                        "cosine": round(cosine, 3),
                        "overlap": overlap,
                        "answer_found": answer_found,
                    }
                )
        return pa.Table.from_pylist(matches)

    schema = "doc_id long, item_id long, start long, cosine double, overlap double"
    return map_blocks(
        corpus.docs, find_block_matches, f"{schema}, answer_found boolean"
    )
