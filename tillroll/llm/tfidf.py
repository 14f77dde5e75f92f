"""Sparse TF-IDF vectors for the passages in a block, and sparse-dense matrix multiplication."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tillroll.llm.arrays import expand_segments, find_runs

# Elements gathered per batch, sized so that each multiplication fits in the CPU cache.
_GATHER_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_counts(
        cls, terms: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Self:
        """Build a term count matrix with one row per segment of ``terms`` (ids below 2**32)."""
        row, offset = expand_segments(lengths)
        entries, counts = np.unique(
            row << 32 | terms[starts[row] + offset], return_counts=True
        )
        return cls(
            len(lengths), entries >> 32, entries & 0xFFFFFFFF, counts.astype(np.float32)
        )

    def tfidf(self, idf: np.ndarray) -> Self:
        """Convert term counts to L2-normalised vectors of ``(1 + ln count) * idf``."""
        values = (1 + np.log(self.values)) * idf[self.columns]
        norms = np.sqrt(np.bincount(self.rows, values**2, self.n_rows)).astype(
            np.float32
        )
        return type(self)(
            self.n_rows, self.rows, self.columns, values / norms[self.rows]
        )

    def renumbered(self, column_map: np.ndarray) -> Self:
        """Remap column ``c`` to ``column_map[c]``, dropping columns mapped to a negative index."""
        columns = column_map[self.columns]
        valid = np.flatnonzero(columns >= 0)
        return type(self)(
            self.n_rows, self.rows[valid], columns[valid], self.values[valid]
        )

    def transposed(self, n_columns: int) -> Self:
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(n_columns)), kind="stable"
        )
        return type(self)(
            n_columns, self.columns[order], self.rows[order], self.values[order]
        )

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows with the same number of non-zero entries."""
        product = np.zeros((self.n_rows, dense.shape[1]), dense.dtype)
        row_starts, lengths = find_runs(self.rows)
        by_length = np.argsort(lengths, kind="stable")
        for start, count in zip(*find_runs(lengths[by_length]), strict=True):
            group_row_starts = row_starts[by_length[start : start + count]]
            length = lengths[by_length[start]]
            batch_size = max(1, _GATHER_BATCH_SIZE // max(1, length * dense.shape[1]))
            for offset in range(0, count, batch_size):
                indices = group_row_starts[
                    offset : offset + batch_size, None
                ] + np.arange(length)
                batch_product = self.values[indices][:, None, :] @ dense.take(
                    self.columns[indices], axis=0
                )
                product[self.rows[indices[:, 0]]] = batch_product[:, 0]
        return product


def smoothed_idf(doc_freqs: np.ndarray, n_docs: float) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over ``n_docs`` documents."""
    return (np.log((1 + n_docs) / (1 + doc_freqs)) + 1).astype(np.float32)
