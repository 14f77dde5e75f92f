"""Shared helpers for both n-gram models: n-gram hashing and joining texts with sharded counts.

Documents are hash-partitioned into blocks by id. A block requests each distinct n-gram once,
regardless of frequency, from the shard that owns the key. Responses preserve request order, so
they need no keys, and the block maps the values back to its token positions.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillroll.llm import parcels
from tillroll.llm.arrays import (
    GOLDEN_GAMMA,
    argsort_hashes,
    mix64,
    lengths_to_offsets,
    run_starts,
    find_runs,
)
from tillroll.llm.corpus import Corpus
from tillroll.llm.words import TokenizedTexts

MAX_ORDER = 7
# Keys of the start-of-text and end-of-text tokens. A key's lowest bits encode the n-gram length.
START, END = mix64(np.array([1, 2])) >> 3 << 3 | 1


def assign_blocks(corpus: Corpus) -> DataFrame:
    """Add a ``block`` number that depends only on the document id and the corpus size."""
    return corpus.docs.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(corpus.pieces()))
    )


def validate_order(order: int) -> None:
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 1 and {MAX_ORDER}")


class NGrams:
    """Hashed n-grams for a block of texts. Each text is a start token, its words and an end token.

    ``keys[n - 1, i]`` is a 61-bit hash of the n-gram ending at position ``i``, left-padded with
    start tokens at the beginning of a text. Its context is therefore ``keys[n - 2, i - 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, order: int):
        words = TokenizedTexts(texts, "lower")
        self.n_tokens = words.counts + 1
        self.starts = lengths_to_offsets(words.counts + 2)[:-1]
        self.owners = np.repeat(np.arange(len(texts)), words.counts + 2)
        self.predicted = ~run_starts(self.owners)

        self.keys = np.full((order, len(self.owners)), END)
        self.keys[0, np.arange(len(words.starts)) + 2 * words.owners + 1] = words.hashes
        for length, keys in enumerate(self.keys, start=1):
            if length > 1:
                keys[1:] = mix64(
                    self.keys[length - 2, :-1] * GOLDEN_GAMMA + self.keys[0, 1:]
                )
            keys[self.starts] = START
            keys[:] = keys >> 3 << 3 | length

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, np.ndarray]:
        """The indices that sort the flattened keys, and each sorted key's zero-based dense rank."""
        order = argsort_hashes(self.keys.ravel())
        return order, np.cumsum(run_starts(self.keys.ravel()[order])) - 1

    def spread(self, responses: pa.Table, name: str) -> np.ndarray:
        """Expand a response field from one value per distinct key to the shape of ``keys``."""
        order, key_ids = self._sorted
        return self._placed(
            order, parcels.unpack_field(responses.sort_by("sender"), name)[key_ids]
        )

    def counts_in_own_text(self) -> np.ndarray:
        """Return each n-gram's frequency within its own text, in the shape of ``keys``."""
        order, key_ids = self._sorted
        _, counts = find_runs(key_ids, np.tile(self.owners, len(self.keys))[order])
        return self._placed(order, np.repeat(counts, counts))

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-position values for each text, excluding start tokens."""
        return np.add.reduceat(np.where(self.predicted, values, 0), self.starts)

    def _placed(self, order: np.ndarray, values: np.ndarray) -> np.ndarray:
        scattered = np.empty(self.keys.size, values.dtype)
        scattered[order] = values
        return scattered.reshape(self.keys.shape)


def get_context_values(
    values: np.ndarray, empty_context_value: float | np.ndarray
) -> np.ndarray:
    """Given one value per n-gram, return the value of each n-gram's context."""
    shifted = np.roll(values, (1, 1), axis=(0, 1))
    shifted[0] = empty_context_value
    return shifted
