"""Vectorised tokenization and hashing of a text column, with no Python object per word."""

from functools import cached_property
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import GOLDEN_GAMMA, expand_segments, mix64

# Word regex for Spark's built-in functions: a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

TokenizationStyle = Literal["exact", "lower", "plain"]

_NOT_SPACE = bytes(not bytes([code]).isspace() for code in range(256))
_LETTER_OR_DIGIT = bytes(bytes([code]).isalnum() or code > 127 for code in range(256))
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """The words of a batch of texts, stored in flat arrays. A null text has no words.

    The styles are ``exact`` (split on ASCII whitespace), ``lower`` (the same with A-Z
    lower-cased) and ``plain`` (runs of letters and digits, with Unicode lower-casing).

    ``data`` holds the newline-terminated UTF-8 bytes of each text, at the ``text_starts`` offsets.
    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words starting at
    word index ``offsets[t]``.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, style: TokenizationStyle = "exact"
    ):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.string()).fill_null("")
        if style != "exact":
            texts = pc.utf8_lower(texts) if style == "plain" else pc.ascii_lower(texts)
        _, offsets_buffer, data_buffer = pc.binary_join_element_wise(
            texts, "", "\n"
        ).buffers()
        self.text_starts = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
        self.data = data_buffer[: self.text_starts[-1]].to_pybytes()

        if style == "plain":
            word_mask = _mark_alphanumeric(self.data)
        else:
            word_mask = np.frombuffer(self.data.translate(_NOT_SPACE), bool)
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        lengths = self.ends - self.starts
        prefixes = blocks[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = prefixes + lengths.view(np.uint64) * GOLDEN_GAMMA

        long_words = np.flatnonzero(lengths > 8)
        segment_ids, block_indices = expand_segments((lengths[long_words] - 1) // 8)
        word_indices = long_words[segment_ids]
        byte_offsets = 8 * block_indices + 8
        tail_blocks = blocks[self.starts[word_indices] + byte_offsets]
        tail_blocks &= _PREFIX_BYTE_MASKS[
            np.minimum(lengths[word_indices] - byte_offsets, 8)
        ]
        np.add.at(hashes, word_indices, mix64(tail_blocks + mix64(byte_offsets)))
        return mix64(hashes)

    def windows(self, size: int) -> np.ndarray:
        """Hash the ``size``-word n-gram starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self.starts)) + self.owners * (size - 1)
        padded = np.zeros(
            len(self.starts) + (len(self.counts) + 1) * (size - 1), np.uint64
        )
        padded[positions] = self.hashes
        hashes = padded[: len(padded) - size + 1].copy()
        for shift in range(1, size):
            hashes *= GOLDEN_GAMMA
            hashes += padded[shift : shift + len(hashes)]
        return mix64(hashes[positions])

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        boundaries = np.zeros(2 * len(self.starts) + 1, np.int32)
        boundaries[1::2], boundaries[2::2] = self.starts, self.ends
        separators_and_words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        return separators_and_words.take(np.arange(1, len(boundaries), 2))


def _mark_alphanumeric(data: bytes) -> np.ndarray:
    """Return a byte mask of ASCII alphanumerics and all non-ASCII except common punctuation."""
    word_mask = np.frombuffer(data.translate(_LETTER_OR_DIGIT), bool).copy()
    codes = np.frombuffer(data, np.uint8)
    # In UTF-8, U+0080 to U+00BF start with C2, and U+2000 to U+203F with E2 80.
    latin1 = np.flatnonzero(codes == 0xC2)
    punct = np.flatnonzero(codes == 0xE2)
    punct = punct[codes[punct + 1] == 0x80]
    word_mask[np.concatenate([latin1, latin1 + 1, punct, punct + 1, punct + 2])] = False
    return word_mask
