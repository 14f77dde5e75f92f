"""Vectorised steps on hashes and ragged arrays, for use inside a task."""

import numpy as np

# An odd 64-bit constant: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash. Sorted hashes get sorted shards."""
    return ((hashes >> 32) * np.uint64(shards) >> 32).view(np.int64)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The stable sorting order of evenly spread hashes.

    Sorting values is several times faster than sorting indices, so each index rides in the low
    bits of its hash. The few hashes that only those bits tell apart are put right afterwards.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    order = (tagged & low).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and where any column differs from the row before."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first index and the length of every run of equal rows."""
    firsts = np.flatnonzero(run_starts(*columns))
    return firsts, np.diff(firsts, append=len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    values = np.sort(values)
    return values[run_starts(values)]


def find_sorted_indices(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The index of each wanted value among the sorted ``known`` ones, or -1."""
    if not len(known):
        return np.full(len(wanted), -1)
    at = np.searchsorted(known, wanted).clip(max=len(known) - 1)
    return np.where(known[at] == wanted, at, -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of pieces with these lengths: its piece, and its place in the piece."""
    piece = np.repeat(np.arange(len(lengths)), lengths)
    return piece, np.arange(len(piece)) - lengths_to_offsets(lengths)[piece]
