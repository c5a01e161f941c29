"""Multi-pattern substring search using a suffix array (Manber and Myers)."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# This byte never occurs in valid UTF-8, so no pattern can match across it.
SEPARATOR = b"\xff"


class Patterns(NamedTuple):
    """Byte strings padded to a fixed width, with their original lengths."""

    padded: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, strings: list[bytes]) -> "Patterns":
        """Build padded patterns from non-empty byte strings."""
        return cls(
            np.array(strings, np.bytes_), np.array([len(s) for s in strings], np.int32)
        )


def build_suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first `depth` bytes.

    Uses prefix doubling: the first pass sorts by eight bytes, and each later pass doubles the
    prefix length by sorting pairs of ranks.
    """
    keys = np.ndarray(len(text), ">u8", text + SEPARATOR * 8, strides=1).astype(
        np.uint64
    )
    order, prefix_len = np.argsort(keys), 8
    while prefix_len < min(depth, len(text)):
        sorted_keys = keys[order]
        ranks = np.full(len(text) + prefix_len, len(text), np.uint64)
        ranks[order] = np.cumsum(np.diff(sorted_keys, prepend=sorted_keys[:1]) != 0)
        keys = ranks[:-prefix_len] << np.uint64(32) | ranks[prefix_len:]
        order = np.argsort(keys)
        prefix_len = 2 * prefix_len
    return order.astype(np.int32)


def find_occurrences(text: bytes, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and pattern index of every match."""
    width = patterns.padded.itemsize
    suffixes = build_suffix_array(text, width)
    prefixes = sliding_window_view(
        np.frombuffer(text + SEPARATOR * width, np.uint8), width
    )
    pattern_mask = np.arange(width) < patterns.lengths[:, None]

    def count_suffixes(compare) -> np.ndarray:
        """Count suffixes whose prefix satisfies `compare`, binary searching all patterns at once."""
        counts = np.zeros(len(pattern_mask), np.int64)
        for step in 1 << np.arange(len(text).bit_length())[::-1]:
            probe = np.minimum(counts + step, len(text))
            prefix = (
                (prefixes[suffixes[probe - 1]] * pattern_mask)
                .view(patterns.padded.dtype)
                .ravel()
            )
            counts = np.where(compare(prefix, patterns.padded), probe, counts)
        return counts

    lower_bounds = count_suffixes(np.less)
    n_matches = count_suffixes(np.less_equal) - lower_bounds
    indices = np.repeat(
        lower_bounds - (n_matches.cumsum() - n_matches), n_matches
    ) + np.arange(n_matches.sum())
    return suffixes[indices], np.repeat(
        np.arange(len(n_matches), dtype=np.int32), n_matches
    )
