"""Suffix sorting by mergesort with hash-based comparisons (based on I, Kärkkäinen and Kempa, 2014).

To compare two suffixes, a binary search over prefix hashes finds their longest common extension, and the next byte
decides the order. A comparison is therefore logarithmic in the shared prefix length. All steps are vectorized.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from pagequarry.llm.batches import lengths_to_offsets, run_lengths
from pagequarry.llm.hashing import BASE, PrefixHashes

# Suffixes are first bucketed by this many leading bytes, then each bucket is mergesorted.
_PREFIX_BYTES = 16


class SuffixArray(NamedTuple):
    """Suffix start offsets in sorted order, and whether each suffix equals the previous one up to the sort depth."""

    starts: np.ndarray
    repeats_previous: np.ndarray


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, base: int = BASE
) -> SuffixArray:
    """Stably sort the suffixes of `data` at `starts` by their first `depth` bytes. Each must be at least that long.

    The result is verified against the actual bytes and re-sorted if a hash collision produced the wrong order.
    """
    windows = sliding_window_view(data, depth)
    prefixes = np.zeros((len(starts), _PREFIX_BYTES), np.uint8)
    prefixes[:, :depth] = windows[starts, :_PREFIX_BYTES]
    keys = prefixes.view(">u8").T.astype(np.uint64, order="C")
    order = np.lexsort(keys[::-1])
    bucketed = starts[order]
    sizes = run_lengths(*keys[:, order])
    ordered = _mergesort(
        bucketed, sizes, partial(_precedes, data, PrefixHashes(data, base), depth)
    )

    compared = np.flatnonzero(np.repeat(sizes > 1, sizes))
    strings = _to_fixed_size_binary(windows[ordered[compared]])
    if pc.any(pc.greater(strings[:-1], strings[1:])).as_py():
        ordered[compared] = bucketed[compared][
            pc.sort_indices(
                _to_fixed_size_binary(windows[bucketed[compared]])
            ).to_numpy()
        ]
        strings = _to_fixed_size_binary(windows[ordered[compared]])
    repeats_previous = np.zeros(len(starts), bool)
    repeats_previous[compared[1:]] = pc.equal(strings[:-1], strings[1:]).to_numpy(
        zero_copy_only=False
    )
    return SuffixArray(ordered, repeats_previous)


def longest_common_extension(
    hashes: PrefixHashes, first: np.ndarray, second: np.ndarray, limit: int
) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes according to their hashes, capped at `limit`."""
    lengths = np.full(len(first), limit)
    unequal = np.flatnonzero(~hashes.agree(first, second, limit))
    first = first[unequal]
    second = second[unequal]
    match_lengths = np.zeros(len(unequal), np.int64)
    for bit in reversed(range(limit.bit_length())):
        candidates = np.minimum(match_lengths + (1 << bit), limit)
        match_lengths = np.where(
            hashes.agree(first, second, candidates), candidates, match_lengths
        )
    lengths[unequal] = match_lengths
    return lengths


def _precedes(
    data: np.ndarray,
    hashes: PrefixHashes,
    depth: int,
    first: np.ndarray,
    second: np.ndarray,
) -> np.ndarray:
    mismatch_offset = np.minimum(
        longest_common_extension(hashes, first, second, depth), depth - 1
    )
    return data[first + mismatch_offset] < data[second + mismatch_offset]


def _mergesort(
    suffixes: np.ndarray,
    sizes: np.ndarray,
    precedes: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sort consecutive buckets of the given sizes by bottom-up mergesort, merging all runs of one width at once."""
    suffixes = suffixes.copy()
    bucket_start = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    bucket_size = np.repeat(sizes, sizes)
    slots, width = np.arange(len(suffixes)), 1
    while len(slots := slots[bucket_size[slots] > width]):
        offset_in_pair = (slots - bucket_start[slots]) % (2 * width)
        in_right_run = offset_in_pair >= width
        right = suffixes[slots[in_right_run]]
        left = suffixes[slots[~in_right_run]]

        # For each suffix in a right run, binary search the left run for the first suffix that it precedes.
        low = (slots - offset_in_pair)[in_right_run]
        high = low + width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_before = precedes(right[active], suffixes[middle])
            high[active[is_before]] = middle[is_before]
            low[active[~is_before]] = middle[~is_before] + 1

        # The running maximum only matters on a hash collision, where it stops two suffixes from taking the same slot.
        targets = np.maximum.accumulate(low) + offset_in_pair[in_right_run] - width
        is_free = np.ones(len(suffixes), bool)
        is_free[targets] = False
        suffixes[targets], suffixes[slots[is_free[slots]]] = right, left
        width *= 2
    return suffixes


def _to_fixed_size_binary(rows: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
